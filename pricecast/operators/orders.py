"""Forecasts of a day's high replayed as sell orders at that price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.functions.parsing import parse_price_date, ticker_from_file_name


def _positive(c: str) -> Column:
    """True for a price that is a finite number above 0."""
    return F.coalesce((F.col(c) > 0) & ~F.isnan(c) & (F.col(c) < float("inf")), F.lit(False))


def trading_days(prices: DataFrame) -> DataFrame:
    """(ticker, sell_day, open, high, close, buy): one usable price row per ticker and day.

    Of several the one with the largest high, then close, open and file name counts.  ``buy``
    is the close of the latest earlier day in the same file; the first day of a file has none.
    """
    usable = prices.where(_positive("open") & _positive("high") & _positive("close")).withColumn("sell_day", parse_price_date("date"))
    per_day = usable.where(F.col("sell_day").isNotNull()).groupBy("file_name", "sell_day").agg(
        F.max(F.struct("high", "close", "open")).alias("best"), F.max("close").alias("close"))
    before = F.lag("close").over(Window.partitionBy("file_name").orderBy("sell_day"))
    rows = per_day.select(ticker_from_file_name("file_name").alias("ticker"), "sell_day", F.struct("best.*", "file_name", before.alias("buy")).alias("row"))
    return rows.groupBy("ticker", "sell_day").agg(F.max("row").alias("row")).select("ticker", "sell_day", "row.open", "row.high", "row.close", "row.buy")


def trades(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """(run_id, sell_day, filled, gain) of every distinct forecast that can be traded.

    A trade buys at the last close before the sell day, which follows the forecast's window.  It
    sells at the open if that reaches the predicted high, at the prediction if the day's high
    does, and else at the close.
    """
    orders = forecasts.where(_positive("predicted")).distinct().select("run_id", "ticker", F.date_add("end_date", 1).alias("sell_day"), "predicted")
    rows = orders.join(trading_days(prices).where(F.col("buy").isNotNull()), ["ticker", "sell_day"])
    filled = F.col("predicted") <= F.col("high")
    sold = F.when(F.col("predicted") <= F.col("open"), F.col("open")).when(filled, F.col("predicted")).otherwise(F.col("close"))
    return rows.select("run_id", "sell_day", filled.alias("filled"), (sold / F.col("buy") - 1).alias("gain"))


def daily_results(traded: DataFrame) -> DataFrame:
    """Trades, filled orders and mean return by run and day, and the wealth that 1 has grown to."""
    days = traded.groupBy("run_id", "sell_day").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count_if("filled").alias("n_filled"), F.avg("gain").alias("mean_return"))
    so_far = Window.partitionBy("run_id").orderBy("sell_day")  # one row per calendar day
    return days.withColumn("wealth", F.exp(F.sum(F.log1p("mean_return")).over(so_far)))
