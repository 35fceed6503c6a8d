"""Jobs over stored forecasts: error metrics per run and ticker, and chart-ready series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.metrics import regression_metrics, usable_pair
from pricecast.operators import orders
from pricecast.operators.ordering import global_position
from pricecast.session import broadcast_if_small
from pricecast.sources import load


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "forecasts").where(usable_pair("actual", "predicted"))


def regression_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE, RMSE and R-squared of each forecast run (rows with NULL or NaN left out)."""
    return regression_metrics(_usable(spark, data_dir), "actual", "predicted", by=["run_id"])


_METRICS = """count(*) AS n, avg((predicted - actual) ^ 2) AS mse, avg(abs(predicted - actual)) AS mae,
       sqrt(avg((predicted - actual) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) = 0 THEN NULL ELSE 1 - avg((predicted - actual) ^ 2) / var_pop(actual) END AS r2"""
_USABLE = "actual IS NOT NULL AND predicted IS NOT NULL AND NOT isnan(actual) AND NOT isnan(predicted)"

REGRESSION_METRICS_BY_RUN_SQL = f"SELECT run_id, {_METRICS} FROM forecasts WHERE {_USABLE} GROUP BY run_id"


def regression_metrics_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four error metrics per forecast run and ticker."""
    return regression_metrics(_usable(spark, data_dir), "actual", "predicted", by=["run_id", "ticker"])


REGRESSION_METRICS_BY_TICKER_SQL = (
    f"SELECT run_id, ticker, {_METRICS} FROM forecasts WHERE {_USABLE} GROUP BY run_id, ticker"
)


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's actual and predicted values numbered 0..n-1 in ticker, then start-date order.

    One global position over (run, ticker, start date) is computed without a
    one-partition window; each run's index is that position less the rows of earlier
    runs: the smallest position of each run, a table of one row per run, which is joined
    without moving the forecasts again when its size is proven small.
    """
    rows = load(spark, data_dir, "forecasts").select("run_id", "ticker", "start_date", "actual", "predicted")
    ordered = global_position(rows, ["run_id", "ticker", "start_date", "actual", "predicted"])
    firsts = ordered.groupBy("run_id").agg(F.min("position").alias("_first"))
    out = ordered.join(broadcast_if_small(firsts), "run_id")
    return out.select(
        "run_id", (F.col("position") - F.col("_first")).alias("sample_index"), "ticker", "start_date", "actual", "predicted"
    )


# Rows tied on (run, ticker, start date) are exact repeats, so any order among them
# gives the same rows.
PREDICTION_SERIES_SQL = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY ticker, start_date) - 1 AS sample_index,
       ticker, start_date, actual, predicted
FROM forecasts"""


def backtest_forecast_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's forecasts replayed as trades that sell at the predicted high, by day.

    ``wealth`` is what 1 becomes when the mean return of every day so far is reinvested.
    """
    return orders.daily_results(orders.trades(load(spark, data_dir, "forecasts"), load(spark, data_dir, "price_history")))


BACKTEST_FORECAST_ORDERS_SQL = r"""
WITH usable AS (
  SELECT file_name, split_part(file_name, '.', 1) AS ticker, open, high, close,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM price_history WHERE open > 0 AND high > 0 AND close > 0 AND isfinite(open) AND isfinite(high) AND isfinite(close)
),
picked AS (
  SELECT * FROM usable WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, d ORDER BY high DESC, close DESC, open DESC, file_name DESC) = 1
),
sales AS (
  SELECT p.*, (SELECT arg_max(u.close, (u.d, u.close)) FROM usable u WHERE u.file_name = p.file_name AND u.d < p.d) AS buy FROM picked p
),
trades AS (
  SELECT f.run_id, s.d AS sell_day, f.predicted <= s.high AS filled,
         CASE WHEN f.predicted <= s.open THEN s.open WHEN f.predicted <= s.high THEN f.predicted ELSE s.close END / s.buy - 1 AS r
  FROM (SELECT DISTINCT * FROM forecasts WHERE predicted > 0 AND isfinite(predicted)) f
  JOIN sales s ON s.ticker = f.ticker AND s.d = f.end_date + 1 WHERE s.buy IS NOT NULL
),
days AS (SELECT run_id, sell_day, count(*) AS n_trades, count(*) FILTER (WHERE filled) AS n_filled, avg(r) AS mean_return FROM trades GROUP BY 1, 2)
SELECT *, exp(sum(ln(1 + mean_return)) OVER (PARTITION BY run_id ORDER BY sell_day)) AS wealth FROM days"""
