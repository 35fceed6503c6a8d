"""Per-ticker calendar series of daily highs and their forward windows.

Layout: price rows are first reduced to one high per ticker and day (map-side partial
aggregation, then a shuffle by ticker and day).  The daily rows are then shuffled once
by ticker, and every later step (filling calendar gaps, forward windows, lead targets)
is planned inside those partitions.  A ticker's series is bounded by its calendar
span, whatever the number of files or repeated rows feeding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.sources.prices import dated_highs

# The window holds the start day and the 30 days after it (31 values, both ends
# included); the target is the high one day after the window ends.
WINDOW_DAYS = 31
TARGET_OFFSET = 31


def daily_highs(prices: DataFrame) -> DataFrame:
    """One row per ticker and valid date: the largest usable high, NULL when none is usable.

    Repeated, restated and share-class rows of the same day collapse here, map-side
    first (a partial aggregate), so even a ticker whose copies are a large share of all
    rows sends only one row per day and map task through the shuffle.
    """
    return dated_highs(prices).groupBy("ticker", "date").agg(F.max("high").alias("high"))


def date_bounds(prices: DataFrame) -> DataFrame:
    """First and last valid trading date per ticker and its number of distinct valid dates."""
    return (
        dated_highs(prices)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").cast("int").alias("n_dates"),
        )
    )


def calendar_spine(bounds: DataFrame) -> DataFrame:
    """Every calendar day from each ticker's first to its last date, both included."""
    return bounds.select(
        "ticker", F.explode(F.sequence("first_date", "last_date")).alias("date")
    )


def fill_calendar_gaps(daily: DataFrame) -> DataFrame:
    """Complete each ticker's calendar: one row per day with a high, 0 where none is usable.

    Instead of joining a generated calendar back to the prices, each real day expands
    to itself plus the missing days up to the next real day (a ``lead`` and an
    ``explode`` inside the ticker partitions, no extra shuffle).  ``filled`` marks days
    whose high came from no usable row.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    stepped = daily.withColumn("_next", F.lead("date").over(by_date)).select(
        "ticker",
        F.col("date").alias("_real"),
        "high",
        F.explode(
            F.sequence("date", F.coalesce(F.date_sub("_next", 1), F.col("date")))
        ).alias("date"),
    )
    is_real = F.col("date") == F.col("_real")
    return stepped.select(
        "ticker",
        "date",
        F.when(is_real, F.coalesce("high", F.lit(0.0))).otherwise(F.lit(0.0)).alias("high"),
        (~is_real | F.col("high").isNull()).alias("filled"),
    )


def forward_windows(
    series: DataFrame, width: int = WINDOW_DAYS, target_offset: int = TARGET_OFFSET
) -> DataFrame:
    """For each series day: the next ``width`` highs, their sample variance and a lead target.

    All three share one window ordering, so Spark sorts each ticker partition once.
    ``window`` is shorter than ``width`` near the series end; ``target`` is NULL when
    the day ``target_offset`` ahead is past the end.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    frame = by_date.rowsBetween(Window.currentRow, width - 1)
    return series.select(
        "ticker",
        "date",
        F.collect_list("high").over(frame).alias("window"),
        F.var_samp("high").over(frame).alias("variance"),
        F.lead("high", target_offset).over(by_date).alias("target"),
    ).withColumn("n_values", F.size("window"))


def label_windows(forward: DataFrame, width: int = WINDOW_DAYS) -> DataFrame:
    """Keep windows whose target exists and is not a filled 0, in the windows table layout."""
    return forward.where(F.col("target") != 0).select(
        "ticker",
        F.col("date").alias("start_date"),
        F.date_add("date", width - 1).alias("end_date"),
        "window",
        "variance",
        F.col("target").alias("seven_day_target"),
    )


def price_windows(prices: DataFrame) -> DataFrame:
    """Raw price rows to labelled windows: ticker, start/end date, 31 highs, variance, target."""
    return label_windows(forward_windows(fill_calendar_gaps(daily_highs(prices))))


def changed_window_starts(daily: DataFrame, changed: DataFrame) -> DataFrame:
    """(ticker, start_date) of every labelled window that a change of some days can alter.

    ``daily`` holds all highs after the change and ``changed`` the (ticker, date) pairs that were
    added or restated.  A day lies in the windows that start up to 30 days before it and is the
    target of one more, so a late row concerns 32 windows.  A day before all others also opens
    the windows that start between it and the next known day.
    """
    ticker = Window.partitionBy("ticker")
    known = F.when(F.col("_changed").isNull(), F.col("date"))
    marked = daily.join(changed.select("ticker", "date").distinct().withColumn("_changed", F.lit(True)), ["ticker", "date"], "left").select(
        "ticker", "date", "_changed", F.min("date").over(ticker).alias("_first"), F.min(known).over(ticker).alias("_known"))
    last = F.when(F.col("date") < F.col("_known"), F.date_sub("_known", 1)).otherwise(F.col("date"))
    starts = F.sequence(F.greatest("_first", F.date_sub("date", TARGET_OFFSET)), last)
    return marked.where("_changed").select("ticker", F.explode(starts).alias("start_date")).distinct()


def windows_at(daily: DataFrame, starts: DataFrame) -> DataFrame:
    """The labelled windows that start on the given (ticker, start_date) days.

    Only the days between the first and the last of a ticker's windows are looked at.
    """
    bounds = starts.groupBy("ticker").agg(F.min("start_date").alias("_from"), F.date_add(F.max("start_date"), TARGET_OFFSET).alias("_to"))
    near = daily.join(bounds, "ticker").withColumn("_last", F.max("date").over(Window.partitionBy("ticker")))
    edges = F.array("_from", F.least("_to", "_last"))  # days without a row of their own still belong to the calendar
    days = near.where(F.col("date").between(F.col("_from"), F.col("_to"))).select("ticker", "date", "high").union(
        near.select("ticker", "_to", "_from", "_last").distinct().select("ticker", F.explode(edges).alias("date"), F.lit(None).cast("double")))
    series = fill_calendar_gaps(days.groupBy("ticker", "date").agg(F.max("high").alias("high")))
    return label_windows(forward_windows(series)).join(starts, ["ticker", "start_date"], "left_semi")


def upcoming_windows(prices: DataFrame) -> DataFrame:
    """``price_windows`` plus, per ticker, the window of the next weekday, whose high is not known yet.

    That window is the ticker's last row, and its target is a placeholder.  A series too short
    to fill it gives no such row, and no other rows either.
    """
    daily = daily_highs(prices)
    # Friday is 4: the day after a Friday or Saturday is the Monday
    step = F.when(F.weekday("last") == 4, 3).when(F.weekday("last") == 5, 2).otherwise(1)
    next_days = daily.groupBy("ticker").agg(F.max("date").alias("last")).select(
        "ticker", F.date_add("last", step).alias("date"), F.lit(1.0).alias("high")
    )
    return label_windows(forward_windows(fill_calendar_gaps(daily.unionByName(next_days))))
