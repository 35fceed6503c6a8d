"""Training examples: price windows with the headlines of their last six window rows.

The windows table is the wide one (31 highs per row), so it is shuffled once, by
ticker.  The per-day news lists are brought into the same ticker partitions and
matched to window end dates by a sort inside each partition instead of a join on
(ticker, date), which would shuffle the windows a second time before the trailing
window.  Because only the oldest ten headlines of any row can survive the cut, each
day contributes at most ten items (see ``pricecast.operators.news.day_items``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.operators.news import NEWS_SLOTS

# The trailing frame: the current window row and the five before it (rows, not days).
ROWS_BACK = 5
ITEMS_TYPE = "array<struct<polarity:int,score:double>>"
FEATURE_WIDTH = 52
EXAMPLE_COLUMNS = [
    "ticker", "start_date", "end_date", "stock_highs_30d", "target_price_7d",
    "stock_var", "news_sentiment_5d", "news_confidence_5d",
]


def news_on_window_end(windows: DataFrame, day_news: DataFrame) -> DataFrame:
    """Each window row with the news items of its end date (NULL when that day had none).

    ``day_news`` has ``ticker, day, items, n_headlines``.  Both inputs are placed in the
    same ticker partitions; within a partition, a window row picks up the news row of
    its end date, which sorts immediately before it.
    """
    w = windows.withColumn("_day", F.col("end_date")).withColumn("_is_window", F.lit(True))
    n = day_news.select(
        "ticker",
        F.col("day").alias("_day"),
        # headline texts and times have done their work once a day is sorted
        F.arrays_zip(F.col("items")["polarity"], F.col("items")["score"]).cast(ITEMS_TYPE).alias("items"),
        F.col("n_headlines").alias("n_day"),
        F.lit(False).alias("_is_window"),
    )
    both = w.repartition("ticker").unionByName(n.repartition("ticker"), allowMissingColumns=True)
    order = Window.partitionBy("ticker").orderBy("_day", "_is_window")
    prev_is_news = (F.lag("_day").over(order) == F.col("_day")) & ~F.lag("_is_window").over(order)
    matched = both.select(
        *[c for c in w.columns if c not in ("_is_window",)],
        F.when(prev_is_news, F.lag("items").over(order)).alias("items"),
        F.when(prev_is_news, F.lag("n_day").over(order)).alias("n_day"),
        "_is_window",
    )
    return matched.where("_is_window").drop("_is_window", "_day")


def trailing_news(attached: DataFrame, rows_back: int = ROWS_BACK, slots: int = NEWS_SLOTS) -> DataFrame:
    """Join the news of the current and ``rows_back`` earlier window rows, oldest first.

    Adds ``n_items`` (joined length before the cut), and ``news_sentiment_5d`` /
    ``news_confidence_5d`` with the first ``slots`` items ([] when none).
    """
    frame = Window.partitionBy("ticker").orderBy("end_date").rowsBetween(-rows_back, Window.currentRow)
    joined = F.slice(F.flatten(F.collect_list(F.coalesce("items", F.array().cast(ITEMS_TYPE))).over(frame)), 1, slots)
    out = attached.withColumn("_kept", joined).withColumn(
        "n_items", F.coalesce(F.sum("n_day").over(frame), F.lit(0)).cast("int")
    )
    # field extraction from an array of structs stays in generated code (no lambda)
    return out.withColumn("news_sentiment_5d", F.col("_kept")["polarity"]).withColumn(
        "news_confidence_5d", F.col("_kept")["score"]
    ).drop("_kept", "items", "n_day")


def training_examples(windows: DataFrame, day_news: DataFrame) -> DataFrame:
    """Labelled windows with up to ten trailing headline polarities and confidences."""
    ex = trailing_news(news_on_window_end(windows, day_news))
    return ex.select(
        "ticker",
        "start_date",
        "end_date",
        F.col("window").alias("stock_highs_30d"),
        F.col("seven_day_target").alias("target_price_7d"),
        F.col("variance").alias("stock_var"),
        "news_sentiment_5d",
        "news_confidence_5d",
    )


def _require(cond: F.Column, message: str, value: F.Column) -> F.Column:
    """``value``, or stop the job with ``message`` where ``cond`` fails."""
    return F.when(cond, value).otherwise(F.raise_error(F.lit(message)))


def pad_slots(c: str, fill, slots: int = NEWS_SLOTS) -> F.Column:
    """Cut or pad one list to exactly ``slots`` items; a NULL list stops the job."""
    padded = F.slice(F.concat(F.col(c), F.array_repeat(F.lit(fill), slots)), 1, slots)
    return _require(F.col(c).isNotNull(), f"{c} is NULL", padded)


def news_slots(examples: DataFrame, slots: int = NEWS_SLOTS) -> DataFrame:
    """Pad each example's polarities with 0 and confidences with 0.0 to ``slots`` each."""
    return examples.select(
        "ticker",
        "start_date",
        pad_slots("news_sentiment_5d", 0, slots).cast("array<int>").alias("sentiment_slots"),
        pad_slots("news_confidence_5d", 0.0, slots).cast("array<double>").alias("confidence_slots"),
    )


def feature_vectors(examples: DataFrame, window_days: int = 31, slots: int = NEWS_SLOTS) -> DataFrame:
    """The numeric feature vector and label of each example.

    Layout: the ``window_days`` highs oldest first, ``slots`` polarities, ``slots``
    confidences, then the window variance.  A window of the wrong length or a NULL list
    stops the job rather than yielding a shorter vector.
    """
    highs = F.col("stock_highs_30d")
    checked_highs = _require(
        highs.isNotNull() & (F.size(highs) == window_days),
        f"stock_highs_30d must hold exactly {window_days} values",
        highs,
    )
    features = F.concat(
        checked_highs.cast("array<double>"),
        pad_slots("news_sentiment_5d", 0, slots).cast("array<double>"),
        pad_slots("news_confidence_5d", 0.0, slots).cast("array<double>"),
        F.array(F.col("stock_var").cast("double")),
    )
    return examples.select(
        "ticker", "start_date", features.alias("features"), F.col("target_price_7d").cast("double").alias("label")
    )
