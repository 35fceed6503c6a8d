"""Headline rows: watchlist filtering, time parsing, scoring and per-day news lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.functions.parsing import parse_timestamp, utc_day
from pricecast.operators.sentiment import Scorer
from pricecast.session import broadcast_if_small

SCORED_COLUMNS = ["headline", "timestamp", "ticker", "sentiment_score", "sentiment_label"]

# At most this many headlines of one day can reach an example (ten slots, oldest first).
NEWS_SLOTS = 10


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct watched ticker texts (a ticker listed twice counts once)."""
    return watchlist.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def filter_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose ticker equals a watched ticker exactly (case and blanks matter).

    A semi join, so a watched ticker listed twice never duplicates a row; the watchlist
    side is broadcast after a size check.
    """
    return df.join(broadcast_if_small(watched_tickers(watchlist), bounded_by=watchlist), "ticker", "left_semi")


def with_parsed_time(df: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` text with the parsed instant (NULL when unreadable)."""
    return df.withColumn("timestamp", parse_timestamp("timestamp"))


def score_news(feeds: DataFrame, watchlist: DataFrame, scorer: Scorer) -> DataFrame:
    """Watched headline rows with parsed times and a sentiment label and confidence.

    The watchlist filter runs before scoring.  How rows are scored is the scorer's
    choice: the term list scores each row inside the scan's generated code, a model
    scores each distinct text once.
    """
    return scorer.score_rows(watched_news(feeds, watchlist)).select(*SCORED_COLUMNS)


def watched_news(feeds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched headline rows with parsed times, not scored yet."""
    return with_parsed_time(filter_watchlist(feeds.select("headline", "timestamp", "ticker"), watchlist))


def sort_headlines(rows: DataFrame) -> DataFrame:
    """Rows in ticker order, then by time and headline with NULLs first."""
    return rows.orderBy(*(F.col(c).asc_nulls_first() for c in ("ticker", "timestamp", "headline")))


def first_headlines(watched: DataFrame, scorer: Scorer, n: int = 1000) -> DataFrame:
    """The first ``n`` watched rows in ticker and time order; only these are scored."""
    picked = scorer.score_rows(sort_headlines(watched).limit(n))
    return sort_headlines(picked).select("ticker", "timestamp", "headline", "sentiment_score", "sentiment_label")


def _dated_items(scored: DataFrame) -> DataFrame:
    # Spark copies a filter on a computed column down to the scan, where it would parse the times of
    # all rows, unwatched ones too, and parse the kept ones again.  It does not for a generated column.
    dated = scored.withColumn("timestamp", F.explode(F.array("timestamp")))
    return dated.where(F.col("timestamp").isNotNull()).select(
        "ticker",
        utc_day("timestamp").alias("day"),
        "timestamp",
        "headline",
        F.col("sentiment_label").cast("int").alias("polarity"),
        # scores read back from a table written elsewhere may arrive as text
        F.col("sentiment_score").try_cast("double").alias("score"),
    )


def _as_lists(items: str) -> list:
    return [
        F.col(items)["polarity"].alias("polarities"),
        F.col(items)["score"].alias("scores"),
    ]


def _sorted_items() -> F.Column:
    # Structs compare field by field: time, then headline (NULL first), then the scores.
    return F.array_sort(F.collect_list(F.struct("timestamp", "headline", "polarity", "score")))


def day_items(scored: DataFrame, slots: int | None = None, counts: bool = True) -> DataFrame:
    """Per ticker and UTC day: the day's headline count and its items in time order.

    With ``slots`` set, only the oldest ``slots`` items are kept.  Only those can reach
    an example, so the rest are cut with a row-number limit that Spark applies map-side
    before the shuffle: a day with a huge number of headlines sends at most ``slots``
    rows per map task.  The count stays a plain partial aggregate, also skew-proof; with
    ``counts=False`` it is left out (``n_headlines`` is NULL) and the scored rows are
    read once.
    """
    items = _dated_items(scored)
    if slots is None:
        return items.groupBy("ticker", "day").agg(
            F.count(F.lit(1)).cast("int").alias("n_headlines"), _sorted_items().alias("items")
        )
    order = Window.partitionBy("ticker", "day").orderBy(
        F.col("timestamp").asc(), F.col("headline").asc_nulls_first()
    )
    first = (
        items.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= slots)
        .groupBy("ticker", "day")
        .agg(_sorted_items().alias("items"))
    )
    if not counts:
        return first.select("ticker", "day", F.lit(None).cast("int").alias("n_headlines"), "items")
    per_day = items.groupBy("ticker", "day").agg(F.count(F.lit(1)).cast("int").alias("n_headlines"))
    return first.join(per_day, ["ticker", "day"]).select("ticker", "day", "n_headlines", "items")


def daily_news(scored: DataFrame) -> DataFrame:
    """One row per ticker and UTC day with the day's complete polarity and score lists."""
    return day_items(scored).select("ticker", "day", "n_headlines", *_as_lists("items"))
