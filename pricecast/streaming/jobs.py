"""Streaming jobs: headline scoring, daily headline counts and maintained price windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.parsing import parse_timestamp, utc_day
from pricecast.operators import daily, news, series
from pricecast.operators.sentiment import term_scorer
from pricecast.session import scratch_path
from pricecast.sources import load
from pricecast.sources.feeds import FEEDS
from pricecast.sources.prices import dated_highs
from pricecast.sources.tables import read_all_keys, read_buckets, touched_buckets, write_buckets, write_committed
from pricecast.streaming.sources import stream_feeds, stream_table


def _batch_key(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _run(writer, checkpoint: str, available_now: bool = True):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


def score_headline_stream(
    feeds: DataFrame, watchlist: DataFrame, terms: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
):
    """Append every micro-batch's scored watchlist rows to the table at ``out_path``."""
    scorer = term_scorer(terms)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_committed(news.score_news(batch, watchlist, scorer), out_path, key=_batch_key(batch_id))

    return _run(feeds.writeStream.foreachBatch(each), checkpoint, available_now)


def headline_count_stream(feeds: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Keep per-ticker, per-UTC-day headline counts current in the table at ``out_path``.

    The running counts live in Spark's state store with no watermark, so a row is never
    dropped however late it arrives.  Each micro-batch upserts the ticker-days it
    touched, rewriting only the ticker buckets that hold them.
    """
    rows = feeds.where(F.col("ticker").isNotNull()).withColumn("_ts", parse_timestamp("timestamp"))
    counts = (
        rows.where(F.col("_ts").isNotNull())
        .groupBy("ticker", utc_day("_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_headlines"),
            F.count_if(F.col("feed") == "analyst").alias("n_analyst"),
            F.count_if(F.col("feed") == "partner").alias("n_partner"),
        )
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        buckets = touched_buckets(batch.select("ticker"), ["ticker"])
        current = read_buckets(spark, out_path, buckets)
        if current is not None:
            kept = current.join(batch.select("ticker", "day"), ["ticker", "day"], "left_anti")
            rows = kept.unionByName(batch)
        else:
            rows = batch
        write_buckets(rows, out_path, buckets, ["ticker"])
        batch.unpersist()

    return _run(counts.writeStream.outputMode("update").foreachBatch(each), checkpoint, available_now)


def price_window_stream(prices: DataFrame, daily_path: str, windows_path: str, checkpoint: str, available_now: bool = True):
    """Maintain the labelled windows table as price rows arrive.

    Each micro-batch is merged into the daily-high table (idempotent upsert), then the
    windows that its days can alter, 32 for a late or restated row, are built again and
    replace the earlier ones.  What they are follows from the merged table and the batch
    alone, so a batch that is replayed after a stop gives the same result.  Both tables are
    bucketed by ticker, and a batch reads and rewrites only the buckets of its tickers.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        buckets = daily.upsert_daily_highs(daily_path, batch)
        changed = dated_highs(batch).select("ticker", "date").distinct()
        state = read_buckets(spark, daily_path, buckets)
        if state is not None:
            highs = state.join(changed.select("ticker").distinct(), "ticker", "left_semi").select("ticker", "date", "high")
            starts = series.changed_window_starts(highs, changed).persist()
            rebuilt = series.windows_at(highs, starts)
            current = read_buckets(spark, windows_path, buckets)
            if current is not None:
                rebuilt = current.join(starts, ["ticker", "start_date"], "left_anti").select(rebuilt.columns).unionByName(rebuilt)
            write_buckets(rebuilt, windows_path, buckets, ["ticker"])
            starts.unpersist()
        batch.unpersist()

    return _run(prices.writeStream.foreachBatch(each), checkpoint, available_now)


# --- jobs over a data folder -------------------------------------------------------------


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming one table file of a data folder.

    The file stream source needs a folder as its base; a glob lets it watch the folder
    while reading only the files of this table.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _feed_paths(data_dir: str) -> dict[str, str]:
    return {feed: table_glob(data_dir, table) for feed, table in FEEDS.items()}


def stream_score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds streamed through watchlist filtering and scoring into an appended table."""
    work = scratch_path(spark, "stream-scored")
    score_headline_stream(
        stream_feeds(spark, _feed_paths(data_dir)),
        load(spark, data_dir, "watchlist"),
        load(spark, data_dir, "sentiment_terms"),
        f"{work}/table",
        f"{work}/checkpoint",
    )
    return read_all_keys(spark, f"{work}/table")


def stream_daily_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker daily headline counts kept current while both feeds stream in."""
    work = scratch_path(spark, "stream-counts")
    headline_count_stream(stream_feeds(spark, _feed_paths(data_dir)), f"{work}/table", f"{work}/checkpoint")
    return read_buckets(spark, f"{work}/table")


def stream_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled price windows maintained as price rows stream in."""
    work = scratch_path(spark, "stream-windows")
    prices = stream_table(spark, table_glob(data_dir, "price_history"))
    price_window_stream(prices, f"{work}/daily", f"{work}/windows", f"{work}/checkpoint")
    return read_buckets(spark, f"{work}/windows")
