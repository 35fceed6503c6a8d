"""A maintained daily-high table, upserted batch by batch.

Each row keeps the set of file names that delivered the key, so merging a batch twice,
or batches in any order or grouping, gives the same table.  The table is bucketed by
ticker, and a batch rewrites only the buckets of the tickers it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.sources.prices import dated_highs
from pricecast.sources.tables import DEFAULT_BUCKETS, read_buckets, touched_buckets, write_buckets

STATE_COLUMNS = ["ticker", "date", "high", "files"]


def batch_daily_highs(batch: DataFrame) -> DataFrame:
    """A batch of raw price rows reduced to (ticker, date, high, files)."""
    return dated_highs(batch).groupBy("ticker", "date").agg(
        F.max("high").alias("high"), F.array_sort(F.collect_set("file_name")).alias("files")
    )


def merge_daily_highs(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the table: largest usable high and the union of file names per key."""
    incoming = batch_daily_highs(batch)
    if current is None:
        return incoming
    both = current.select(*STATE_COLUMNS).unionByName(incoming)
    return both.groupBy("ticker", "date").agg(
        F.max("high").alias("high"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("files")))).alias("files"),
    )


def upsert_daily_highs(table_path: str, batch: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> list[str]:
    """Merge ``batch`` into the bucketed table at ``table_path``; returns the tickers it touched.

    Only the buckets holding the batch's tickers are read, merged and rewritten.
    """
    spark = batch.sparkSession
    incoming = batch_daily_highs(batch)
    buckets = touched_buckets(incoming.select("ticker").distinct(), ["ticker"], n_buckets)
    current = read_buckets(spark, table_path, buckets)
    merged = merge_daily_highs(current, batch) if current is not None else incoming
    write_buckets(merged, table_path, buckets, ["ticker"], n_buckets)
    return buckets


def read_daily_highs(spark, table_path: str) -> DataFrame:
    """The whole maintained table as (ticker, date, high, files)."""
    return read_buckets(spark, table_path)


def as_report(state: DataFrame) -> DataFrame:
    """The table as (ticker, date, high, n_files)."""
    return state.select("ticker", "date", "high", F.size("files").cast("int").alias("n_files"))
