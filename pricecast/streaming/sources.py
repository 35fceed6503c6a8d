"""Streaming readers for the feed and price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.sources.feeds import NEWS_COLUMNS


def stream_table(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet path (a file, a folder or a glob) read as a stream of newly arriving files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_feeds(spark: SparkSession, paths: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """Feeds as one stream tagged with the feed name, columns as in the batch feed union."""
    parts = [
        stream_table(spark, p, files_per_batch).select(F.lit(feed).alias("feed"), *NEWS_COLUMNS)
        for feed, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
