"""Headline feeds: two CSV exports with the same six text columns, matched by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricecast.sources import load
from pricecast.sources.csv_files import read_csv

NEWS_COLUMNS = ["index", "headline", "url", "publisher", "timestamp", "ticker"]
NEWS_SCHEMA = StructType([StructField(c, StringType(), True) for c in NEWS_COLUMNS])

# Feed tags and the tables they come from.
FEEDS = {"analyst": "analyst_ratings", "partner": "partner_headlines"}


def read_news_csv(spark: SparkSession, paths: str | Sequence[str], **options: str) -> DataFrame:
    """Read headline CSV files with a header line and the fixed six-column text schema.

    A feed may come as any number of files.  Quotes inside a field are doubled, line breaks may
    stand inside quotes, and an empty text ("") is told from a missing one; other reader options
    pass through.
    """
    return read_csv(spark, paths, NEWS_SCHEMA, **options)


def as_news(df: DataFrame) -> DataFrame:
    """Rename the first six columns, by position, to the feed schema."""
    return df.select(*[F.col(c).alias(n) for c, n in zip(df.columns[:6], NEWS_COLUMNS)])


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stack feeds by column position, tagging each row with its feed name.

    Nothing is dropped or merged: re-deliveries and stories carried by several feeds
    appear as often as they occur.
    """
    parts = [as_news(df).select(F.lit(name).alias("feed"), *NEWS_COLUMNS) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both headline tables of a data folder, stacked and tagged ``analyst`` / ``partner``."""
    return union_feeds({feed: load(spark, data_dir, table) for feed, table in FEEDS.items()})
