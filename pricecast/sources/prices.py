"""Daily price files: one ``<TICKER>.csv`` per series, stacked with their file name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pricecast.functions.parsing import parse_price_date, ticker_from_file_name, usable
from pricecast.sources.csv_files import read_csv

PRICE_FILE_SCHEMA = StructType(
    [
        StructField("date", StringType(), True),
        StructField("open", DoubleType(), True),
        StructField("high", DoubleType(), True),
        StructField("low", DoubleType(), True),
        StructField("close", DoubleType(), True),
        StructField("adj_close", DoubleType(), True),
        # Volumes above 2^31 occur, so volume is read as a long.
        StructField("volume", LongType(), True),
    ]
)


def read_prices_csv(spark: SparkSession, paths: str | Sequence[str], **options: str) -> DataFrame:
    """Read any number of price CSV files in one scan; unparseable fields become NULL.

    Each row carries ``file_name`` taken from the file it came from, so the ticker can
    be derived without a per-file loop.
    """
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return read_csv(spark, paths, PRICE_FILE_SCHEMA, **options).select(file_name.alias("file_name"), *PRICE_FILE_SCHEMA.names)


def dated_highs(prices: DataFrame) -> DataFrame:
    """(ticker, file_name, date, high) for rows whose date text is a real yyyy-MM-dd date.

    ``high`` is NULL when the raw value is NULL or NaN.
    """
    return (
        prices.select(
            ticker_from_file_name("file_name").alias("ticker"),
            "file_name",
            parse_price_date("date").alias("date"),
            usable("high").alias("high"),
        )
        .where(F.col("date").isNotNull())
    )


def union_series(*frames: DataFrame) -> DataFrame:
    """Stack separately built price frames by column name (a file scan over many paths
    does this in one read)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
