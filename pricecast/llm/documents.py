"""What the operators share about tables of documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.session import saved

SMALLEST = -(1 << 63)


def word_count(text: Column) -> Column:
    """Words in a text as a bigint; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def with_key(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``_id`` and ``_copy``, never null, which together name a row by its id and text.

    Rows that repeat both are one document delivered twice: they share the key, so joining
    a result back on it treats them alike.
    """
    return df.withColumn("_id", F.coalesce(F.col(id_column).cast("long"), F.lit(SMALLEST))).withColumn(
        "_copy", F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))


def set_apart(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Pack all columns but ``used`` into one, so that their names cannot clash with any other.

    The function returned brings them back into a result, in their places.  Columns that the
    result adds stand at its end and take the place of a packed one of the same name.
    """
    own = [c for c in docs.columns if c in used]
    rest = [c for c in docs.columns if c not in used]
    packed = docs.select(*own, F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest")) if rest else docs

    def restore(result: DataFrame) -> DataFrame:
        added = [c for c in result.columns if c not in packed.columns]
        kept = [c for c in docs.columns if c not in added]
        return result.select(*(F.col(c) if c in own else F.col("rest").getField(c).alias(c) for c in kept), *added)

    return packed, restore


def with_share(rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``_share``, 1 over the number of rows that repeat ``columns``: its sum counts different ones."""
    digest = F.xxhash64(*columns)
    repeated = saved(rows.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "repeated")
    return rows.withColumn("_digest", digest).join(repeated, "_digest", "left").withColumn(
        "_share", 1 / F.coalesce("_n", F.lit(1))).drop("_digest", "_n")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
