"""From raw documents to a training mix: five filtering stages, each written as a table.

``run(spark, data_dir)`` applies ``STAGES`` to the documents of a data folder.  A stage gets
what its predecessor kept and returns the same columns; the last one adds how often the mix
repeats a document.

An empty table passes all stages and stays empty.  Lists of documents to keep or drop grow with the corpus, so they are joined by shuffles and
never broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm import decontamination, lines, mixing, near_duplicates, quality
from pricecast.llm.documents import read, saved, set_apart, with_key

KEY = ["_id", "_copy"]
USED = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_any_columns(stage: Stage) -> Stage:
    """Let a stage take documents with further columns of any name, which it returns unchanged."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        packed, restore = set_apart(docs, USED)
        return restore(stage(spark, packed, data_dir))

    return run_stage


@_with_any_columns
def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep.  Null and blank texts go."""
    keyed = with_key(docs)
    rejected = saved(quality.judge_quality(keyed, keep=tuple(KEY)).where("not kept").select(KEY).distinct(), "rejected")
    return keyed.join(rejected.hint("merge"), KEY, "left_anti").select(docs.columns)


@_with_any_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go.

    Null and blank texts have no passages and stay.
    """
    cut = lines.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


@_with_any_columns
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every class of near copies, once if it was delivered several times.

    Each null or blank text is a class of its own.
    """
    classes = near_duplicates.near_duplicates(docs)
    dropped = classes.join(classes.groupBy("component").agg(F.min(F.struct(*KEY)).alias("first")), "component").where(F.struct(*KEY) != F.col("first"))
    kept = with_key(docs).join(saved(dropped.select(KEY).distinct(), "dropped").hint("merge"), KEY, "left_anti")
    return kept.groupBy(KEY).agg(F.min(F.struct(docs.columns)).alias("row")).select("row.*")


@_with_any_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; null and blank texts hold none."""
    leaks = saved(decontamination.find_contamination(docs, read(spark, data_dir, "benchmark")).select(KEY).distinct(), "leaks")
    return with_key(docs).join(leaks, KEY, "left_anti").select(docs.columns)


@_with_any_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with ``repeats``: how often each is taken.

    Null and blank texts are never taken.
    """
    taken = saved(mixing.mix_sources(docs).where("repeats > 0").groupBy(KEY).agg(F.max("repeats").alias("repeats")), "taken")
    return with_key(docs).join(taken.hint("merge"), KEY).select(*docs.columns, "repeats")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from all documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
