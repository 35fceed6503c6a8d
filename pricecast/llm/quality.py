"""Quality rules: reject texts whose statistics lie far from those of their language and source.

Each text gives a vector of transformed statistics.  For every (language, source) the
centre and spread of the vectors are estimated by the minimum covariance determinant:
starting from medians, the mean and covariance of the nearest half of the texts are taken
again and again, so junk texts cannot pull the estimate towards themselves.  A text is
rejected when its Mahalanobis distance exceeds a chi-squared cut-off.

Every step is one aggregation over (group, distance bin), so no group is ever held by one
task and the estimates cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.llm.documents import saved
from pricecast.llm.tokens import SHINGLE, SPACE, per_row, shingles, slices, text_buffers, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SMOOTHING = 30.0  # words of typical text added to each text, so that short ones vary less
TYPICAL_WORD = 5.5
FLOORS = (0.08, 0.10, 0.10, 0.10)  # least standard deviation of each feature
SPREAD = 1.9
COVERED = 0.5  # share of a group that the estimate rests on
STEPS = 4
MIN_GROUP = 50  # smaller groups use the estimate of their language, then of all texts
CUTOFF = 28.5  # squared distance: the chi-squared quantile of 1 - 1e-5 for 4 features
BINS_PER_E = 16

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["f0", "f1", "f2", "f3"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated_lines(text: str | None) -> int:
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\v\f\r"):
            repeats += line in seen
            seen.add(line)
    return repeats


def count_batch(column: pa.Array) -> dict[str, np.ndarray]:
    """The five counts of every text in a batch."""
    n = len(column)
    offsets, data = text_buffers(column)
    found = words(offsets, data)
    marks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~SPACE[data] & ((data & 0xC0) != 0x80), out=marks[1:])  # first bytes of characters in words
    chars = marks[offsets[1:]] - marks[offsets[:-1]]
    np.cumsum(_SYMBOL[data], out=marks[1:])
    symbols = marks[offsets[1:]] - marks[offsets[:-1]]
    first, value = shingles(found.row, found.hash)
    row = found.row[first]
    order = np.lexsort((value, row))
    same = (value[order][1:] == value[order][:-1]) & (row[order][1:] == row[order][:-1])
    twice = np.zeros(len(first), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(found.row) + 1, np.int64)
    np.add.at(covered, first[twice], 1)
    np.add.at(covered, first[twice] + SHINGLE, -1)
    repeated = np.cumsum(covered)[:-1] > 0
    return {
        "n_words": per_row(found.row, None, n), "word_chars": chars, "n_symbols": symbols,
        "n_dup_lines": np.array([_repeated_lines(t) for t in column.to_pylist()], np.int64),
        "n_repeat_words": per_row(found.row[repeated], None, n),
    }


def text_statistics(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` plus word, character, symbol and repetition counts of each text."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            counts = count_batch(batch["_text"])
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keep), *(pa.array(counts[c]) for c in COUNTS)], names=[*keep, *COUNTS])

    source = docs.select(*keep, F.col(text_column).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema), *(f"{c} bigint" for c in COUNTS)])
    return source.mapInArrow(count, schema)


def _features() -> list[Column]:
    """Rates on scales where ordinary variation does not depend on the length of the text."""
    n = F.col("n_words") + SMOOTHING
    return [
        F.log((F.col("word_chars") + TYPICAL_WORD * SMOOTHING) / n).alias("f0"),
        F.sqrt(F.col("n_symbols") / n).alias("f1"),
        F.sqrt(F.col("n_dup_lines") / n).alias("f2"),
        F.sqrt(F.col("n_repeat_words") / n).alias("f3"),
    ]


def _factor(moments: DataFrame) -> DataFrame:
    """Cholesky factor (lower rows, flattened) of the covariances in columns c00 .. c33."""
    for i in range(4):
        for j in range(i + 1):
            # the half nearest to the centre spreads less than the whole: 1.9 restores the normal case
            rest = SPREAD * F.col(f"c{j}{i}") + (FLOORS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.select("group", "centre", F.array(*(f"l{i}{j}" for i in range(4) for j in range(i + 1))).alias("factor"))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    y: list[Column] = []
    for i, f in enumerate(FEATURES):
        at = i * (i + 1) // 2
        rest = F.col(f) - F.col("centre")[i]
        for k in range(i):
            rest = rest - F.col("factor")[at + k] * y[k]
        y.append(rest / F.col("factor")[at + i])
    return y[0] * y[0] + y[1] * y[1] + y[2] * y[2] + y[3] * y[3]


def _refit(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: centre and spread of the nearest ``COVERED`` share of each group."""
    near = vectors.join(estimates, "group").withColumn(
        "_bin", F.floor(F.log(F.greatest(_distance(), F.lit(1e-6))) * BINS_PER_E))
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    sums = near.groupBy("group", "_bin").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)),
        *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q{i}{j}") for i, j in pairs))
    before = Window.partitionBy("group").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("group")
    inner = sums.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn(
        "_all", F.sum("n").over(whole)).where(F.col("_before") < COVERED * F.col("_all"))
    total = inner.groupBy("group").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in sums.columns if c[0] in "sq"))
    mean = [F.col(f"s{i}") / F.col("n") for i in range(4)]
    moments = total.select(
        "group", F.array(*mean).alias("centre"),
        *(F.greatest(F.col(f"q{i}{j}") / F.col("n") - mean[i] * mean[j], F.lit(0.0 if i == j else -1e9)).alias(f"c{i}{j}") for i, j in pairs))
    return _factor(moments)


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and spread of every ``group`` of feature vectors, with its number of rows."""
    start = vectors.groupBy("group").agg(
        F.count(F.lit(1)).alias("size"), F.array(*(F.percentile_approx(f, 0.5) for f in FEATURES)).alias("centre"))
    start = saved(start, "medians")
    unit = F.array(*(F.lit(FLOORS[i] if i == j else 0.0) for i in range(4) for j in range(i + 1)))
    estimates = start.select("group", "centre", unit.alias("factor"))
    for _ in range(STEPS):
        estimates = saved(_refit(vectors, estimates), "estimates")
    return estimates.join(start.select("group", "size"), "group")


def judge_quality(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), language: str = "lang", source: str = "source") -> DataFrame:
    """Columns ``keep``, the counts, ``base_failed``, ``distance`` (squared) and ``kept`` of every text.

    A null or blank text has no words and fails.  A null language or source is a value of
    its own.  Groups under ``MIN_GROUP`` texts are judged by their language, languages
    under it by all texts.  An empty table gives an empty result, repeated rows are judged
    alike, and further columns of ``docs`` do not matter.
    """
    named = docs.select(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keep)), F.col(language).alias("_lang"),
                        F.col(source).alias("_source"), F.col("text").alias("text"))
    keys = [f"k{i}" for i in range(len(keep))]
    stats = saved(text_statistics(named, [*keys, "_lang", "_source"]).select(
        "*", *_features(),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed")), "statistics")
    levels = {
        "narrow": F.to_json(F.struct(F.lit(2).alias("level"), "_lang", "_source")),
        "middle": F.to_json(F.struct(F.lit(1).alias("level"), "_lang")),
        "wide": F.to_json(F.struct(F.lit(0).alias("level"))),
    }
    stats = stats.select("*", *(c.alias(name) for name, c in levels.items()))
    vectors = stats.where("n_words > 0").select(*FEATURES, F.explode(F.array(*levels)).alias("group"))
    estimates = saved(robust_estimates(vectors).select("group", "size", F.struct("centre", "factor").alias("fit")), "groups")
    judged = stats
    for name in levels:
        side = estimates.select(F.col("group").alias(name), F.col("size").alias(f"{name}_size"), F.col("fit").alias(f"{name}_fit"))
        judged = judged.join(side, name, "left")
    fit = F.when(F.col("narrow_size") >= MIN_GROUP, F.col("narrow_fit")).when(
        F.col("middle_size") >= MIN_GROUP, F.col("middle_fit")).otherwise(F.col("wide_fit"))
    judged = judged.withColumn("_fit", fit).withColumn("centre", F.col("_fit.centre")).withColumn("factor", F.col("_fit.factor"))
    judged = judged.withColumn("distance", _distance())
    return judged.select(
        *(F.col(k).alias(name) for k, name in zip(keys, keep, strict=True)), *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= CUTOFF)).alias("kept"))
