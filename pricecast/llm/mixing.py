"""Mix sources to target weights by balanced sampling.

Each source gets a target number of words.  A document of a source with target 2.3 times its
size is taken twice, and a third time with probability 0.3.  The cube method makes these
choices so that the words and the documents taken from a source add up to what the
probabilities promise: probabilities of a few documents at a time move along a direction
that changes neither total, until one of them is 0 or 1.

Documents of a source are dealt into blocks that are balanced side by side.  Each block
leaves at most two undecided documents, and these meet in the next round, until two are
left for a whole source; they are rounded to the nearest total.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.documents import saved, with_key, word_count
from pricecast.operators.ordering import global_position

WEIGHTS = (5, 2, 1)  # repeated over the sources in code point order
MAX_REPEATS = 3
BLOCK = 2000
SEED = 5
LANDING_SWAPS = 4
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, n_docs, source_size, target): words shared out by weight.

    No source gets more than ``max_repeats`` times its size; what it cannot take is shared
    among the others by weight.  Null counts as a source, the last one.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = global_position(sources, [F.asc_nulls_last("source")], "rank")
    cycle = F.array(*map(F.lit, weights))
    ranked = saved(ranked.withColumn("weight", cycle[((F.col("rank") - 1) % len(weights)).cast("int")]).drop("rank"), "sources")
    full, most = F.lit(False), max_repeats * F.col("source_size")
    level = 0.0
    while True:  # the level rises until no further source is full
        left, weight = ranked.agg(
            F.sum("source_size") - F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not weight or left / weight <= level:
            break
        level = left / weight
        full = F.col("weight") * F.lit(level) > most
    return ranked.select("source", "n_docs", "source_size", F.least(F.col("weight") * F.lit(level), most.cast("double")).alias("target"))


def flight(size: list[int], share: list[float], rng: np.random.Generator) -> list[int]:
    """Move ``share`` in place to 0 or 1, keeping its sum and its size-weighted sum.

    Returns the places of the undecided documents, two at most.
    """
    draws = iter(rng.random(2 * len(size) + 4).tolist())
    active: list[int] = []
    for new in range(len(size)):
        active.append(new)
        while len(active) == 3:
            a, b, c = active
            move = [size[b] - size[c], size[c] - size[a], size[a] - size[b]]
            if not any(move):
                move = [1, -1, 0]
            up = min((1 - share[i]) / m if m > 0 else share[i] / -m for i, m in zip(active, move, strict=True) if m)
            down = min(share[i] / m if m > 0 else (1 - share[i]) / -m for i, m in zip(active, move, strict=True) if m)
            step = up if next(draws) * (up + down) < down else -down
            for i, m in zip(active, move, strict=True):
                moved = share[i] + step * m
                share[i] = 0.0 if moved < _NEAR else 1.0 if moved > 1 - _NEAR else moved
            active = [i for i in active if 0 < share[i] < 1]
    return [i for i in active if 0 < share[i] < 1]


def land(size: np.ndarray, before: np.ndarray, share: np.ndarray, open_: list[int]) -> np.ndarray:
    """Round the undecided documents so that the words taken come closest to ``before``.

    Their sizes may not fit what is missing; then up to ``LANDING_SWAPS`` decided documents
    whose size does are taken or left instead.
    """
    goal = float(size @ before)
    base = share.copy()
    base[open_] = 0
    choice = min(itertools.product((0.0, 1.0), repeat=len(open_)), key=lambda c: abs(goal - size @ base - size[open_] @ np.array(c)))
    base[open_] = choice
    for _ in range(LANDING_SWAPS):
        missing = goal - size @ base
        left = np.abs(missing - size * (1 - 2 * base))
        best = int(left.argmin())
        if left[best] >= abs(missing):
            break
        base[best] = 1 - base[best]
    return base


def _balance(last: bool):
    def balance(table: pa.Table) -> pa.Table:
        # large documents first, so that those left undecided are small
        table = table.sort_by([("size", "descending"), ("_id", "ascending"), ("_copy", "ascending")])
        source, block = table["source"][0].as_py(), table["_block"][0].as_py()
        before = table["share"].to_numpy()
        share = before.tolist()
        open_ = flight(table["size"].to_pylist(), share, np.random.default_rng([SEED, block, zlib.crc32(repr(source).encode())]))
        decided = land(table["size"].to_numpy(), before, np.array(share), open_) if last else share
        return table.set_column(table.schema.get_field_index("share"), "share", pa.array(decided, pa.float64()))

    return balance


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per document: _id, _copy, doc_id, size, source_size, target, repeats and taken words.

    ``repeats`` is how often the mix takes the document, 0 to ``MAX_REPEATS``; runs over the
    same table agree.  A null or blank text has size 0 and is never taken, a null source is a
    source, repeated rows are drawn one by one, and an empty table gives an empty result.
    """
    sizes = saved(with_key(docs.select("doc_id", "source", "text")).select("_id", "_copy", "doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = saved(source_targets(sizes), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target", "n_docs",
                                F.floor(ratio + _NEAR).alias("whole"), F.greatest(ratio - F.floor(ratio + _NEAR), F.lit(0.0)).alias("rest"))
    rows = sizes.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("share", F.when((F.col("size") == 0) | (F.col("rest") < _NEAR), 0.0).otherwise(F.col("rest"))).drop("rest")
    rows = rows.withColumn("_block", F.lit(0).cast("long"))
    undecided = (F.col("share") > 0) & (F.col("share") < 1)
    done = [rows.where(~undecided)]
    rows, most = rows.where(undecided), targets.agg(F.max("n_docs")).first()[0] or 0
    schema = rows.schema
    while True:
        last = most <= BLOCK
        blocks = F.ceil(F.col("n_docs") / BLOCK)
        dealt = rows.withColumn("_block", F.lit(0).cast("long") if last else F.pmod(F.xxhash64("_id", "_copy", F.lit(most)), blocks))
        settled = saved(dealt.groupBy("source", "_block").applyInArrow(_balance(last), schema), "balanced")
        if last:
            done.append(settled)
            break
        done.append(settled.where(~undecided))
        # a block leaves two at most, so the next round has that many rows in a source
        rows = settled.where(undecided).withColumn("n_docs", 2 * F.ceil(F.col("n_docs") / BLOCK))
        most = 2 * -(-most // BLOCK)
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    repeats = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + F.col("share").cast("long")).cast("long")
    return mixed.select("_id", "_copy", "doc_id", "size", "source_size", "target", repeats.alias("repeats"), (F.col("size") * repeats).alias("taken"))
