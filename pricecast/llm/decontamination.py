"""Find benchmark passages in documents, with some words replaced, by spaced seeds.

A seed is a mask over neighbouring words that ignores some of them, so a replaced word under
a gap does not hide the passage.  Seeds of documents are first looked up in a bit table of
the benchmark's seeds, whose size is fixed; the few that pass are joined with the
benchmark's seeds, and the words around each hit are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.documents import saved, with_key
from pricecast.llm.tokens import mix, slices, text_buffers, words

MASKS = ("111111", "1101011001", "11001000101001")
TABLE_BITS = 26  # 8 MB, whatever the benchmark's size
REACH = 64  # words compared on each side of a hit
MIN_MATCHED = 13  # words; of a shorter item, MIN_SHARE of its words
MIN_SHARE = 0.8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def seeds(row: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the first word and the hash of every place where it fits into a text."""
    for nth, mask in enumerate(MASKS):
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, nth + 1, np.uint64)
        for k, bit in enumerate(mask):
            if bit == "1":
                total = total * _FACTOR + hashes[k : k + n]
        first = np.flatnonzero(row[:n] == row[len(mask) - 1 :])
        yield first, mix(total[first])


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _benchmark_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = words(*text_buffers(batch["text"]))
        cut = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
        per_item: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for first, value in seeds(found.row, found.hash):
            for i, h in zip(first.tolist(), _signed(value).tolist(), strict=True):
                r = int(found.row[i])
                per_item[r].append({"at": i - int(cut[r]), "seed": h})
        tokens = pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), pa.array(_signed(found.hash)))
        kind = pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["item_id"], tokens, pa.array(per_item, kind)], names=["item_id", "tokens", "seeds"])


def _seed_table(seed_rows: DataFrame) -> np.ndarray:
    """Bit table of all seeds, put together by Spark and fetched as at most 2**20 words."""
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - TABLE_BITS}) & 63 as int))")
    rows = seed_rows.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def _candidates(shared):
    kind = pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in slices(batches, "text"):
            found = words(*text_buffers(batch["text"]))
            hits = []
            for first, value in seeds(found.row, found.hash):
                slot = (value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                known = (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                hits.append((first[known], value[known]))
            at = np.concatenate([a for a, _ in hits]) if hits else np.zeros(0, np.int64)
            value = np.concatenate([v for _, v in hits]) if hits else np.zeros(0, np.uint64)
            order = np.argsort(at, kind="stable")
            at, value = at[order], value[order]
            # hits whose surroundings touch share a stretch of the document
            new = np.flatnonzero(np.r_[True, (np.diff(at) > 2 * REACH) | (np.diff(found.row[at]) > 0)]) if len(at) else at
            cut = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
            rows, starts, tokens, inside = [], [], [], []
            for low, high in zip(new, np.r_[new, len(at)][1:], strict=True):
                r = int(found.row[at[low]])
                start, end = max(cut[r], at[low] - REACH), min(cut[r + 1], at[high - 1] + REACH)
                rows.append(r)
                starts.append(int(start - cut[r]))
                tokens.append(_signed(found.hash[start:end]))
                inside.append([{"at": int(a - start), "seed": s} for a, s in zip(at[low:high], _signed(value[low:high]).tolist(), strict=True)])
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(take), batch["_copy"].take(take), pa.array(starts, pa.int32()), pa.array(tokens, pa.list_(pa.int64())), pa.array(inside, kind)],
                names=["_id", "_copy", "start", "tokens", "hits"])

    return find


def aligned(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best stretch of an alignment: first word in the document, length and equal words.

    Every different word costs four equal ones, so over 80 % of the best stretch is equal.
    """
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    same = item[low:high] == document[low + shift : high + shift]
    score = np.r_[0, np.cumsum(np.where(same, 1, -4))]
    lowest = np.minimum.accumulate(score)
    end = int(np.argmax(score - lowest))
    start = int(np.argmin(score[: end + 1]))
    return low + shift + start, end - start, int(same[start:end].sum())


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            document, item = (batch[c][row].values.to_numpy(zero_copy_only=False) for c in ("tokens", "item"))
            at, length, matched = aligned(document, item, batch["shift"][row].as_py())
            if matched >= min(MIN_MATCHED, MIN_SHARE * len(item)):
                found.append((row, batch["start"][row].as_py() + at, length, matched))
        rows, *numbers = zip(*found, strict=True) if found else ((), (), (), ())
        take = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].take(take) for c in ("_id", "_copy", "item_id")), *(pa.array(n, pa.int64()) for n in numbers)],
            names=["_id", "_copy", "item_id", "start_word", "n_words", "n_matched"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(_id, _copy, item_id, start_word, n_words, n_matched): the longest overlap of each pair.

    An overlap has at least ``MIN_MATCHED`` equal words, or ``MIN_SHARE`` of the words of a
    shorter item, and over 80 % equal words from its first to its last.  Items of fewer words
    than the shortest seed, null and blank texts never match.  Rows that repeat doc_id and
    text count once; empty tables give an empty result.
    """
    spark = docs.sparkSession
    kind = benchmark.schema["item_id"].dataType.simpleString()
    items = saved(benchmark.select("item_id", "text").distinct().mapInArrow(
        _benchmark_words, f"item_id {kind}, tokens array<bigint>, seeds array<struct<at:int,seed:bigint>>").withColumn(
        "_item", F.xxhash64("item_id", "tokens")), "benchmark")
    seed_rows = items.select("_item", F.explode("seeds").alias("s")).select("_item", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed"))
    shared = spark.sparkContext.broadcast(_seed_table(seed_rows))
    stretches = saved(with_key(docs.select("doc_id", "text")).select("_id", "_copy", "text").mapInArrow(
        _candidates(shared), "_id bigint, _copy bigint, start int, tokens array<bigint>, hits array<struct<at:int,seed:bigint>>"), "stretches")
    place = ["_id", "_copy", "start"]
    hits = stretches.select(*place, F.explode("hits").alias("h")).select(*place, F.col("h.at").alias("at"), F.col("h.seed").alias("seed"))
    pairs = hits.join(seed_rows, "seed").select(*place, "_item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    both = pairs.join(stretches.select(*place, "tokens").dropDuplicates(place), place).join(
        items.select("_item", "item_id", F.col("tokens").alias("item")), "_item")
    found = both.select("_id", "_copy", "start", "tokens", "item_id", "item", "shift").mapInArrow(
        _verify, f"_id bigint, _copy bigint, item_id {kind}, start_word bigint, n_words bigint, n_matched bigint")
    best = F.max(F.struct("n_matched", "n_words", -F.col("start_word"))).alias("b")
    return found.groupBy("_id", "_copy", "item_id").agg(best).select(
        "_id", "_copy", "item_id", (-F.col("b.col3")).alias("start_word"), "b.n_words", "b.n_matched")
