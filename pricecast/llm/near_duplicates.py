"""Join texts whose five-word shingles overlap, with a MinHash LSH forest.

Every text gets one label per tree: eight minimum hashes of its shingles, a byte of each.
Texts whose labels share a prefix in some tree are candidates.  The prefix is as long as
two texts at the threshold share in some tree with the target recall.

All candidates of a prefix are compared by their labels, which tell how alike two texts are
to within a few hundredths; those that may reach the threshold form a group.  All texts of
a group are then compared on their exact shingle sets.  Both steps deal large groups into
parts and compare every two parts in a task of their own.  A task returns a count for each
text and just enough links to connect what belongs together, so its result does not grow
with the number of pairs.

Texts with equal shingle sets are one class from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.documents import SMALLEST, saved, with_key
from pricecast.llm.tokens import SHINGLE, mix, shingles, slices, text_buffers, words
from pricecast.operators.components import connected_components

SIMILARITY = 0.8
RECALL = 0.995
TREES, DEPTH = 16, 8
SPREADS = 5.5  # standard deviations that labels may understate a similarity; about one pair in 10 million exceeds them
LABEL_PART, TEXT_PART = 512, 256  # members of one part of a large group
PART_BYTES = 2 << 20  # text in one part
BIN_LABELS = 1000  # small groups share a task's call up to this size
SLAB_COLUMNS = 4096

_KEYS = np.random.default_rng(3).integers(1, 1 << 32, (2, TREES * DEPTH), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Longest prefix that two texts of this similarity share in some tree with the given recall."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets by text and the sorted, distinct shingle hashes of each.

    A text of one to four words is one shingle; a text without words has none.
    """
    found = words(*text_buffers(column))
    first, value = shingles(found.row, found.hash)
    row = found.row[first]
    count = np.bincount(found.row, minlength=len(column))
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        start = np.searchsorted(found.row, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE - 1):
            there = count[short] > k
            whole[there] = mix(whole[there] + found.hash[start[there] + k])
        row, value = np.r_[row, short], np.r_[value, whole]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    return np.searchsorted(row, np.arange(len(column) + 1)), value


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, class (digest of the shingle set) and the label of each tree."""
    for batch in slices(batches, "text"):
        offsets, value = shingle_sets(batch["text"])
        full = np.flatnonzero(np.diff(offsets))
        start = offsets[full]
        folded = (value ^ (value >> np.uint64(32))).astype(np.uint32)
        least = np.empty((len(full), TREES * DEPTH), np.uint8)
        for k in range(TREES * DEPTH if len(full) else 0):
            low = np.minimum.reduceat(folded * _KEYS[0, k] + _KEYS[1, k], start)
            least[:, k] = (low * np.uint32(0x9E3779B1)) >> np.uint32(24)
        digest = np.empty((len(full), 2), ">u8")
        if len(full):
            digest[:, 0] = np.add.reduceat(value, start)
            digest[:, 1] = np.add.reduceat(mix(value), start)
        labels = least.reshape(-1, DEPTH).view(">i8").astype(np.int64).ravel()
        take = pa.array(full)
        yield pa.RecordBatch.from_arrays(
            [batch["_id"].take(take), batch["_copy"].take(take), pa.array([d.tobytes() for d in digest], pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * TREES), pa.array(labels))],
            names=["_id", "_copy", "class", "labels"])


def least_agreement(similarity: float) -> int:
    """Label bytes that two texts of this similarity agree on at least, but for very rare cases."""
    n = TREES * DEPTH
    return int(max(0, n * similarity - SPREADS * (n * similarity * (1 - similarity)) ** 0.5))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes is connected to by the edges a-b."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    return root


def _dealt(rows: DataFrame, group: Column, parts: Column, n_bins: int) -> DataFrame:
    """Add ``part`` and the key (bin, low, high) of every task that compares the row's part with another."""
    own = F.pmod(F.xxhash64("class"), parts).cast("int")
    dealt = rows.withColumn("part", own).withColumn("bin", F.when(parts > 1, group).otherwise(F.pmod(group, F.lit(n_bins))))
    return dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))).withColumn(
        "low", F.least("part", "_other")).withColumn("high", F.greatest("part", "_other")).drop("_other")


def _compare_labels(agreement: int):
    def compare(table: pa.Table) -> pa.Table:
        """Connect the texts of each prefix whose labels agree in enough bytes."""
        table = table.combine_chunks()
        group, part = table["group"].to_numpy(), table["part"].to_numpy()
        order = np.argsort(group, kind="stable")
        group, part = group[order], part[order]
        names = table["class"].take(pa.array(order))
        label = np.array([np.frombuffer(b, np.uint8) for b in table["signature"].to_pylist()])[order]
        across = table["low"][0].as_py() != table["high"][0].as_py()
        ends = [np.zeros((2, 0), np.int64)]
        for step in range(1, len(group)):
            a = np.flatnonzero(group[step:] == group[:-step])
            if not len(a):
                break
            if across:
                a = a[part[a] != part[a + step]]
            a = a[(label[a] == label[a + step]).sum(axis=1) >= agreement]
            ends.append(np.stack([a, a + step]))
        root = _roots(len(group), *np.concatenate(ends, axis=1))
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": names.take(pa.array(joined)), "b": names.take(pa.array(root[joined]))})

    return compare


def groups(classes: DataFrame, similarity: float) -> DataFrame:
    """(class, group) of all texts that some other text may be like, by their labels."""
    prefix = prefix_length(similarity)
    labels = classes.select("class", F.posexplode("labels").alias("tree", "label")).select(
        "class", F.xxhash64("tree", F.shiftright("label", 8 * (DEPTH - prefix))).alias("group"))
    shared = labels.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    labels = saved(labels.join(shared, "group"), "labels")
    signature = F.unhex(F.array_join(F.transform("labels", lambda x: F.lpad(F.hex(x), 16, "0")), ""))
    rows = labels.join(classes.select("class", signature.alias("signature")), "class")
    dealt = _dealt(rows, F.col("group"), F.ceil(F.col("n") / LABEL_PART), labels.count() // BIN_LABELS + 1)
    links = dealt.select("bin", "low", "high", "group", "part", "class", "signature").groupBy("bin", "low", "high").applyInArrow(
        _compare_labels(least_agreement(similarity)), "a binary, b binary")
    return saved(connected_components(links).toDF("class", "group"), "groups")


def alike(offsets: np.ndarray, value: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the shingle sets overlap enough, as a matrix; none with itself."""
    n, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    order = np.argsort(value[offsets[0] : offsets[-1]], kind="stable")
    row, ordered = row[order], value[offsets[0] : offsets[-1]][order]
    column = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
    several = np.bincount(column)[column] > 1
    row, column = row[several], column[several]
    column = np.cumsum(np.r_[0, column[1:] != column[:-1]])[: len(row)]
    common = np.zeros((n, n))
    for low in range(0, int(column[-1]) + 1 if len(row) else 0, SLAB_COLUMNS):
        start, end = np.searchsorted(column, [low, low + SLAB_COLUMNS])
        there = np.zeros((n, int(column[end - 1]) - low + 1), np.float32)
        there[row[start:end], column[start:end] - low] = 1
        common += there @ there.T
    enough = common / np.maximum(size[:, None] + size[None, :] - common, 1) >= similarity
    np.fill_diagonal(enough, False)
    return enough


def _verify(similarity: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links of every text to the others of its group, and one text it is connected to."""
        table = table.combine_chunks().sort_by("group").combine_chunks()
        group, part = table["group"].combine_chunks().dictionary_encode().indices.to_numpy(), table["part"].to_numpy()
        offsets, value = shingle_sets(table["text"].combine_chunks())
        across = table["low"][0].as_py() != table["high"][0].as_py()
        to, n_links = np.arange(len(group)), np.zeros(len(group), np.int64)
        edge = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        for low, high in zip(edge[:-1], edge[1:], strict=True):
            linked = alike(offsets[low : high + 1], value, similarity)
            if across:
                linked &= part[low:high, None] != part[None, low:high]
            n_links[low:high] = linked.sum(axis=1)
            to[low:high] = low + _roots(high - low, *np.nonzero(linked))
        kept = pa.array(np.flatnonzero(n_links))
        names = table["class"]
        return pa.table({"a": names.take(kept), "b": names.take(pa.array(to)).take(kept), "n_links": pa.array(n_links).take(kept)})

    return verify


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """_id, _copy, component, class_id and n_links of every row: near copies of one text share a class.

    ``component`` names a class by its content.  ``class_id`` is the smallest doc_id in it, or
    a hash of ``component`` if no member has a doc_id or another class has the same smallest
    one.  ``n_links`` counts the different texts that the row's text is like.  Links are
    transitive: texts joined through a third are in one class.  Null and blank texts have no
    shingles; each is a class of its own.  Repeated rows share class and links; an empty
    table gives an empty result.
    """
    keyed = with_key(docs.select("doc_id", "text"))
    signed = saved(keyed.select("_id", "_copy", "text").mapInArrow(
        _signatures, "_id bigint, _copy bigint, class binary, labels array<bigint>"), "signatures")
    # one row for each different shingle set, with the document whose text stands for it
    classes = saved(signed.groupBy("class").agg(F.min(F.struct("_id", "_copy")).alias("first"), F.first("labels").alias("labels")), "classes")
    wanted = saved(classes.select("class", "first._id", "first._copy").join(groups(classes, similarity), "class"), "wanted")
    # the wanted keys grow with the corpus, so they are joined by a shuffle at every size
    texts = saved(keyed.join(wanted.hint("merge"), ["_id", "_copy"]).select("class", "group", "text").dropDuplicates(["class"]), "texts")
    size = F.sum(F.octet_length("text"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / TEXT_PART, size / PART_BYTES))
    large = saved(texts.groupBy("group").agg(parts.alias("parts")).where("parts > 1"), "large-groups")
    n_bins = (texts.agg(size).first()[0] or 0) // (2 * PART_BYTES) + 1
    dealt = _dealt(texts.join(large, "group", "left"), F.xxhash64("group"), F.coalesce("parts", F.lit(1)), n_bins)
    links = saved(dealt.select("bin", "low", "high", "group", "part", "class", "text").groupBy("bin", "low", "high").applyInArrow(
        _verify(similarity), "a binary, b binary, n_links bigint"), "links")
    joined = connected_components(links)
    n_links = links.groupBy(F.col("a").alias("class")).agg(F.sum("n_links").alias("n_links"))
    members = signed.select("_id", "_copy", "class").distinct().join(
        joined.toDF("class", "component"), "class", "left").join(n_links, "class", "left").withColumn("component", F.coalesce("component", "class"))
    members = members.select("_id", "_copy", F.hex("component").alias("component"), "n_links")
    rows = saved(keyed.select("_id", "_copy").join(members, ["_id", "_copy"], "left").select(
        "_id", "_copy", F.coalesce("component", F.concat_ws(":", "_id", "_copy")).alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "members")
    own = F.xxhash64("component")
    names = rows.groupBy("component").agg(F.min(F.when(F.col("_id") != SMALLEST, F.col("_id"))).alias("least")).select(
        "component", F.coalesce("least", own).alias("least"))
    shared = names.groupBy("least").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    names = names.join(shared, "least", "left").select("component", F.when(F.col("n") > 1, own).otherwise(F.col("least")).alias("class_id"))
    return rows.join(names, "component").select("_id", "_copy", "component", "class_id", "n_links")
