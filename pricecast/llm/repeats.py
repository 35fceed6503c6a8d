"""Remove every byte that lies in a 100-byte string occurring earlier in the corpus.

Suffix arrays need the texts they compare in one place.  Equal 100-byte strings are brought
together by their anchor, the 20 bytes with the smallest hash among them: neighbouring
strings share an anchor and travel as one segment, and a hash of the anchor names the shard.
Each shard drops segments whose anchor or whole content settles the matter, builds a suffix
array over the rest by Larsson and Sadakane's doubling of sorted prefixes (8, 16, 32, 64, 100
bytes, always within groups that are still equal), and reads off where neighbours share
100 bytes.

A slice of text sends each different segment once and settles its own repeats, so a passage
that a third of all documents share reaches its shard once per slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.documents import with_key
from pricecast.llm.tokens import mix, range_hashes, running_hash, slices, text_buffers

LENGTH = 100
ANCHOR = 20
PLACES = LENGTH - ANCHOR + 1  # of an anchor in a string
SHARD_BYTES = 6 << 20  # segment text that one shard sorts
EXPANSION = 3.6  # segments overlap by 99 bytes
SLICE = 2 << 20
LEVEL = 6
DICTIONARY_TEXTS, DICTIONARY_BYTES = 2000, 112_640  # a sample that only helps compression

# one segment: document, hash that tells apart texts with the same id, first byte, strings, place of the anchor, text there?
SEGMENT = np.dtype([("id", "<i8"), ("copy", "<i8"), ("start", "<i8"), ("strings", "<u4"), ("anchor", "<u1"), ("text", "<u1")])


def segments(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte, number of strings, anchor's first byte, anchor hash and content hash of every segment."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    total, down = running_hash(data)
    grams = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    bits = np.uint64(max(20, int(len(data)).bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # ties go to the first
    width = 1
    while width * 2 <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[PLACES - width : PLACES - width + n])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + LENGTH <= offsets[row + 1]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    strings = np.diff(np.r_[start, n])
    start, strings = start[inside[start]], strings[inside[start]]
    end = start + strings + LENGTH - 1
    content = mix((total[end] - total[start]) * down[start] + strings.astype(np.uint64))
    return row[start], start, strings, at[start], grams[at[start]], content


def _dictionary(docs: DataFrame) -> bytes:
    """Common pieces of some texts, so that even short packets compress well."""
    some = docs.select(F.substring("text", 1, 4000).alias("text")).where(F.length("text") > 200).limit(DICTIONARY_TEXTS).toArrow()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [t.encode() for t in some["text"].to_pylist()]).as_bytes()
    except zstandard.ZstdError:  # too few texts to learn from
        return b""


def _delivered_again(ordered: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Segments at the very place of the one before: their document was delivered twice."""
    same = alike.copy()
    for name in ("id", "copy", "start"):
        same[1:] &= ordered[name][1:] == ordered[name][:-1]
    return same


def _send(n_shards: int, dictionary: bytes):
    """Cut slices into segments and pack those of each shard into one compressed row."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in slices(batches, "text", SLICE):
            offsets, data = text_buffers(batch["text"])
            row, start, strings, at, anchor, content = segments(offsets, data)
            if not len(row):
                continue
            found = np.zeros(len(row), SEGMENT)
            found["id"], found["copy"] = batch["_id"].to_numpy()[row], batch["_copy"].to_numpy()[row]
            found["start"], found["strings"], found["anchor"] = start - offsets[row], strings, at - start
            order = np.lexsort((found["start"], found["copy"], found["id"], content, anchor))
            first = np.ones(len(order), bool)
            first[1:] = (anchor[order][1:] != anchor[order][:-1]) | (content[order][1:] != content[order][:-1])
            found["text"][order] = first
            own = np.sort(order[~_delivered_again(found[order], ~first)])
            found, shard, start, strings = found[own], anchor[own] % np.uint64(n_shards), start[own], strings[own]
            shard = shard.astype(np.int32)
            order = np.argsort(shard, kind="stable")
            cut = np.flatnonzero(np.r_[True, np.diff(shard[order]) > 0])
            headers, texts = [], []
            for low, high in zip(cut, [*cut[1:], len(order)], strict=True):
                own = order[low:high]
                # column by column, as equal fields compress well together
                headers.append(pack.compress(b"".join(found[name][own].tobytes() for name in SEGMENT.names)))
                own = own[found["text"][own] == 1]
                texts.append(pack.compress(_gather(data, start[own], strings[own] + LENGTH - 1).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(shard[order][cut]), pa.array(headers, pa.binary()), pa.array(texts, pa.binary())],
                                             names=["shard", "segments", "texts"])

    return send


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given byte ranges, one after the other."""
    to = np.cumsum(length) - length
    return data[np.repeat(start - to, length) + np.arange(int(length.sum()))]


def _unpack(table: pa.Table, dictionary: bytes) -> tuple[np.ndarray, np.ndarray]:
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    parts = []
    for header in table["segments"].to_pylist():
        raw = unpack.decompress(header)
        part, at = np.zeros(len(raw) // SEGMENT.itemsize, SEGMENT), 0
        for name in SEGMENT.names:
            kind = SEGMENT[name]
            part[name] = np.frombuffer(raw, kind, len(part), at)
            at += len(part) * kind.itemsize
        parts.append(part)
    return np.concatenate(parts), np.frombuffer(b"".join(unpack.decompress(t) for t in table["texts"].to_pylist()), np.uint8)


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks 0, 1, ... of the keys; equal keys share a rank."""
    order = np.argsort(keys, kind="stable")
    step = np.zeros(len(keys), np.int64)
    step[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(step)
    return rank


def equal_strings(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each start in ``text``; equal numbers mean equal strings of ``LENGTH`` bytes.

    Ranks of all suffixes by their first 8 bytes are refined by doubling; a start leaves as
    soon as no other suffix shares its prefix, and gets a number of its own.
    """
    n = len(text)
    padded = np.r_[text, np.zeros(2 * LENGTH, np.uint8)]
    prefix = np.zeros(n, np.uint64)
    for k in range(8):
        prefix = prefix << np.uint64(8) | padded[k : n + k]
    rank, width = _dense(prefix), 8
    while width < LENGTH:
        step = min(width, LENGTH - width)
        further = np.minimum(np.arange(n) + step, n - 1)
        shared = np.bincount(rank) > 1
        open_ = np.flatnonzero(shared[rank])  # groups that are still equal
        fresh = rank * np.int64(n + 1)
        fresh[open_] += rank[further[open_]] + 1
        rank, width = _dense(fresh), width + step
    return rank[starts]


def _settle(table: pa.Table, dictionary: bytes) -> pa.Table:
    """Strings of one shard that start earlier elsewhere, as runs (document, first string, strings)."""
    found, text = _unpack(table, dictionary)
    gone = [found[found["text"] == 0]]  # settled where they were cut
    own = found[found["text"] == 1]
    length = own["strings"].astype(np.int64) + LENGTH - 1
    at = np.cumsum(length) - length
    anchor = range_hashes(text, at + own["anchor"], at + own["anchor"] + ANCHOR)
    content = range_hashes(text, at, at + length)
    order = np.lexsort((own["start"], own["copy"], own["id"], content, anchor))
    own, at, anchor, content = own[order], at[order], anchor[order], content[order]
    same_anchor = np.r_[False, anchor[1:] == anchor[:-1]]
    copied = same_anchor & np.r_[False, content[1:] == content[:-1]]
    gone.append(own[copied & ~_delivered_again(own, copied)])
    own, at, anchor = own[~copied], at[~copied], anchor[~copied]
    alike = np.r_[anchor[1:] == anchor[:-1], False] if len(anchor) else np.zeros(0, bool)
    several = alike | np.r_[False, alike[:-1]] if len(alike) else alike
    own, at = own[several], at[several]
    if len(own):
        strings = own["strings"].astype(np.int64)
        text = _gather(text, at, strings + LENGTH - 1)
        at = np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
        segment = np.repeat(np.arange(len(own)), strings)
        nth = np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
        name = equal_strings(text, at[segment] + nth)
        start = own["start"][segment] + nth
        order = np.lexsort((start, own["copy"][segment], own["id"][segment], name))
        later = np.zeros(len(name), bool)
        later[order[1:]] = name[order][1:] == name[order][:-1]
        edge = np.flatnonzero(later & ~np.r_[False, later[:-1] & (segment[1:] == segment[:-1])])
        end = np.flatnonzero(later & ~np.r_[later[1:] & (segment[1:] == segment[:-1]), False])
        run = own[segment[edge]].copy()
        run["start"], run["strings"] = start[edge], end - edge + 1
        gone.append(run)
    out = np.concatenate(gone)
    return pa.table({"_id": out["id"], "_copy": out["copy"], "start": out["start"], "strings": out["strings"].astype(np.int64)})


def _pack(dictionary: bytes):
    """Compress each text for the shuffle that brings it to its runs."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in slices(batches, "text"):
            texts = pa.array([packer.compress(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "_id", "_copy")), texts], names=["doc_id", "_id", "_copy", "packed"])

    return pack


def _cut(dictionary: bytes):
    """Unpack the texts, a few megabytes at a time, and take their runs out."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            low, held, rows = 0, 0, []
            for row in range(batch.num_rows):
                own = np.frombuffer(unpack.decompress(batch["packed"][row].as_py()), np.uint8)
                runs = batch["runs"][row].values
                edge = np.zeros(len(own) + 1, np.int64)
                if runs is not None and len(runs):
                    start, strings = (runs.field(f).to_numpy() for f in ("start", "strings"))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + strings + LENGTH - 1, -1)
                covered = np.cumsum(edge)[:-1] > 0
                spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
                rows.append((len(own), int(covered.sum()), spans, own[~covered].tobytes()))
                held += len(own)
                if held >= SLICE or row == batch.num_rows - 1:
                    sizes, removed, spans, kept = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].slice(low, len(rows)), *(pa.array(n, pa.int64()) for n in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
                    low, held, rows = row + 1, 0, []

    return cut


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept`` (the remaining bytes) of every text.

    The earlier occurrence stays: the one with the smaller doc_id (null first), or the one
    further ahead in the same text.  What is left may break a character, so it is binary.
    A null text is empty; texts under 100 bytes stay whole.  Rows that repeat doc_id and
    text are one document delivered twice and get the same result; an empty table gives an
    empty result.
    """
    rows = with_key(docs.select("doc_id", "text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(1, int(size * EXPANSION / SHARD_BYTES))
    dictionary = _dictionary(rows)
    packed = rows.select("_id", "_copy", "text").mapInArrow(_send(n_shards, dictionary), "shard int, segments binary, texts binary")
    runs = packed.groupBy("shard").applyInArrow(lambda table: _settle(table, dictionary), "_id bigint, _copy bigint, start bigint, strings bigint")
    per_text = runs.groupBy("_id", "_copy").agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = rows.mapInArrow(_pack(dictionary), f"doc_id {kind}, _id bigint, _copy bigint, packed binary")
    return texts.join(per_text.hint("merge"), ["_id", "_copy"], "left").select("doc_id", "packed", "runs").mapInArrow(
        _cut(dictionary), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
