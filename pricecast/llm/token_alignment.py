"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so they can be compared by where their tokens
end.  Places where both end a token cut a text into groups.  Most groups hold one token of
each side, and such stretches keep the same shift between the two indices: growing slices
of both lists of ends are compared at that shift, so a stretch of n groups costs about log n
comparisons.  Only where the lists part are tokens followed one by one, until both end
again at the same byte; the shift found there holds for the next stretch.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.llm.documents import saved
from pricecast.llm.tokens import slices

PIECE_CHARS = 1 << 16  # longer texts are encoded in pieces of about this size
BLOCK_BYTES = 1 << 20  # text aligned at once; one longer text is taken alone
# how byte-level tokenizers cut a text into words before they join bytes
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
_MARK = "▁"  # stands for a space in the pieces of the second tokenizer


@dataclass
class Tokenizers:
    """A byte-level tokenizer (a), one of sentence pieces (b), and the bytes of their tokens."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides; None if the tokens of either do not spell a space and the text."""
        sides: tuple[list[int], list[int]] = ([], [])
        for piece in _pieces(text):
            spelled = f" {piece}".encode()
            ids = self.a.encode_ordinary(f" {piece}"), self.b.encode(piece)
            for side, new, table in zip(sides, ids, (self.bytes_a, self.bytes_b), strict=True):
                if b"".join([table[i] for i in new]) != spelled:
                    return None
                side.extend(new)
        return np.array(sides[0], np.int64), np.array(sides[1], np.int64)


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text at single spaces between letters or digits, where no token of either side spans."""
    at = 0
    while len(text) - at > PIECE_CHARS and (cut := _CUT.search(text, at + PIECE_CHARS)):
        yield text[at : cut.start()]
        at = cut.end()
    if at < len(text):
        yield text[at:]


def _byte_level(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by bytes: printable Latin-1 characters stand for themselves, the code points from 256 for the other bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    return {bytes([byte[c] for c in token]): i for token, i in vocabulary.items()}


@lru_cache(maxsize=1)
def load(model_a: bytes, model_b: bytes) -> Tokenizers:
    """Build both tokenizers from the contents of their files, once in each Python process."""
    a, b = json.loads(model_a), sentencepiece.SentencePieceProcessor(model_proto=model_b)
    special, vocabulary = {t["content"] for t in a["added_tokens"]}, a["model"]["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in a["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the byte-level tokenizer do not follow the order of its merges")
    ranks = _byte_level({t: i for t, i in vocabulary.items() if t not in special})
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        bytes_a[i] = token
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace(_MARK, " ").encode() for i in range(b.get_piece_size()) for p in [b.id_to_piece(i)]]
    return Tokenizers(tiktoken.Encoding("byte level", pat_str=WORD, mergeable_ranks=ranks, special_tokens={}), b, bytes_a, bytes_b)


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Token pairs of two lists of ends that finish at the same byte.

    The first result holds the pairs of tokens that end together, which close the groups;
    the second all other pairs that overlap.  Each has one row of indices for either side.
    """
    starts_a: list[int] = []
    starts_b: list[int] = []
    lengths: list[int] = []
    other_a: list[int] = []
    other_b: list[int] = []
    i = j = 0
    while i < len(a):
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            other_a.append(i)
            other_b.append(j)
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        length = 1
        left = len(a) - i
        if length < left and a[i + 1] == b[j + 1]:
            length = step = 2
            while length < left and a[i + length : i + length + step] == b[j + length : j + length + step]:
                length += step
                step *= 2
            while step > 1:
                step //= 2
                if a[i + length : i + length + step] == b[j + length : j + length + step]:
                    length += step
            length = min(length, left)
        starts_a.append(i)
        starts_b.append(j)
        lengths.append(length)
        i, j = i + length, j + length
    first, second, length = (np.array(x, np.int64) for x in (starts_a, starts_b, lengths))
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.stack([np.repeat(first, length), np.repeat(second, length)]) + within, np.array([other_a, other_b], np.int64)


def _written(ids: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all groups as ``a1,a2|b1;a3|b2;`` and how many of them each group takes."""
    close = ends + 1  # tokens of either side up to the end of each group
    size = np.diff(close, prepend=0)
    before = close - size
    order = np.concatenate([np.arange(len(ids[0])) + np.repeat(before[1], size[0]), np.arange(len(ids[1])) + np.repeat(close[0], size[1])])
    token, mark = np.empty(len(order), np.int64), np.full(len(order), ord(","), np.uint8)
    token[order] = np.concatenate(ids)
    mark[order[ends[0]]], mark[order[len(ids[0]) + ends[1]]] = ord("|"), ord(";")
    digits = np.char.str_len(names := np.arange(token.max(initial=0) + 1).astype("S"))
    table = np.zeros((len(names), names.itemsize + 1), np.uint8)
    table[:, :-1] = names.view(np.uint8).reshape(len(names), -1)
    width = digits[token]
    text = table[token]
    text[np.arange(len(token)), width] = mark
    total = np.concatenate([[0], np.cumsum(width + 1)])
    return text[np.arange(text.shape[1]) <= width[:, None]], np.diff(total[close.sum(0)], prepend=0)


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, block bigint, places array<int>, pairs array<bigint>, times array<bigint>"


def _align_batches(models, keep: list[str], digest: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load(*models.value)
        size_a, size_b = (np.array([len(t) for t in table]) for table in (both.bytes_a, both.bytes_b))
        for batch in slices(batches, "_text", BLOCK_BYTES):
            coded = [both.encode(t) if t else None for t in batch["_text"].to_pylist()]
            ids = tuple(np.concatenate([np.zeros(0, np.int64), *(c[k] for c in coded if c)]) for k in (0, 1))
            n_a, n_b = (np.array([len(c[k]) if c else 0 for c in coded]) for k in (0, 1))
            together, other = align(np.cumsum(size_a[ids[0]]).tolist(), np.cumsum(size_b[ids[1]]).tolist())
            text_of = np.repeat(np.arange(len(coded)), n_a)
            n_groups = np.bincount(text_of[together[0]], minlength=len(coded))
            written, width = _written(ids, together)
            at = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(n_groups)])]
            whole = written.tobytes()
            groups = [whole[low : high - 1] if high > low else b"" for low, high in zip(at[:-1], at[1:], strict=True)]
            groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups] if digest else [g.decode() for g in groups]
            link = np.concatenate([together, other], axis=1)
            link = link[:, np.argsort(text_of[link[0]], kind="stable")]
            pairs, places, times = np.unique(ids[0][link[0]] * len(size_b) + ids[1][link[1]], return_inverse=True, return_counts=True)
            n_links = np.bincount(text_of[link[0]], minlength=len(coded))
            rows = np.concatenate([[0], np.cumsum(n_links)]).astype(np.int32)
            # the pairs of the whole block travel with its first text
            once = lambda values: pa.ListArray.from_arrays(pa.array([0] + [len(values)] * len(coded), pa.int32()), pa.array(values, pa.int64()))
            columns = [*(batch[k] for k in keep), *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()),
                       pa.array(np.full(len(coded), int.from_bytes(os.urandom(8)) >> 1)), pa.ListArray.from_arrays(pa.array(rows), pa.array(places.astype(np.int32))),
                       once(pairs), once(times)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *(c.split()[0] for c in ALIGNED.split(", "))])

    return run


def align_tokenizers(docs: DataFrame, model_a: str, model_b: str, keep: list[str], text_column: str = "text", digest: bool = False) -> DataFrame:
    """Columns ``keep`` of each text, its groups of aligned tokens, and how usual its links are.

    ``model_a`` is the JSON file of a byte-level tokenizer, ``model_b`` one of sentence pieces with
    a leading space.  ``groups`` lists ids as ``a1,a2|b1;a3|b2``, or is the SHA-256 of that
    with ``digest``.  Tokens that share a byte are linked.  Over the whole corpus each pair of
    ids has a count of links; ``count_sum`` adds up those of the text's links, and ``n_best``
    counts the links whose pair is the most usual one of its second id.

    Special tokens inside a text are plain text.  A null or empty text, and one that either side
    cannot spell (such as one with U+2581), has no tokens: zeros and empty groups.  Repeated rows
    count each time; an empty table gives an empty result.
    """
    models = docs.sparkSession.sparkContext.broadcast((Path(model_a).read_bytes(), Path(model_b).read_bytes()))  # a few megabytes, whatever the corpus
    n_b = sentencepiece.SentencePieceProcessor(model_file=model_b).get_piece_size()
    own = [f"_keep{i}" for i in range(len(keep))]
    rows = docs.select(*(F.col(k).alias(o) for k, o in zip(keep, own, strict=True)), F.col(text_column).alias("_text"))
    kept = ", ".join(f"{o} {docs.schema[k].dataType.simpleString()}" for k, o in zip(keep, own, strict=True))
    aligned = saved(rows.mapInArrow(_align_batches(models, own, digest), f"{kept}, {ALIGNED}"), "aligned")
    # a block of texts asks once for each pair in it, so a pair in every text is no hot key
    asked = aligned.where(F.size("pairs") > 0).select("block", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("block", "p.*")
    counts = asked.groupBy("pairs").agg(F.sum("times").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(F.col("pairs") % n_b)))
    told = asked.select(F.col("block").alias("asked_by"), "pairs").join(counts, "pairs")
    out = [*own, "n_a", "n_b", "n_groups", "n_links", "groups"]

    def look_up(texts: pa.Table, usual: pa.Table) -> pa.Table:
        usual = usual.sort_by("pairs")
        places = texts["places"].combine_chunks()
        at = np.concatenate([[0], np.cumsum(texts["n_links"].to_numpy())])
        place = places.flatten().to_numpy()
        summed = lambda column: np.diff(np.concatenate([[0], np.cumsum(usual[column].cast(pa.int64()).to_numpy()[place])])[at])
        return texts.select(out).append_column("n_best", pa.array(summed("best"))).append_column("count_sum", pa.array(summed("count")))

    schema = f"{kept}, {', '.join(ALIGNED.split(', ')[:5])}, n_best bigint, count_sum bigint"
    found = aligned.select(*out, "block", "places").groupBy("block").cogroup(told.groupBy("asked_by")).applyInArrow(look_up, schema)
    return found.select(*(F.col(o).alias(k) for k, o in zip(keep, own, strict=True)), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
