"""Find and remove personal data, and the words that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern.  A word can
reveal such an entity without being one: a name that always stands beside the same phone
number identifies its owner.  How strongly word t discloses entity e is measured over the
whole corpus as pointwise mutual information relative to the information in e,

    disclosure(e, t) = log(p(e, t) / (p(e) p(t))) / -log p(e),

which is 1 when t never occurs without e.  Words above ``GENERALISE`` are replaced by their
kind, words above ``REMOVE`` go.  All counts are of different texts, so copies neither make
words look telling nor hide those that are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.documents import saved, with_key, with_share
from pricecast.llm.tokens import WORD_PATTERN, slices

KINDS = ("email", "ip", "card", "phone")
NEAR = 8  # words on each side of an entity that count as its surroundings
MIN_CONTEXTS = 3  # different surroundings in which a word must accompany an entity
GENERALISE, REMOVE = 0.90, 0.97
EDGE = ".,;:!?\"'()[]{}<>*#$%&|-_/\\"  # trimmed from both ends of a word before comparing

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(WORD_PATTERN)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @, the longest local part before it and the domain after it; linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(d * 2 - 9 * (d > 4) for d in back[1::2])) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind and position, in characters."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        small = lambda part: len(p := part.lstrip("0")) <= 3 and int(p or "0") <= 255
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m.groups()))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() < 40 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def bare(word: str) -> str:
    """A word without case and outer punctuation."""
    return word.strip(EDGE).lower()


def _surroundings(text: str) -> Iterator[tuple[str, str, list[str]]]:
    """Entity, digest of its surroundings, and the different words there."""
    found = entities(text)
    if not found:
        return
    words = [m for m in _WORD.finditer(text)]
    starts = [m.start() for m in words]
    taken = sorted((s, e) for _, s, e in found)
    from bisect import bisect_left, bisect_right

    begins = [s for s, _ in taken]

    def free(m: re.Match) -> bool:
        k = bisect_left(begins, m.end()) - 1
        return k < 0 or all(taken[i][1] <= m.start() for i in range(max(0, k - 3), k + 1))

    for kind, start, end in found:
        low, high = bisect_right(starts, start) - 1, bisect_left(starts, end)
        near = [bare(m[0]) for m in [*words[max(0, low - NEAR) : max(0, low)], *words[high : high + NEAR]] if free(m)]
        yield f"{kind}:{re.sub('[ ().-]', '', text[start:end].lower()) if kind in ('card', 'phone') else text[start:end].lower()}", hashlib.md5(
            " ".join(near).encode()).hexdigest(), sorted({w for w in near if w})


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = [(copy, *row) for copy, text in zip(batch["_copy"].to_pylist(), batch["text"].to_pylist(), strict=True) if text for row in _surroundings(text)]
        copy, entity, context, terms = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(copy, pa.int64()), pa.array(entity, pa.string()), pa.array(context, pa.string()), pa.array(terms, pa.list_(pa.string()))],
            names=["_copy", "entity", "context", "terms"])


def telling_words(docs: DataFrame) -> DataFrame:
    """(_id, _copy, terms): the words of each text that disclose some entity, with their disclosure."""
    keyed = with_key(docs.select("doc_id", "text"))
    contexts = saved(keyed.select("_copy", "text").mapInArrow(_contexts, "_copy bigint, entity string, context string, terms array<string>").distinct(), "contexts")
    entity_counts = contexts.groupBy("entity").agg(F.countDistinct("_copy").alias("n_entity"))
    pairs = contexts.select("entity", "context", "_copy", F.explode("terms").alias("term")).groupBy("entity", "term").agg(
        F.countDistinct("context").alias("n_contexts"), F.countDistinct("_copy").alias("n_both")).where(F.col("n_contexts") >= MIN_CONTEXTS)
    pairs = saved(pairs.join(entity_counts, "entity"), "pairs")
    terms = F.transform(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: F.lower(F.btrim(word, F.lit(EDGE))))
    shared = with_share(keyed, "_copy")
    each = F.explode(F.array_distinct(terms)).alias("term")
    n_texts = keyed.select("_copy").distinct().count()
    share = F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0))
    disclosure = 1 + F.log(share) / F.greatest(F.log(F.lit(float(max(n_texts, 1))) / F.col("n_entity")), F.lit(1e-9))
    # counted before any join, so a task sends one row per word; only telling words are looked up in the texts
    telling = saved(shared.select("_share", each).groupBy("term").agg(F.round(F.sum("_share")).alias("n_term")).join(pairs, "term").groupBy("term").agg(
        F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= GENERALISE), "telling-words")
    return saved(keyed.select("_id", "_copy", each).join(telling, "term").groupBy("_id", "_copy").agg(
        F.collect_set(F.struct("term", "disclosure")).alias("terms")), "telling")


def _general(word: str) -> str:
    return "[number]" if any(c.isdigit() for c in word) else "[name]" if word[:1].isupper() else "[word]"


def _sanitise(text: str, terms: dict[str, float]) -> tuple[list[tuple[str, int, int]], str]:
    found = entities(text)
    spans = list(found)
    put = [(s, e, f"[{kind}]") for kind, s, e in found]
    if terms:
        for m in _WORD.finditer(text):
            if (level := terms.get(bare(m[0]))) is not None:
                start = m.start() + len(m[0]) - len(m[0].lstrip(EDGE))
                end = m.end() - len(m[0]) + len(m[0].rstrip(EDGE))
                spans.append(("term", start, end))
                put.append((start, end, "" if level >= REMOVE else _general(text[start:end])))
    pieces, at = [], 0
    for start, end, new in sorted(put):
        if start >= at:
            pieces += [text[at:start], new]
        at = max(at, end)
    return spans, "".join([*pieces, text[at:]])


def _clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        out = []
        for text, terms in zip(batch["text"].to_pylist(), batch["terms"].to_pylist(), strict=True):
            out.append(_sanitise(text or "", {t["term"]: t["disclosure"] for t in terms or ()}))
        spans = [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found, _ in out]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(spans, kind), pa.array([t for _, t in out], pa.string())], names=["doc_id", "spans", "text"])


def sanitise(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``spans`` (kind, start, end in characters) and the sanitised text.

    Spans come by kind (email, ip, card, phone, then term) and position; the end is
    exclusive.  Overlapping spans are replaced once.  A null text is empty and has no
    spans; repeated rows get the same result; an empty table gives an empty result.
    """
    told = telling_words(docs)
    rows = with_key(docs.select("doc_id", "text")).join(told, ["_id", "_copy"], "left").select("doc_id", "text", "terms")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_clean, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>, text string")
