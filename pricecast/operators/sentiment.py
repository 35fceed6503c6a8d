"""Headline sentiment: a term-list scorer run as a Spark job, and a batched model adapter.

Both score each distinct headline text once and are joined back to the rows that carry
it, so a text repeated across re-deliveries and feeds costs one evaluation.

A *scorer* is a function from a DataFrame with a ``headline`` column (distinct, non-NULL
texts) to one with ``headline, label, polarity, score``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.text import confidence, label_of, polarity, words

SCORE_COLUMNS = ["headline", "label", "polarity", "score"]

# Up to this many terms, the list is compiled into the row expression (no shuffle);
# a longer list is matched with a join.
MAX_INLINE_TERMS = 200


def distinct_headlines(df: DataFrame) -> DataFrame:
    """Each distinct non-NULL headline text once (partial aggregation before the shuffle)."""
    return df.where(F.col("headline").isNotNull()).select("headline").distinct()


def _scored_columns(pos: Column, neg: Column) -> list[Column]:
    pol = polarity(pos, neg)
    return [label_of(pol).alias("label"), pol.alias("polarity"), confidence(pos, neg).alias("score")]


class Scorer:
    """Gives headlines a polarity (1, 0, -1) and a confidence.

    ``score_texts`` scores a DataFrame of distinct ``headline`` texts into
    ``headline, label, polarity, score``.  ``score_rows`` adds ``sentiment_label`` and
    ``sentiment_score`` to any rows with a ``headline``; a NULL headline gets 0 and 0.0.
    The default ``score_rows`` scores each distinct text once and joins the result back,
    the right shape for an expensive model.  A headline carried by very many rows is a
    skewed join key; adaptive execution splits it on the row side, while the score side
    has one row per key.
    """

    def score_texts(self, headlines: DataFrame) -> DataFrame:
        raise NotImplementedError

    def score_rows(self, df: DataFrame) -> DataFrame:
        scores = self.score_texts(distinct_headlines(df)).select("headline", "polarity", "score")
        joined = df.join(scores, "headline", "left")
        return (
            joined.withColumn("sentiment_label", F.coalesce("polarity", F.lit(0)).cast("int"))
            .withColumn("sentiment_score", F.coalesce("score", F.lit(0.0)))
            .drop("polarity", "score")
        )


class TermScorer(Scorer):
    """Counts words found in a term list of polarity 1 (pos) and -1 (neg).

    polarity = sign(pos - neg); confidence = (1 + |pos - neg|) / (2 + pos + neg).

    A list of at most ``max_inline`` terms (counted before it is fetched) is compiled
    into two regular expressions, one per polarity, that match a whole word (a maximal
    run of letters) equal to one of the terms; ``regexp_count`` then counts matches in
    the lower-cased headline inside each row's generated code: no shuffle, no join, no
    Python.  Only terms made of letters can equal a word, so only those are kept.  A
    longer list is matched by exploding the words of each distinct headline against the
    list (a join Spark may broadcast after measuring it) and counting back.
    """

    def __init__(self, terms: DataFrame, max_inline: int = MAX_INLINE_TERMS):
        self._lexicon = terms.select(
            F.col("term").alias("word"), F.col("polarity").cast("int").alias("_pol")
        ).distinct()
        self._patterns = None
        # one bounded fetch: more than max_inline rows means the join path is used
        got = terms.select("term", F.col("polarity").cast("int").alias("p")).limit(max_inline + 1).collect()
        if len(got) <= max_inline:
            self._patterns = {p: _word_pattern([r["term"] for r in got if r["p"] == p]) for p in (1, -1)}

    def _counts(self, headline: Column) -> tuple[Column, Column]:
        low = F.lower(headline)

        def count(p: int) -> Column:
            pattern = self._patterns[p]
            return F.regexp_count(low, F.lit(pattern)) if pattern else F.lit(0)

        return count(1), count(-1)

    def _with_counts(self, df: DataFrame) -> DataFrame:
        # counts in their own projection, so each regex runs once per row even though
        # label, polarity and confidence all read them
        pos, neg = self._counts(F.col("headline"))
        return df.withColumn("_pos", pos).withColumn("_neg", neg)

    def score_texts(self, headlines: DataFrame) -> DataFrame:
        if self._patterns is not None:
            counted = self._with_counts(headlines)
            return counted.select("headline", *_scored_columns(F.col("_pos"), F.col("_neg")))
        tokens = headlines.select("headline", F.explode_outer(words("headline")).alias("word"))
        counts = tokens.join(self._lexicon, "word", "left").groupBy("headline").agg(
            F.count_if(F.col("_pol") == 1).alias("pos"), F.count_if(F.col("_pol") == -1).alias("neg")
        )
        return counts.select("headline", *_scored_columns(F.col("pos"), F.col("neg")))

    def score_rows(self, df: DataFrame) -> DataFrame:
        if self._patterns is None:
            return super().score_rows(df)
        pos, neg = F.col("_pos"), F.col("_neg")
        known = F.col("headline").isNotNull()
        counted = self._with_counts(df)
        return (
            counted.withColumn("sentiment_label", F.when(known, polarity(pos, neg)).otherwise(F.lit(0)))
            .withColumn("sentiment_score", F.when(known, confidence(pos, neg)).otherwise(F.lit(0.0)))
            .drop("_pos", "_neg")
        )


def _word_pattern(terms: list[str]) -> str | None:
    """A Java regex matching a whole word equal to one of ``terms`` (None when there are none)."""
    kept = sorted({t for t in terms if t and t.isalpha()}, key=len, reverse=True)
    if not kept:
        return None
    # most places in a text are ruled out by their letter alone, without trying every term
    initials = "".join(sorted({t[0] for t in kept}))
    return rf"(?=[{initials}])(?<!\p{{L}})(?:" + "|".join(re.escape(t) for t in kept) + r")(?!\p{L})"


def term_scorer(terms: DataFrame) -> Scorer:
    """The term-list scorer (see ``TermScorer``)."""
    return TermScorer(terms)


def score_distinct(df: DataFrame, scorer: Scorer) -> DataFrame:
    """One scored row per distinct non-NULL headline of ``df``."""
    return scorer.score_texts(distinct_headlines(df))
