"""Tokenising and the arithmetic of the term-list sentiment score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters of any script; everything else separates words.
WORD_SPLIT = r"[^\p{L}]+"

# Names of the three sentiment classes, by polarity.
LABELS = {1: "bullish", 0: "neutral", -1: "bearish"}


def words(headline: Column | str) -> Column:
    """Lower-cased words of a text as an array; digits, punctuation and blanks never count."""
    h = F.col(headline) if isinstance(headline, str) else headline
    return F.filter(F.split(F.lower(h), WORD_SPLIT), lambda w: w != "")


def polarity(pos: Column, neg: Column) -> Column:
    """1, 0 or -1 by the sign of pos - neg."""
    return F.signum(pos - neg).cast("int")


def confidence(pos: Column, neg: Column) -> Column:
    """(1 + |pos - neg|) / (2 + pos + neg): 0.5 for no evidence, towards 1 as one side dominates."""
    return (F.lit(1.0) + F.abs(pos - neg)) / (F.lit(2.0) + pos + neg)


def label_of(pol: Column) -> Column:
    """The class name of a polarity."""
    return (
        F.when(pol == 1, F.lit(LABELS[1]))
        .when(pol == -1, F.lit(LABELS[-1]))
        .otherwise(F.lit(LABELS[0]))
    )
