"""Stories told in several versions: headlines of one ticker and day that share most of their words.

Headlines with the same words count as one word set.  Two sets that share enough words also
share one of their rarest, so only sets that meet in such a word are compared; which words
are rare is counted within the ticker's day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.functions import text
from pricecast.operators.components import connected_components
from pricecast.session import saved

_GROUP = ["ticker", "day"]


def word_sets(news: DataFrame) -> DataFrame:
    """One row per ticker, day and set of words, with its smallest headline and its counts.

    ``news`` has feed, ticker, day and headline, none of them null.
    """
    rows = lambda feed: F.count(F.when(F.col("feed") == feed, 1))
    texts = news.groupBy(*_GROUP, "headline").agg(rows("analyst").alias("n_analyst"), rows("partner").alias("n_partner"))
    sets = texts.groupBy(*_GROUP, F.array_sort(F.array_distinct(text.words("headline"))).alias("words")).agg(
        F.min("headline").alias("headline"), F.count(F.lit(1)).alias("n_texts"), F.sum("n_analyst").alias("n_analyst"), F.sum("n_partner").alias("n_partner"))
    # words hold letters only and a date has a fixed length, so the joined text is unambiguous
    return sets.withColumn("node", F.md5(F.concat_ws(" ", F.col("day").cast("string"), F.array_join("words", " "), F.lit("|"), "ticker").cast("binary")))


def _similar(both: Column, n_a: Column, n_b: Column) -> Column:
    """True if ``both`` common words are at least 4/5 of all words of the two sets."""
    return 5 * both >= 4 * (n_a + n_b - both)


def rare_words(sets: DataFrame) -> DataFrame:
    """The rarest shared words of each set, one a row, of which any similar set has at least one."""
    # one shuffle by ticker and day serves all counts; a set alone on its day has nothing to be compared with
    alone = F.count(F.lit(1)).over(Window.partitionBy(*_GROUP)) == 1
    near = sets.select(*_GROUP, "node", "words", alone.alias("alone")).where("NOT alone")
    held = near.select(*_GROUP, "node", F.explode("words").alias("word"))
    ranked = held.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*_GROUP, "word"))).groupBy(*_GROUP, "node").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("words"))
    # a similar set lacks at most a fifth of the words, so it has one of the first fifth and one more
    size = F.size("words")
    rare = F.slice("words", 1, size - F.floor((4 * size + 4) / 5).cast("int") + 1)
    keyed = ranked.select(*_GROUP, "node", F.col("words.word").alias("words"), F.explode(F.filter(rare, lambda w: w["n"] > 1)).alias("rare"))
    return keyed.select(*_GROUP, "rare.word", "node", "words")


def similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes of one ticker and day whose word sets share at least 4/5 of their words."""
    keyed = saved(rare_words(sets), "rare-words")
    a, b = (keyed.select(*_GROUP, "word", F.col("node").alias(side), F.col("words").alias(f"words_{side}")) for side in "ab")
    n_a, n_b = F.size("words_a"), F.size("words_b")
    pairs = a.join(b, [*_GROUP, "word"]).where((F.col("a") < F.col("b")) & (5 * F.least(n_a, n_b) >= 4 * F.greatest(n_a, n_b)))
    return pairs.where(_similar(F.size(F.array_intersect("words_a", "words_b")), n_a, n_b)).select("a", "b")


def group_stories(news: DataFrame) -> DataFrame:
    """One row per story: headlines linked by similar word sets, directly or through others.

    Case, digits, punctuation, word order and repeated words never separate two headlines.
    Headlines without any word are one story of their ticker and day.
    """
    sets = saved(word_sets(news), "word-sets")
    stories = connected_components(similar_sets(sets))
    total = lambda name: F.sum(name).alias(name)
    return sets.join(stories, "node", "left").groupBy(*_GROUP, F.coalesce("component", "node").alias("story")).agg(
        F.min("headline").alias("headline"), F.sum(F.col("n_analyst") + F.col("n_partner")).alias("n_headlines"),
        total("n_texts"), total("n_analyst"), total("n_partner")).drop("story")
