import datetime as dt
import random

from pricecast.operators import stories
from pricecast.operators.components import connected_components

DAY = dt.date(2019, 5, 3)


def _grouped(spark, rows):
    found = stories.group_stories(spark.createDataFrame(rows, "feed string, ticker string, day date, headline string")).collect()
    return {(r["ticker"], r["headline"]): (r["n_headlines"], r["n_texts"], r["n_analyst"], r["n_partner"]) for r in found}


def test_components_join_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(got.values()) == {10, 100} and all(got[k] == 10 for k in range(10, 41))


def test_versions_of_a_story_are_one(spark):
    # made-up headlines
    told = ["Acme lifts its yearly outlook", "ACME lifts its yearly outlook!", "outlook: Acme lifts its yearly yearly 5", "Acme lifts its yearly outlook again"]
    rows = [("analyst", "A", DAY, t) for t in told] + [("partner", "A", DAY, told[0]), ("analyst", "A", DAY, "Acme cuts its yearly outlook")]
    rows += [("partner", "A", DAY, "42"), ("partner", "A", DAY, ""), ("analyst", "B", DAY, told[0])]
    assert _grouped(spark, rows) == {
        ("A", told[1]): (5, 4, 4, 1), ("A", "Acme cuts its yearly outlook"): (1, 1, 1, 0), ("A", ""): (2, 2, 0, 2), ("B", told[0]): (1, 1, 1, 0)}


def test_no_link_is_lost(spark):
    chance = random.Random(2)
    base = [chance.sample("abcdefghijklmnop", 10) for _ in range(6)]
    texts = set()
    for _ in range(150):
        words = list(chance.choice(base))
        for _ in range(chance.randint(0, 2)):
            words[chance.randrange(len(words))] = chance.choice("abcdefghijklmnopqrstuvwxyz")
        texts.add(" ".join(words[: chance.randint(4, 10)]))
    texts = sorted(texts)
    story = {t: t for t in texts}
    for a in texts:
        for b in texts:
            x, y = set(a.split()), set(b.split())
            if 5 * len(x & y) >= 4 * len(x | y) and story[a] != story[b]:
                low, high = sorted((story[a], story[b]))
                story = {t: low if s == high else s for t, s in story.items()}
    assert {t for _, t in _grouped(spark, [("analyst", "A", DAY, t) for t in texts])} == set(story.values())


def test_words_are_counted_in_one_shuffle(spark, scratch):
    news = spark.createDataFrame([("analyst", "A", DAY, "made up words"), ("analyst", "A", DAY, "made up words too")], "feed string, ticker string, day date, headline string")
    stories.word_sets(news).write.parquet(f"{scratch}/sets")
    found = stories.rare_words(spark.read.parquet(f"{scratch}/sets"))
    assert found.count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
