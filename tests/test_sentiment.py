import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecast.operators.news import filter_watchlist, score_news
from pricecast.operators.sentiment import score_distinct, term_scorer

TERMS = [("beats", 1), ("surges", 1), ("misses", -1), ("plunges", -1)]


@pytest.fixture()
def terms(spark):
    return spark.createDataFrame(TERMS, "term string, polarity int")


def _scores(spark, terms, headlines):
    df = spark.createDataFrame([(h,) for h in headlines], "headline string")
    return {r["headline"]: (r["label"], r["polarity"], r["score"]) for r in score_distinct(df, term_scorer(terms)).collect()}


def test_term_counts_give_label_and_confidence(spark, terms):
    # made-up headlines for the test
    got = _scores(spark, terms, [
        "Shares SURGES and beats, then plunges",
        "ABC misses; plunges!!",
        "Nothing to see",
        "",
        "beats2x beatsbeats",
        "Zürlan beats",
        "  beats\tsurges  ",
    ])
    assert got["Shares SURGES and beats, then plunges"] == ("bullish", 1, pytest.approx(2 / 5))
    assert got["ABC misses; plunges!!"] == ("bearish", -1, pytest.approx(3 / 4))
    assert got["Nothing to see"] == ("neutral", 0, 0.5)
    assert got[""] == ("neutral", 0, 0.5)
    # digits split words: "beats2x" holds the word "beats"; "beatsbeats" is one other word
    assert got["beats2x beatsbeats"] == ("bullish", 1, pytest.approx(2 / 3))
    assert got["Zürlan beats"][1] == 1
    assert got["  beats\tsurges  "] == ("bullish", 1, pytest.approx(3 / 4))


def test_case_never_changes_the_result(spark, terms):
    got = _scores(spark, terms, ["Stock BEATS and Plunges and SURGES", "stock beats and plunges and surges"])
    assert len(set(got.values())) == 1


def test_scoring_keeps_rows_and_handles_null_headlines(spark, terms):
    # made-up feed rows for the test
    feeds = spark.createDataFrame(
        [
            ("ABC beats", "2019-05-14 09:32:00-04:00", "ABC"),
            ("ABC beats", "2019-05-14 09:32:00-04:00", "ABC"),  # a re-delivered row counts twice
            (None, "2019-05-14", "ABC"),
            ("abc plunges", "N/A", "abc"),
            ("ABC plunges", "2019-05-15", "ABC "),
            ("XYZ misses", "2019-05-15", None),
        ],
        "headline string, timestamp string, ticker string",
    )
    watch = spark.createDataFrame([("ABC",), ("ABC",)], "ticker string")
    rows = score_news(feeds, watch, term_scorer(terms)).orderBy(F.col("headline").asc_nulls_first()).collect()
    assert [(r.headline, r.ticker, r.sentiment_label, r.sentiment_score) for r in rows] == [
        (None, "ABC", 0, 0.0),
        ("ABC beats", "ABC", 1, pytest.approx(2 / 3)),
        ("ABC beats", "ABC", 1, pytest.approx(2 / 3)),
    ]
    assert rows[0].timestamp.replace(tzinfo=None) == dt.datetime(2019, 5, 14)


def test_watchlist_match_is_exact(spark):
    rows = spark.createDataFrame([("ZQHT",), ("zqht",), ("ZQHT ",), (None,)], "ticker string")
    watch = spark.createDataFrame([("ZQHT",), ("ZQHT",)], "ticker string")
    assert [r.ticker for r in filter_watchlist(rows, watch).collect()] == ["ZQHT"]


def test_inline_and_join_matching_agree(spark):
    from pricecast.operators.sentiment import TermScorer

    # made-up headlines with odd spacing, case, digits and non-ASCII letters
    heads = ["Beats beats BEATS", "upbeats beats-up", "surges2misses", "Ærø beats ærø plunges", "",
             None, "misses\tmisses  surges", "beat", "ünbeats beats"]
    terms = spark.createDataFrame(TERMS + [("ærø", 1), ("up", -1), ("3d", 1)], "term string, polarity int")
    df = spark.createDataFrame([(h,) for h in heads], "headline string")
    cols = ["headline", "sentiment_label", "sentiment_score"]
    inline = sorted(map(tuple, TermScorer(terms).score_rows(df).select(*cols).fillna("~").collect()))
    joined = sorted(map(tuple, TermScorer(terms, max_inline=0).score_rows(df).select(*cols).fillna("~").collect()))
    assert inline == joined
