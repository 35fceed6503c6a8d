"""Plan shape: the price and example jobs stay in the JVM and shuffle as little as designed."""

import contextlib
import io
import os

from pricecast.operators import news
from pricecast.operators.sentiment import term_scorer
from pricecast.plans import inputs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_price_windows_aggregate_map_side_then_shuffle_daily_rows_once(spark, data_root):
    plan = _plan(inputs.windows(spark, os.path.join(data_root, "sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "partial_max" in plan
    assert "Python" not in plan


def test_examples_have_no_python_and_no_single_partition_window(spark, data_root):
    plan = _plan(inputs.examples(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan
    assert "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan


def test_term_scoring_adds_no_shuffle(spark, data_root):
    plan = _plan(inputs.scored_news(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange hashpartitioning(headline" not in plan
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan


def test_headline_times_are_parsed_after_the_watchlist_filter_only(spark):
    feeds = spark.createDataFrame([("A", "2020-01-01", "X"), ("B", "not a time", "X"), ("C", "2020-01-01", "Y")], "headline string, timestamp string, ticker string")
    watchlist = spark.createDataFrame([("X",)], "ticker string")
    terms = spark.createDataFrame([("beats", 1)], "term string, polarity int")
    days = news.day_items(news.score_news(feeds, watchlist, term_scorer(terms)), news.NEWS_SLOTS, counts=False)
    assert [(r["ticker"], [i["headline"] for i in r["items"]]) for r in days.collect()] == [("X", ["A"])]
    assert not [line for line in _plan(days).splitlines() if "Filter" in line and "RLIKE" in line]
