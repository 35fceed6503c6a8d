"""Jobs whose output SQL cannot fix exactly, checked against brute force or their laws."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricecast.plans import inputs, model_jobs, news_jobs, price_jobs


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_headline_order_numbers_rows_in_ticker_and_time_order(spark, sf001):
    got = news_jobs.headline_order(spark, sf001).collect()
    scored = inputs.scored_news(spark, sf001).count()
    assert sorted(r.position for r in got) == list(range(1, scored + 1))
    keys = [(r.ticker, r.timestamp is not None, r.timestamp) for r in sorted(got, key=lambda r: r.position)]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0))


def test_first_scored_headlines_are_real_rows_in_order(spark, sf001):
    got = news_jobs.first_scored_headlines(spark, sf001).collect()
    allrows = inputs.scored_news(spark, sf001).collect()
    order = sorted(allrows, key=lambda r: (r.ticker, r.timestamp is not None, r.timestamp or 0))
    want = Counter((r.ticker, r.timestamp) for r in order[:1000])
    assert Counter((r.ticker, r.timestamp) for r in got) == want
    real = Counter((r.ticker, r.timestamp, r.headline, r.sentiment_score, r.sentiment_label) for r in allrows)
    assert all(real[(r.ticker, r.timestamp, r.headline, r.sentiment_score, r.sentiment_label)] > 0 for r in got)


def test_approximate_distinct_counts_are_within_five_percent(spark, sf001):
    got = {r.ticker: (r.n_rows, r.estimate) for r in news_jobs.approx_distinct_headlines(spark, sf001).collect()}
    feeds = inputs.feeds(spark, sf001).where("ticker IS NOT NULL AND headline IS NOT NULL")
    exact = {r.ticker: (r.n, r.d) for r in feeds.groupBy("ticker").agg(F.count("*").alias("n"), F.count_distinct("headline").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for t, (n, d) in exact.items():
        assert got[t][0] == n and abs(got[t][1] - d) <= 0.05 * d


def test_approximate_quantiles_respect_the_rank_bound(spark, sf001):
    got = {r.ticker: r for r in price_jobs.approx_high_quantiles(spark, sf001).collect()}
    daily = price_jobs.merge_daily_highs(spark, sf001).where("high IS NOT NULL")
    values = {}
    for r in daily.collect():
        values.setdefault(r.ticker, []).append(r.high)
    assert got.keys() == values.keys()
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t].n_days == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, got[t].median), (0.9, got[t].p90)):
            target = math.ceil(q * n)
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            assert lo - slack <= target <= hi + slack


def test_split_shuffle_and_shards_fit_together(spark, sf001):
    split = model_jobs.train_test_split(spark, sf001)
    n = split.count()
    assert n == inputs.examples(spark, sf001).count()
    n_train = split.where("split = 'train'").count()
    assert 0.77 <= n_train / n <= 0.83
    shards = model_jobs.assign_shards(spark, sf001).collect()
    assert len(shards) == n_train
    assert sorted(r.position for r in shards) == list(range(1, n_train + 1))
    sizes = Counter(r.shard for r in shards)
    assert set(sizes) == set(range(15)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_split_leakage_matches_a_pairwise_check(spark, sf001):
    split = model_jobs.train_test_split(spark, sf001).collect()
    train = {}
    for r in split:
        if r.split == "train":
            train.setdefault(r.ticker, []).append(r.start_date)
    want = {}
    for r in split:
        if r.split == "test":
            hit = any(abs((r.start_date - s).days) <= 30 for s in train.get(r.ticker, []))
            n, k = want.get(r.ticker, (0, 0))
            want[r.ticker] = (n + 1, k + int(hit))
    got = {r.ticker: (r.n_test, r.n_overlapping) for r in model_jobs.split_leakage_overlap(spark, sf001).collect()}
    assert got == want


def test_fit_obeys_its_laws(spark, data_root):
    features = inputs.features(spark, os.path.join(data_root, "sf0.001"))
    a = model_jobs.fit(features, seed=3, rounds=2).summary.first()
    b = model_jobs.fit(features, seed=3, rounds=2).summary.first()
    assert a == b
    assert a.n_train + a.n_test == features.count()
    assert a.rmse == pytest.approx(math.sqrt(a.mse))
    with pytest.raises(ValueError):
        model_jobs.fit(features.where("false"), rounds=1)


def test_split_sizes_add_up(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = {r.split: r.n for r in model_jobs.split_sizes(spark, d).collect()}
    assert set(got) == {"train", "test", "predicted"}
    assert got["train"] + got["test"] == inputs.examples(spark, d).count()
    assert got["predicted"] == got["test"]


def test_loss_log_and_shard_models_have_their_shapes(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    log = model_jobs.training_loss_log(spark, d).collect()
    assert len(log) == model_jobs.ROUNDS * model_jobs.SHARDS
    assert {(r.round, r.shard) for r in log} == {
        (rnd, s) for rnd in range(1, model_jobs.ROUNDS + 1) for s in range(model_jobs.SHARDS)
    }
    assert all(r.step == 5 and r.loss >= 0 for r in log)
    shards = model_jobs.train_shard_models(spark, d).collect()
    sizes = {"fc1.weight": 2600, "fc1.bias": 50, "fc2.weight": 2500, "fc2.bias": 50, "fc3.weight": 50, "fc3.bias": 1}
    assert {(r.shard, r.param) for r in shards} == {(s, p) for s in range(model_jobs.SHARDS) for p in sizes}
    assert all(len(r.param_values) == sizes[r.param] for r in shards)
