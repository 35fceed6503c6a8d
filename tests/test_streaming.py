import os
from collections import Counter

from pyspark.sql import functions as F

from pricecast.operators.news import score_news
from pricecast.operators.sentiment import term_scorer
from pricecast.plans.news_jobs import headline_counts
from pricecast.sources import load
from pricecast.sources.feeds import load_feeds
from pricecast.sources.tables import read_all_keys, read_buckets
from pricecast.streaming.jobs import headline_count_stream, score_headline_stream
from pricecast.streaming.sources import stream_feeds


def _split_feed(spark, data, table, out, parts=3):
    """Write a feed table as several files so that it arrives in several batches."""
    df = load(spark, data, table).withColumn("_part", F.abs(F.xxhash64("index")) % parts)
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out}/{table}/p{p}")


def _feeds_from(spark, root, pattern):
    return stream_feeds(
        spark,
        {"analyst": f"{root}/analyst_ratings/{pattern}", "partner": f"{root}/partner_headlines/{pattern}"},
        files_per_batch=1,
    )


def test_scoring_stream_survives_a_restart(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    src = f"{scratch}/src"
    for t in ("analyst_ratings", "partner_headlines"):
        _split_feed(spark, data, t, src)
    watch, terms = load(spark, data, "watchlist"), load(spark, data, "sentiment_terms")
    out, ck = f"{scratch}/scored", f"{scratch}/ck"
    # first run sees only part of the files, then stops; the second run resumes
    score_headline_stream(_feeds_from(spark, src, "p[01]/*.parquet"), watch, terms, out, ck)
    score_headline_stream(_feeds_from(spark, src, "p*/*.parquet"), watch, terms, out, ck)
    batch = score_news(load_feeds(spark, data), watch, term_scorer(terms))
    cols = ["headline", "timestamp", "ticker", "sentiment_score", "sentiment_label"]
    assert Counter(read_all_keys(spark, out).select(*cols).collect()) == Counter(batch.select(*cols).collect())


def test_count_stream_equals_the_batch_counts(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    src = f"{scratch}/src"
    for t in ("analyst_ratings", "partner_headlines"):
        _split_feed(spark, data, t, src)
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    headline_count_stream(_feeds_from(spark, src, "p0/*.parquet"), out, ck)
    headline_count_stream(_feeds_from(spark, src, "p*/*.parquet"), out, ck)
    want = headline_counts(load_feeds(spark, data))
    got = read_buckets(spark, out)
    assert Counter(got.collect()) == Counter(want.select(*got.columns).collect())


def test_window_stream_in_several_batches_equals_the_batch_windows(spark, scratch, data_root):
    from pricecast.operators.series import price_windows
    from pricecast.streaming.jobs import price_window_stream
    from pricecast.streaming.sources import stream_table

    data = os.path.join(data_root, "sf0.001")
    prices = load(spark, data, "price_history")
    # rows of one series arrive in different batches, so later batches restate and
    # extend windows built earlier
    parts = prices.withColumn("_part", F.abs(F.xxhash64("date")) % 3)
    for p in range(3):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{scratch}/src/p{p}")
    daily_path, windows_path, ck = f"{scratch}/daily", f"{scratch}/windows", f"{scratch}/ck"
    first = stream_table(spark, f"{scratch}/src/p0/*.parquet", files_per_batch=1)
    price_window_stream(first, daily_path, windows_path, ck)
    rest = stream_table(spark, f"{scratch}/src/p*/*.parquet", files_per_batch=1)
    price_window_stream(rest, daily_path, windows_path, ck)
    cols = ["ticker", "start_date", "end_date", "window", "variance", "seven_day_target"]
    got = Counter(tuple(map(str, r)) for r in read_buckets(spark, windows_path).select(*cols).collect())
    want = Counter(tuple(map(str, r)) for r in price_windows(prices).select(*cols).collect())
    assert got == want
