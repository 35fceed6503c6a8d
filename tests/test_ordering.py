import datetime as dt

from pyspark.sql import functions as F

from pricecast.operators import ordering


def _keys(spark, n, parts):
    rows = [(f"T{i % 17}", dt.date(2019, 1, 1) + dt.timedelta(days=i // 17)) for i in range(n)]
    return spark.createDataFrame(rows, "ticker string, start_date date").repartition(parts)


def test_global_position_is_a_gapless_permutation_in_order(spark):
    df = _keys(spark, 500, 7)
    got = ordering.global_position(df, ["ticker", "start_date"]).collect()
    assert sorted(r.position for r in got) == list(range(1, 501))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [(r.ticker, r.start_date) for r in by_pos] == sorted((r.ticker, r.start_date) for r in got)


def test_split_and_shuffle_depend_only_on_key_and_seed(spark):
    a = ordering.train_test_split(_keys(spark, 2000, 3), seed=7)
    b = ordering.train_test_split(_keys(spark, 2000, 11), seed=7)
    sa = {(r.ticker, r.start_date): r.split for r in a.collect()}
    sb = {(r.ticker, r.start_date): r.split for r in b.collect()}
    assert sa == sb
    share = sum(v == "train" for v in sa.values()) / len(sa)
    assert 0.77 <= share <= 0.83
    p1 = {(r.ticker, r.start_date): r.position for r in ordering.seeded_shuffle(_keys(spark, 300, 2), 7).collect()}
    p2 = {(r.ticker, r.start_date): r.position for r in ordering.seeded_shuffle(_keys(spark, 300, 5), 7).collect()}
    assert p1 == p2 and sorted(p1.values()) == list(range(1, 301))


def test_shards_are_contiguous_and_near_equal(spark):
    for n, k in [(47, 15), (15, 15), (4, 15), (1, 15), (100, 7)]:
        pos = spark.range(1, n + 1).select(F.col("id").alias("position"))
        shards = [r.shard for r in ordering.assign_shards(pos, k).orderBy("position").collect()]
        sizes = [shards.count(s) for s in range(min(n, k))]
        assert shards == sorted(shards)
        assert set(shards) == set(range(min(n, k)))
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
