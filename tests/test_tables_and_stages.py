import os

import pytest

from pricecast.plans import stages
from pricecast.sources import tables
from pricecast.sources.tables import is_committed, read_all_keys, read_buckets, read_committed, touched_buckets, write_buckets, write_committed


def test_only_committed_attempts_are_read(spark, scratch):
    path = f"{scratch}/t"
    assert not is_committed(spark, path)
    with pytest.raises(FileNotFoundError):
        read_committed(spark, path)
    write_committed(spark.range(3), path)
    # an attempt cut short by a stopped job: files written, no commit record
    spark.range(100).write.parquet(f"{path}/attempt-unfinished")
    assert read_committed(spark, path).count() == 3
    write_committed(spark.range(5), path)
    assert read_committed(spark, path).count() == 5


def test_keyed_parts_replace_their_own_earlier_delivery(spark, scratch):
    path = f"{scratch}/parts"
    write_committed(spark.range(2), path, key="batch-1")
    write_committed(spark.range(3), path, key="batch-2")
    write_committed(spark.range(2), path, key="batch-1")  # replayed batch
    assert read_all_keys(spark, path).count() == 5


def test_resume_skips_complete_stages_and_redoes_partial_ones(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    work = f"{scratch}/run"
    assert stages.run_stages(spark, data, work, stop_after="price_windows") == ["scored_news", "price_windows"]
    # the examples stage was stopped in the middle of its write
    spark.range(10).write.parquet(f"{work}/examples/attempt-stopped")
    assert stages.run_stages(spark, data, work) == ["examples"]
    assert stages.run_stages(spark, data, work) == []
    once = stages.examples_table(spark, work)
    fresh = f"{scratch}/fresh"
    stages.run_stages(spark, data, fresh)
    cols = ["ticker", "start_date", "target_price_7d", "stock_var"]
    assert sorted(once.select(*cols).collect()) == sorted(stages.examples_table(spark, fresh).select(*cols).collect())


def test_bucketed_upserts_rewrite_only_touched_buckets(spark, scratch):
    path = f"{scratch}/b"
    rows = spark.createDataFrame([(f"T{i}", i) for i in range(40)], "ticker string, v int")
    write_buckets(rows, path, touched_buckets(rows, ["ticker"], 8), ["ticker"], 8)
    assert read_buckets(spark, path).count() == 40
    # replace T1's row and drop T2's: only their buckets are rewritten
    touched = spark.createDataFrame([("T1",), ("T2",)], "ticker string")
    buckets = touched_buckets(touched, ["ticker"], 8)
    kept = read_buckets(spark, path, buckets).join(touched, "ticker", "left_anti")
    write_buckets(kept.unionByName(spark.createDataFrame([("T1", 100)], "ticker string, v int")), path, buckets, ["ticker"], 8)
    got = dict(read_buckets(spark, path).select("ticker", "v").collect())
    assert len(got) == 39 and got["T1"] == 100 and "T2" not in got and got["T3"] == 3


def test_daily_high_upserts_are_order_free_and_idempotent(spark, scratch):
    from pricecast.operators import daily

    # made-up price rows for the test, including a restatement, a NaN and a bad date
    rows = [("A.csv", "2024-01-01", 10.0), ("A.B.csv", "2024-01-01", 11.0), ("A.csv", "2024-01-02", float("nan")),
            ("B.csv", "2024-01-01", 5.0), ("A.csv", "2024-01-01", 9.0), ("B.csv", "2024-02-30", 1.0)]
    schema = "file_name string, date string, high double"
    batches = [spark.createDataFrame(rows[:3], schema), spark.createDataFrame(rows[3:], schema)]
    results = []
    for order in ([0, 1], [1, 0], [0, 1, 1, 0]):
        path = f"{scratch}/d{len(results)}"
        for i in order:
            daily.upsert_daily_highs(path, batches[i], n_buckets=4)
        results.append(sorted(tuple(r) for r in daily.as_report(daily.read_daily_highs(spark, path)).collect()))
    assert results[0] == results[1] == results[2]
    import datetime as dt
    assert results[0] == [("A", dt.date(2024, 1, 1), 11.0, 2), ("A", dt.date(2024, 1, 2), None, 1), ("B", dt.date(2024, 1, 1), 5.0, 1)]


def test_a_table_written_over_and_over_stays_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 4)
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0.0)
    path = os.path.join(scratch, "often")
    rows = lambda n: spark.createDataFrame([(f"T{i}", n) for i in range(20)], "ticker string, v int")
    foreign = os.path.join(path, "attempt=left-by-another-run")
    os.makedirs(foreign)
    for n in range(13):
        buckets = touched_buckets(rows(n), ["ticker"], 4) if n % 5 == 0 else [0]
        write_buckets(rows(n).where(tables.bucket_of(["ticker"], 4).isin(buckets)), path, buckets, ["ticker"], 4)
        if n == 11:
            reader = read_buckets(spark, path)  # starts before the next summary
    assert len(os.listdir(os.path.join(path, "_commits"))) <= 5 and os.path.exists(foreign)
    assert len([f for f in os.listdir(path) if f.startswith("attempt=")]) <= 7
    found = {r["v"] for r in read_buckets(spark, path).collect()}
    assert found == {10, 12} and {r["v"] for r in reader.collect()} == {10, 11}


def test_what_was_just_replaced_stays_for_its_readers(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    path = os.path.join(scratch, "kept")
    write_committed(spark.range(3), path)
    reader = read_committed(spark, path)
    for n in range(5):
        write_committed(spark.range(n), path)
    assert reader.count() == 3 and read_committed(spark, path).count() == 4


def test_each_batch_of_a_summed_up_log_is_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0.0)
    path = os.path.join(scratch, "batches")
    for n in range(8):
        write_committed(spark.range(n, n + 1), path, key=f"batch-{n}")
    assert sorted(r["id"] for r in read_all_keys(spark, path).collect()) == list(range(8))
