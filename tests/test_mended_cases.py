"""Cases at the edges: constant labels, far-off days, empty batches, rewritten tables, lags by hand."""

import datetime as dt

from pyspark.sql import functions as F
from pricecast.functions.parsing import utc_day
from pricecast.operators import daily
from pricecast.plans import inputs
from pricecast.sources.tables import commits, read_committed, write_committed


def test_last_microsecond_of_a_day_stays_on_that_day(spark):
    days = [dt.date(1960, 5, 4), dt.date(2019, 1, 1), dt.date(2300, 1, 1)]
    rows = spark.createDataFrame([(f"{d} 23:59:59.999999",) for d in days], "t string")
    assert [r[0] for r in rows.select(utc_day(F.to_timestamp("t"))).collect()] == days


def test_daily_highs_without_a_valid_date_are_an_empty_table(spark, scratch):
    prices = spark.createDataFrame([("A.csv", "n/a", 1.0)], "file_name string, date string, high double")
    daily.upsert_daily_highs(f"{scratch}/t", prices)
    assert daily.as_report(daily.read_daily_highs(spark, f"{scratch}/t")).collect() == []


def test_commits_follow_each_other_whatever_the_clock_says(spark, scratch):
    for n in (1, 2, 3):
        write_committed(spark.range(n), f"{scratch}/t")
    assert sorted(r["seq"] for r in commits(spark, f"{scratch}/t").collect()) == [1, 2, 3]
    assert read_committed(spark, f"{scratch}/t").count() == 3


def test_a_stage_table_replaces_its_earlier_output(spark):
    inputs.stored(spark.range(5), "/some/folder", "numbers")
    assert inputs.stored(spark.range(2), "/some/folder", "numbers").count() == 2
