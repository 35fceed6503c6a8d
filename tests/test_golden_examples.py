"""A hand-checked series: one made-up ticker, weekdays only, with made-up news around window ends."""

import datetime as dt

import pytest

from pricecast.operators import examples as ex
from pricecast.operators import news, series

START = dt.date(2024, 1, 1)


def _prices(spark):
    rows = []
    d = START
    while d <= dt.date(2024, 2, 14):
        if d.weekday() < 5:
            rows.append(("AAA.csv", d.isoformat(), 100.0 + (d - START).days))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "file_name string, date string, high double")


def _scored(spark):
    def at(day, hour):
        return dt.datetime(2024, *day, hour, tzinfo=dt.timezone.utc)

    rows = [
        ("h1", at((1, 31), 9), 1, 0.9),
        ("h2", at((1, 31), 15), -1, 0.8),
        ("friday", at((2, 2), 10), 1, 0.7),
        ("sunday", at((2, 4), 12), 0, 0.6),
    ]
    rows += [(f"m{i}", at((2, 5), 8 + i), -1, 0.51 + i / 100) for i in range(9)]
    return spark.createDataFrame(
        [(h, t, "AAA", s, p) for h, t, p, s in rows],
        "headline string, timestamp timestamp, ticker string, sentiment_score double, sentiment_label int",
    )


EXPECTED = [
    ("01-01", "01-31", 131, 2666.6624, [1, -1], [0.9, 0.8]),
    ("01-02", "02-01", 132, 2728.5290, [1, -1], [0.9, 0.8]),
    ("01-05", "02-04", 135, 3234.6559, [1, -1, 0], [0.9, 0.8, 0.6]),
    ("01-06", "02-05", 136, 3314.3226, [1, -1, 0] + [-1] * 7, [0.9, 0.8, 0.6] + [0.51 + i / 100 for i in range(7)]),
    ("01-07", "02-06", 137, 3172.4731, [1, -1, 0] + [-1] * 7, [0.9, 0.8, 0.6] + [0.51 + i / 100 for i in range(7)]),
    ("01-08", "02-07", 138, 2993.9312, [1, -1, 0] + [-1] * 7, [0.9, 0.8, 0.6] + [0.51 + i / 100 for i in range(7)]),
    ("01-09", "02-08", 139, 3059.5312, [0] + [-1] * 9, [0.6] + [0.51 + i / 100 for i in range(9)]),
    ("01-12", "02-11", 142, 3621.1613, [0] + [-1] * 9, [0.6] + [0.51 + i / 100 for i in range(9)]),
    ("01-13", "02-12", 143, 3705.4946, [-1] * 9, [0.51 + i / 100 for i in range(9)]),
    ("01-14", "02-13", 144, 3543.4280, [], []),
]


def test_windows_and_examples_match_the_hand_computed_rows(spark):
    windows = series.price_windows(_prices(spark))
    examples = ex.training_examples(windows, news.day_items(_scored(spark), news.NEWS_SLOTS))
    got = examples.orderBy("start_date").collect()
    assert len(got) == len(EXPECTED)
    first = got[0].stock_highs_30d
    assert first == [100, 101, 102, 103, 104, 0, 0, 107, 108, 109, 110, 111, 0, 0, 114, 115, 116, 117, 118,
                     0, 0, 121, 122, 123, 124, 125, 0, 0, 128, 129, 130]
    for row, (s, e, target, var, pols, confs) in zip(got, EXPECTED):
        assert row.start_date == dt.date.fromisoformat(f"2024-{s}")
        assert row.end_date == dt.date.fromisoformat(f"2024-{e}")
        assert row.target_price_7d == target
        assert row.stock_var == pytest.approx(var, abs=1e-4)
        assert len(row.stock_highs_30d) == 31
        assert row.news_sentiment_5d == pols
        assert row.news_confidence_5d == pytest.approx(confs)


def test_feature_vectors_are_52_wide_and_padded(spark):
    windows = series.price_windows(_prices(spark))
    examples = ex.training_examples(windows, news.day_items(_scored(spark), news.NEWS_SLOTS))
    rows = ex.feature_vectors(examples).orderBy("start_date").collect()
    assert all(len(r.features) == 52 for r in rows)
    first = rows[0].features
    assert first[31:41] == [1.0, -1.0] + [0.0] * 8
    assert first[41:51] == pytest.approx([0.9, 0.8] + [0.0] * 8)
    assert first[51] == pytest.approx(2666.6624, abs=1e-4)


def test_a_wrong_window_length_stops_the_job(spark):
    bad = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), [1.0] * 30, 1.0, 2.0, [], [])],
        "ticker string, start_date date, stock_highs_30d array<double>, target_price_7d double, stock_var double,"
        " news_sentiment_5d array<int>, news_confidence_5d array<double>",
    )
    with pytest.raises(Exception, match="exactly 31"):
        ex.feature_vectors(bad).collect()
    nulls = bad.withColumn("stock_highs_30d", bad.stock_highs_30d).selectExpr(
        "ticker", "start_date", "array_repeat(1.0D, 31) AS stock_highs_30d", "target_price_7d", "stock_var",
        "news_sentiment_5d", "CAST(NULL AS array<double>) AS news_confidence_5d",
    )
    with pytest.raises(Exception, match="NULL"):
        ex.news_slots(nulls).collect()


def test_repeated_and_restated_rows_collapse_to_the_largest_usable_high(spark):
    rows = [
        ("B.csv", "2024-01-01", 10.0),
        ("B.csv", "2024-01-01", 12.0),
        ("B.B.csv", "2024-01-01", float("nan")),
        ("B.csv", "2024-01-03", None),
        ("B.csv", "2024-13-01", 99.0),
        ("B.csv", "2024-01-04", 11.0),
    ]
    df = spark.createDataFrame(rows, "file_name string, date string, high double")
    got = series.fill_calendar_gaps(series.daily_highs(df)).orderBy("date").collect()
    assert [(r.date.day, r.high, r.filled) for r in got] == [(1, 12.0, False), (2, 0.0, True), (3, 0.0, True), (4, 11.0, False)]


def test_a_31_day_series_gives_no_windows(spark):
    rows = [("C.csv", (START + dt.timedelta(days=i)).isoformat(), 1.0) for i in range(31)]
    df = spark.createDataFrame(rows, "file_name string, date string, high double")
    assert series.price_windows(df).count() == 0


def test_windows_do_not_depend_on_row_order_or_partitioning(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from pricecast.sources import load

    prices = load(spark, os.path.join(data_root, "sf0.001"), "price_history")
    shuffled = prices.orderBy(F.xxhash64("file_name", "date", "high")).repartition(13)
    cols = ["ticker", "start_date", "window", "variance", "seven_day_target"]
    a = sorted(map(str, series.price_windows(prices).select(*cols).collect()))
    b = sorted(map(str, series.price_windows(shuffled).select(*cols).collect()))
    assert a == b
