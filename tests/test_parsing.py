import datetime as dt

from pyspark.sql import functions as F

from pricecast.functions.parsing import parse_price_date, parse_timestamp, ticker_from_file_name, utc_day

UTC = dt.timezone.utc


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps_follow_the_grammar(spark):
    cases = {
        "2019-05-14 09:32:00-04:00": dt.datetime(2019, 5, 14, 13, 32),
        "2019-05-14": dt.datetime(2019, 5, 14),
        "2019-05-14 00:00:00": dt.datetime(2019, 5, 14),
        " 2019-05-14T10:00:00Z\t": dt.datetime(2019, 5, 14, 10),
        "2019-05-14T10:00:00+05:30": dt.datetime(2019, 5, 14, 4, 30),
        "2019-05-14 10:00:00.250": dt.datetime(2019, 5, 14, 10, 0, 0, 250000),
        "2019-05-14 10:00:00.123456789012-02:00": dt.datetime(2019, 5, 14, 12, 0, 0, 123456),
        "2019-05-14+05:00": dt.datetime(2019, 5, 13, 19),
        "N/A": None,
        "": None,
        "yesterday": None,
        "2019-02-30": None,
        "2019-13-45 10:00:00": None,
        "14/05/2019 10:00": None,
        "2019-05-14T10:00:00-04:00Z": None,
        "2019-05-14 24:00:00": None,
        "2019-05-14 10:00:60": None,
        None: None,
    }
    got = _one(spark, list(cases), parse_timestamp)
    want = [v.replace(tzinfo=UTC).astimezone(UTC).replace(tzinfo=None) if v else None for v in cases.values()]
    assert [g.replace(tzinfo=None) if g else None for g in got] == want


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, ["2019-05-14 21:30:00-04:00", "2019-05-14 00:30:00+02:00"], lambda c: utc_day(parse_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2019, 5, 15), dt.date(2019, 5, 13)]


def test_price_dates_are_strict(spark):
    values = ["2019-03-14", "2019/03/14", "20190314", "", "n/a", "2019-02-30", "2019-3-14", " 2019-03-14", None]
    got = _one(spark, values, parse_price_date)
    assert got == [dt.date(2019, 3, 14)] + [None] * 8


def test_ticker_is_file_name_up_to_first_dot(spark):
    got = _one(spark, ["ABC.csv", "ABC.B.csv", "XYZ", "lower.csv"], ticker_from_file_name)
    assert got == ["ABC", "ABC", "XYZ", "lower"]
