"""Fits on dates, and forecasts of days to come, on made-up series and against their laws."""

import datetime as dt
import os

import pytest

from pricecast.operators import series
from pricecast.plans import model_jobs
from pricecast.sources import load

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def features(spark):
    """Made-up vectors of one ticker: windows that end on each day from 1 March to 30 June 2019."""
    rows = []
    for k in range(122):
        start = dt.date(2019, 3, 1) + k * DAY - 30 * DAY
        rows.append(("A", start, [float(k % 7)] * 31 + [1.0] * 20 + [0.5], float(k % 7), start + 30 * DAY))
    return spark.createDataFrame(rows, "ticker string, start_date date, features array<double>, label double, end_date date")


def test_the_upcoming_window_ends_before_the_next_weekday(spark):
    # made-up highs: A ends on a Friday, B is too short
    days = [("A.csv", str(dt.date(2019, 5, 1) + k * DAY), 10.0 + k) for k in range(31)] + [("B.csv", "2019-05-30", 1.0)]
    got = series.upcoming_windows(spark.createDataFrame(days, "file_name string, date string, high double")).collect()
    assert [(r["ticker"], r["start_date"], r["end_date"]) for r in got] == [("A", dt.date(2019, 5, 3), dt.date(2019, 6, 2))]
    assert got[0]["window"] == [12.0 + k for k in range(29)] + [0.0, 0.0]


def test_a_forecast_stands_once_the_day_is_known(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    forecast = {(r["ticker"], r["forecast_day"]): r["predicted_high"] for r in model_jobs.forecast_upcoming_highs(spark, data).collect()}
    assert forecast
    for table in ("analyst_ratings", "partner_headlines", "watchlist", "sentiment_terms", "model_weights"):
        load(spark, data, table).write.parquet(f"{scratch}/{table}.parquet")
    prices = load(spark, data, "price_history")
    known = spark.createDataFrame([(f"{ticker}.csv", str(day), 50.0) for ticker, day in forecast], "file_name string, date string, high double")
    prices.unionByName(known, allowMissingColumns=True).write.parquet(f"{scratch}/price_history.parquet")
    later = {(r["ticker"], r["start_date"] + 31 * DAY): r["prediction"] for r in model_jobs.predict_next_high(spark, scratch).collect()}
    assert all(later[key] == pytest.approx(value, rel=1e-9) for key, value in forecast.items())


def _jobs(spark, run) -> int:
    """How many Spark jobs ``run`` starts."""
    last = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)
    before = last()
    run()
    return last() - before
