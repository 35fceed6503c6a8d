import datetime as dt

import pytest

from pricecast.operators import orders


def test_orders_fill_at_the_open_the_forecast_or_the_close(spark):
    # made-up prices; B has no day to buy on
    prices = [("A.csv", "2019-01-02", 9.0, 11.0, 10.0), ("A.csv", "2019-01-03", 10.0, 14.0, 12.0), ("A.csv", "2019-01-04", 13.0, 15.0, 6.0),
              ("A.csv", "2019-01-05", 0.0, 15.0, 6.0), ("B.csv", "2019-01-03", 1.0, 1.0, 1.0), ("A.csv", "bad", 1.0, 1.0, 1.0), ("A.csv", "2019-01-02", 9.0, 9.0, 8.0)]
    day = lambda n: dt.date(2019, 1, n)
    # for the 3rd: below the open, between open and high, above the high; then one for the 4th, and some that cannot be traded
    forecasts = [(1, "A", day(2), 9.0), (1, "A", day(2), 13.0), (1, "A", day(2), 20.0), (1, "A", day(2), 20.0), (1, "A", day(3), 15.0),
                 (1, "A", day(4), 15.0), (1, "B", day(2), 1.0), (1, "A", day(2), None), (1, "A", day(2), float("nan")), (2, "A", day(3), 16.0)]
    traded = orders.trades(spark.createDataFrame(forecasts, "run_id long, ticker string, end_date date, predicted double"),
                           spark.createDataFrame(prices, "file_name string, date string, open double, high double, close double"))
    got = [tuple(r) for r in orders.daily_results(traded).orderBy("run_id", "sell_day").collect()]
    first, second = (0.0 + 0.3 + 0.2) / 3, 15 / 12 - 1
    assert got == [(1, day(3), 3, 2, pytest.approx(first), pytest.approx(1 + first)), (1, day(4), 1, 1, pytest.approx(second), pytest.approx((1 + first) * (1 + second))),
                   (2, day(4), 1, 0, pytest.approx(-0.5), pytest.approx(0.5))]
