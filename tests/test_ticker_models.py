import datetime as dt

import numpy as np
import pytest

from pricecast.operators import ticker_models


def _rows(ticker, n, seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(50, 5, (n, 52)).round(3)
    labels = features[:, 30] + rng.normal(0, 1, n)
    return [(ticker, dt.date(2019, 1, 1) + dt.timedelta(days=i), features[i].tolist(), float(labels[i])) for i in range(n)]


def test_each_ticker_has_the_one_best_model_of_its_own(spark):
    schema = "ticker string, start_date date, features array<double>, label double"
    own, other = _rows("A", 300, 1), _rows("B", 20, 2)
    found = {r["ticker"]: r for r in ticker_models.fit_tickers(spark.createDataFrame(own + other, schema)).collect()}
    a, b = found["A"], found["B"]
    # 240 windows have ended by day 239 + 30; the test begins two days after that day
    assert (a["n_train"], a["n_test"]) == (240, 300 - 271) and (b["n_train"], b["n_test"], b["mse"], b["r2"], b["last_high_mse"]) == (16, 0, None, None, None)
    x, y = np.array([r[2] for r in own]), np.array([r[3] for r in own])
    w = np.array(a["weights"])
    error = a["intercept"] + x[:240] @ w - y[:240]
    assert abs(error.sum()) < 1e-6 and np.abs(x[:240].T @ error + w).max() < 1e-5  # the gradient of the penalised error
    late = a["intercept"] + x[271:] @ w - y[271:]
    assert a["mse"] == pytest.approx(np.mean(late**2)) and a["r2"] == pytest.approx(1 - np.sum(late**2) / np.sum((y[271:] - y[271:].mean()) ** 2))
    assert a["last_high_mse"] == pytest.approx(np.mean((x[271:, 30] - y[271:]) ** 2))
    alone = ticker_models.fit_tickers(spark.createDataFrame(own, schema)).first()
    assert alone == a


def test_last_high_skips_days_without_a_price():
    windows = np.zeros((3, 52))
    windows[0, [3, 9]] = 4, 7
    windows[1, 30] = 5
    windows[:, 51] = 9  # not a high
    assert ticker_models.last_highs(windows).tolist() == [7, 5, 0]
