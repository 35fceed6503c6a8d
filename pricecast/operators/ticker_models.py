"""One linear model per ticker, scored on later dates against the last known high."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.series import WINDOW_DAYS

MODEL = ("ticker string, n_train bigint, n_test bigint, mse double, r2 double, last_high_mse double, "
         "intercept double, weights array<double>")


def ridge(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and weights with the least squared error plus squared weights; the intercept is free.

    The penalty enters as further rows, which keeps the digits that the squared features would lose.
    """
    centre, level = features.mean(0), labels.mean()
    width = features.shape[1]
    rows = np.vstack([features - centre, np.eye(width)])
    weights = np.linalg.lstsq(rows, np.concatenate([labels - level, np.zeros(width)]), rcond=None)[0]
    return float(level - centre @ weights), weights


def last_highs(features: np.ndarray) -> np.ndarray:
    """The last high of each window that is not 0, or 0 without any."""
    newest_first = features[:, WINDOW_DAYS - 1 :: -1]
    return newest_first[np.arange(len(features)), (newest_first != 0).argmax(1)]


def _fit(examples: pd.DataFrame) -> pd.DataFrame:
    features, labels = np.stack(examples["features"].to_numpy()).astype(float), examples["label"].to_numpy(float)
    start = examples["start"].to_numpy()
    end = start + WINDOW_DAYS - 1
    last = np.sort(end)[-(-4 * len(end) // 5) - 1]  # the earliest day by which 80 % of the windows have ended
    train, test = end <= last, start > last + 1
    intercept, weights = ridge(features[train], labels[train])
    mse = r2 = last_high_mse = None
    if test.any():
        actual = labels[test]
        mse = float(np.mean((intercept + features[test] @ weights - actual) ** 2))
        last_high_mse = float(np.mean((last_highs(features[test]) - actual) ** 2))
        r2 = 1 - mse / float(actual.var()) if actual.min() < actual.max() else None
    return pd.DataFrame([(examples["ticker"].iloc[0], int(train.sum()), int(test.sum()), mse, r2, last_high_mse, intercept, weights)],
                        columns=["ticker", "n_train", "n_test", "mse", "r2", "last_high_mse", "intercept", "weights"])


def fit_tickers(features: DataFrame) -> DataFrame:
    """A model and its errors for every ticker of ``features`` (ticker, start_date, features, label).

    A ticker has one example per calendar day at most, so its examples fit one task however
    many tickers there are.  The earliest 80 % are learned from; windows that begin after the
    last label of these are the test.  Errors are null without a test, r2 also if all its
    labels are equal.
    """
    rows = features.select("ticker", F.unix_date("start_date").alias("start"), "features", "label")
    return rows.groupBy("ticker").applyInPandas(_fit, MODEL)
