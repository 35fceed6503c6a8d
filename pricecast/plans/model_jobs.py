"""Jobs that split, train, apply and evaluate the price regressor."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.functions.metrics import regression_metrics
from pricecast.operators import examples as ex
from pricecast.operators import news, ordering, regressor, series
from pricecast.plans import inputs
from pricecast.sources import load
from pricecast.sources.weights import model_rows, to_arrays

SEED = 42
SHARDS = 15
ROUNDS = 100
STEPS = 5
START_MODEL = 202  # the stored model training and prediction start from
ROUND_MODEL = 101  # a stored training round of fifteen shard models


def _split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return ordering.train_test_split(inputs.features(spark, data_dir), seed)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example assigned to train or test, about 80/20, from a seeded hash of its key."""
    return ordering.train_test_split(inputs.examples(spark, data_dir).select("ticker", "start_date"), SEED)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training examples in a seeded random order, numbered 1..n_train without gaps."""
    train = train_test_split(spark, data_dir).where(F.col("split") == "train").select("ticker", "start_date")
    return ordering.seeded_shuffle(train.select("ticker", "start_date"), SEED).select("ticker", "start_date", "position")


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shuffled training examples cut into fifteen contiguous shards of near-equal size."""
    return ordering.assign_shards(seeded_shuffle(spark, data_dir), SHARDS).select(
        "ticker", "start_date", "position", "shard"
    )


def _training_shards(split: DataFrame, seed: int = SEED, k: int = SHARDS, n_train: int | None = None) -> DataFrame:
    train = split.where(F.col("split") == "train").select("ticker", "start_date", "features", "label")
    return ordering.assign_shards(ordering.seeded_shuffle(train, seed), k, n_train)


def _start_weights(spark: SparkSession, data_dir: str):
    return to_arrays(model_rows(load(spark, data_dir, "model_weights"), START_MODEL, shard=0))


def train_shard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shard's weights after five full-batch Adam steps from the stored start model."""
    shards = _training_shards(_split(spark, data_dir))
    _, per_shard, _ = regressor.train_rounds(shards, _start_weights(spark, data_dir), rounds=1, steps=STEPS, k=SHARDS)
    rows = [(s, p, v.reshape(-1).tolist()) for s, m in sorted(per_shard.items()) for p, v in m.items()]
    return spark.createDataFrame(rows, "shard int, param string, param_values array<double>")


@dataclass
class TrainedModel:
    params: dict
    loss_log: list


def _train(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> TrainedModel:
    shards = _training_shards(_split(spark, data_dir))
    params, _, log = regressor.train_rounds(shards, _start_weights(spark, data_dir), rounds=rounds, steps=STEPS, k=SHARDS)
    return TrainedModel(params, log)


def train_price_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final weights after 100 rounds of broadcast, shard training and element-wise averaging."""
    return regressor.params_frame(spark, _train(spark, data_dir).params)


def training_loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shard's mean squared error at every fifth local step of every training round."""
    log = _train(spark, data_dir).loss_log
    return spark.createDataFrame(log, "round int, shard int, step int, loss double")


def average_shard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model's shard results averaged element-wise, per parameter."""
    return regressor.average_models(load(spark, data_dir, "model_weights"))


def predict_next_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored start model applied to every example, paired with the actual next-day high."""
    preds = regressor.predict(inputs.features(spark, data_dir), _start_weights(spark, data_dir))
    return preds.select("ticker", "start_date", "label", "prediction")


def forecast_upcoming_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored start model's forecast of each ticker's high on the next weekday, not yet known.

    The window of that day is built like every training window, so once the day's high is
    known, the example made from it gets the same prediction.
    """
    day_news = news.day_items(inputs.scored_news(spark, data_dir), news.NEWS_SLOTS, counts=False)
    examples = ex.training_examples(series.upcoming_windows(inputs.prices(spark, data_dir)), day_news)
    latest = examples.groupBy("ticker").agg(F.max_by(F.struct(*examples.columns[1:]), "end_date").alias("e")).select("ticker", "e.*")
    highs = F.slice("features", 1, series.WINDOW_DAYS)
    known = ex.feature_vectors(latest).select(
        "ticker",
        F.date_add("start_date", series.TARGET_OFFSET).alias("forecast_day"),
        F.try_element_at(F.filter(highs, lambda high: high != 0), F.lit(-1)).alias("last_high"),
        "features",
    )
    preds = regressor.predict(known, _start_weights(spark, data_dir), ["ticker", "forecast_day", "last_high"])
    return preds.withColumnRenamed("prediction", "predicted_high")


def predict_with_round_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored round's shard models averaged into one model, then applied to every example."""
    averaged = regressor.average_models(load(spark, data_dir, "model_weights").where(F.col("model_id") == ROUND_MODEL))
    params = to_arrays(model_rows(averaged, ROUND_MODEL, shard=None))
    preds = regressor.predict(inputs.features(spark, data_dir), params)
    return preds.select("ticker", "start_date", "label", "prediction")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four error metrics of the stored start model over all examples."""
    return regression_metrics(predict_next_high(spark, data_dir), "label", "prediction")


@dataclass
class FitResult:
    summary: DataFrame
    predictions: DataFrame
    split: DataFrame
    loss_log: list
    n_train: int
    n_test: int


def fit(
    features: DataFrame, seed: int = SEED, rounds: int = ROUNDS, shards: int = SHARDS, steps: int = STEPS
) -> FitResult:
    """Split, train from seeded initial weights, predict the test split and score it.

    The split is saved once (checkpoint), so train and test never overlap and every
    later step reads the same rows even if executors are lost.
    """
    return fit_split(ordering.train_test_split(features, seed).checkpoint(eager=True), seed, rounds, shards, steps)


def fit_split(
    split: DataFrame, seed: int = SEED, rounds: int = ROUNDS, shards: int = SHARDS, steps: int = STEPS
) -> FitResult:
    """Train on the 'train' rows of a saved table of feature vectors and score the 'test' rows.

    The summary is one row: n_train, n_test and the test metrics (NULL metrics when there
    are no test rows).
    """
    sizes = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    if n_train == 0:
        raise ValueError("the training split is empty")
    n_in = len(split.select("features").first()["features"])
    start = regressor.init_params(seed, n_in=n_in)
    train_shards = _training_shards(split, seed, shards, n_train)
    params, _, log = regressor.train_rounds(train_shards, start, rounds=rounds, steps=steps, k=shards)
    preds = regressor.predict(split.where(F.col("split") == "test"), params)
    summary = regression_metrics(preds, "label", "prediction", keep_empty=True).select(
        F.lit(n_train).cast("long").alias("n_train"),
        F.lit(n_test).cast("long").alias("n_test"),
        "mse", "mae", "rmse", "r2",
    )
    return FitResult(summary, preds, split, log, n_train, n_test)


def fit_models(
    train: DataFrame, test: DataFrame, seed: int = SEED, rounds: int = ROUNDS, shards: int = SHARDS, steps: int = STEPS
) -> DataFrame:
    """``fit_split`` for several models at once: one summary row for each ``model`` (0, 1, ...) with training rows.

    Every round is one job for all models, so many small fits take about as long as their rows need.
    """
    placed = ordering.shards_within(train.select("model", "ticker", "start_date", "features", "label"), "model", seed, shards)
    first = placed.select("features").first()
    if first is None:
        raise ValueError("the training split is empty")
    start = regressor.init_params(seed, n_in=len(first["features"]))
    models = regressor.train_models(placed, start, rounds, steps, k=shards)
    preds = regressor.predict_models(test, {model: t.params for model, t in models.items()}, ["model", "label"])
    scores = regression_metrics(preds, "label", "prediction", by=["model"]).withColumnRenamed("n", "n_test")
    sizes = placed.groupBy("model").agg(F.count(F.lit(1)).alias("n_train"))
    return sizes.join(scores, "model", "left").select(
        "model", "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), "mse", "mae", "rmse", "r2")


def fit_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split, 100 rounds of 15-shard training, test predictions and their metrics."""
    result = fit(inputs.features(spark, data_dir))
    log = spark.createDataFrame(result.loss_log, "round int, shard int, step int, loss double")
    inputs.stored(log, data_dir, "training_loss")
    return result.summary


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the training split, the test split, and predictions produced by the fit."""
    result = fit(inputs.features(spark, data_dir))
    n_pred = result.predictions.count()
    rows = [("train", result.n_train), ("test", result.n_test), ("predicted", n_pred)]
    return spark.createDataFrame(rows, "split string, n bigint")


def split_leakage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: test examples whose 31-day window shares a day with a training window.

    Windows all span 31 days, so a test window overlaps a training one exactly when some
    training start lies within 30 days of its start.  The nearest training start before
    and after each row comes from running window functions over the ticker's examples,
    never from pairing rows.
    """
    split = train_test_split(spark, data_dir)
    is_train = F.col("split") == "train"
    train_start = F.when(is_train, F.col("start_date"))
    by_date = Window.partitionBy("ticker").orderBy("start_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    marked = split.select(
        "ticker",
        "start_date",
        "split",
        F.last(train_start, ignorenulls=True).over(before).alias("_prev"),
        F.first(train_start, ignorenulls=True).over(after).alias("_next"),
    )
    test = marked.where(~is_train).withColumn(
        "_overlap",
        F.coalesce(F.datediff("start_date", "_prev") <= 30, F.lit(False))
        | F.coalesce(F.datediff("_next", "start_date") <= 30, F.lit(False)),
    )
    agg = test.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_test"), F.count_if("_overlap").alias("n_overlapping"))
    return agg.withColumn("share", F.col("n_overlapping") / F.col("n_test"))


AVERAGE_SHARD_MODELS_SQL = """
WITH m AS (SELECT DISTINCT ON (model_id, param, shard) * FROM model_weights),
shape AS (SELECT model_id, param, any_value(n_rows) AS n_rows, any_value(n_cols) AS n_cols,
                 CAST(count(*) AS INTEGER) AS n_shards FROM m GROUP BY 1, 2),
vals AS (
  SELECT model_id, param, i, avg(v) AS v FROM (
    SELECT model_id, param, unnest(param_values) AS v, unnest(range(len(param_values))) AS i FROM m
  ) GROUP BY 1, 2, 3
)
SELECT s.model_id, s.param, s.n_rows, s.n_cols, s.n_shards, list(v.v ORDER BY v.i) AS param_values
FROM shape s JOIN vals v ON v.model_id = s.model_id AND v.param = s.param
GROUP BY s.model_id, s.param, s.n_rows, s.n_cols, s.n_shards"""
