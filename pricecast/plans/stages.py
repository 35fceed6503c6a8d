"""The four-stage forecasting run, with every stage's output kept as a committed table.

Stages: scored headlines, price windows, training examples, then fitting.  Each of the
first three writes its whole output as a new committed version of its table and the
next stage reads that table back.  A commit happens only after Spark finished the
write, so a restarted run can tell a complete stage output from a missing or partial
one: complete ones are kept, the others are built again from their inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import examples as ex
from pricecast.operators import news, series
from pricecast.operators.sentiment import term_scorer
from pricecast.plans import inputs, model_jobs
from pricecast.session import scratch_path
from pricecast.sources import load
from pricecast.sources.feeds import read_news_csv, union_feeds
from pricecast.sources.prices import read_prices_csv
from pricecast.sources.tables import is_committed, read_committed, write_committed

STAGES = ("scored_news", "price_windows", "examples")


@dataclass
class Inputs:
    """The raw inputs of a run: stacked feeds, price rows, watchlist and term list."""

    feeds: DataFrame
    prices: DataFrame
    watchlist: DataFrame
    terms: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(inputs.feeds(spark, data_dir), inputs.prices(spark, data_dir),
                   inputs.watchlist(spark, data_dir), load(spark, data_dir, "sentiment_terms"))

    @classmethod
    def from_csv(cls, news: list[DataFrame], prices: DataFrame, watchlist: DataFrame, terms: DataFrame) -> "Inputs":
        """Feeds as read by ``read_news_csv``, one for each publisher, and prices by ``read_prices_csv``."""
        return cls(union_feeds({f"feed{i}": feed for i, feed in enumerate(news)}), prices, watchlist, terms)


def _build(spark: SparkSession, raw: Inputs, work_dir: str, stage: str) -> DataFrame:
    if stage == "scored_news":
        return news.score_news(raw.feeds, raw.watchlist, term_scorer(raw.terms))
    if stage == "price_windows":
        return series.price_windows(raw.prices)
    scored = read_committed(spark, f"{work_dir}/scored_news")
    windows = read_committed(spark, f"{work_dir}/price_windows")
    return ex.training_examples(windows, news.day_items(scored, news.NEWS_SLOTS, counts=False))


def run_stages(
    spark: SparkSession, data: str | Inputs, work_dir: str, resume: bool = True, stop_after: str | None = None
) -> list[str]:
    """Run the table-producing stages in order; returns the stages that ran.

    With ``resume``, a stage whose table already has a committed version is skipped.
    Without it, every stage writes a new version that replaces the earlier one.
    ``stop_after`` ends the run after the named stage.  ``data`` is a folder of tables
    or the raw inputs themselves.
    """
    raw = Inputs.from_folder(spark, data) if isinstance(data, str) else data
    ran = []
    for stage in STAGES:
        path = f"{work_dir}/{stage}"
        if not (resume and is_committed(spark, path)):
            write_committed(_build(spark, raw, work_dir, stage), path)
            ran.append(stage)
        if stage == stop_after:
            break
    return ran


def examples_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_committed(spark, f"{work_dir}/examples")


def run_pipeline(spark: SparkSession, data: str | Inputs, work_dir: str, seed: int = model_jobs.SEED) -> DataFrame:
    """All four stages on the tables of ``data_dir``; returns the fit's one-row summary.

    The fit's training-loss log, test predictions and error metrics are kept as tables
    beside the stage tables.
    """
    run_stages(spark, data, work_dir, resume=False)
    result = model_jobs.fit(ex.feature_vectors(examples_table(spark, work_dir)), seed)
    log = spark.createDataFrame(result.loss_log, "round int, shard int, step int, loss double")
    write_committed(log, f"{work_dir}/training_loss")
    write_committed(result.predictions, f"{work_dir}/predictions")
    write_committed(result.summary, f"{work_dir}/metrics")
    return read_committed(spark, f"{work_dir}/metrics")


def run_csv_pipeline(
    spark: SparkSession,
    news_paths: list[str],
    price_paths: list[str],
    tickers: list[str],
    terms: DataFrame,
    work_dir: str,
    seed: int = model_jobs.SEED,
) -> DataFrame:
    """The full run from raw CSV exports: headline feeds, price files and a ticker list.

    Every feed file is one feed; price files may be any number, one per series.
    """
    watch = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    raw = Inputs.from_csv([read_news_csv(spark, p) for p in news_paths], read_prices_csv(spark, price_paths), watch, terms)
    return run_pipeline(spark, raw, work_dir, seed)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score headlines, build windows and examples as tables, then fit and report metrics."""
    return run_pipeline(spark, data_dir, scratch_path(spark, "stages"))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after its second stage and started again; returns the final examples table.

    The restart finds the first two tables committed, skips them and builds only the
    examples table.
    """
    work_dir = scratch_path(spark, "stages")
    run_stages(spark, data_dir, work_dir, stop_after="price_windows")
    run_stages(spark, data_dir, work_dir)
    return examples_table(spark, work_dir)
