"""The derived inputs most jobs share, built from a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import examples as ex
from pricecast.operators import news, series
from pricecast.operators.sentiment import term_scorer
from pricecast.session import shared_dir
from pricecast.sources import load
from pricecast.sources.feeds import load_feeds
from pricecast.sources.tables import read_committed, write_committed


def feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both headline tables, stacked and tagged by feed."""
    return load_feeds(spark, data_dir)


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked raw price rows, with their file names."""
    return load(spark, data_dir, "price_history")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched tickers."""
    return load(spark, data_dir, "watchlist")


def scorer(spark: SparkSession, data_dir: str):
    """The term-list sentiment scorer of the folder's term table."""
    return term_scorer(load(spark, data_dir, "sentiment_terms"))


def scored_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched headline rows with parsed times and sentiment."""
    return news.score_news(feeds(spark, data_dir), watchlist(spark, data_dir), scorer(spark, data_dir))


def watched_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched headline rows with parsed times, not scored yet."""
    return news.watched_news(feeds(spark, data_dir), watchlist(spark, data_dir))


def stored(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a stage's table under the shared folder, in place of its earlier output, and read it back.

    Each data folder has one place for its tables in a session's shared folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/pricecast/tables-{hashlib.md5(data_dir.encode()).hexdigest()[:12]}/{name}"
    write_committed(df, path)
    return read_committed(spark, path)


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 31-day price windows."""
    return series.price_windows(prices(spark, data_dir))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples: windows with their trailing headline polarities and confidences."""
    day_news = news.day_items(scored_news(spark, data_dir), news.NEWS_SLOTS, counts=False)
    return ex.training_examples(windows(spark, data_dir), day_news)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52-wide feature vector and label of every example."""
    return ex.feature_vectors(examples(spark, data_dir))
