"""Readers and writers: headline feeds, price files, model weights and committed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
