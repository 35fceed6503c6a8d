"""Small helpers around the caller's SparkSession.

Library code never creates a session; it only reads settings from the one it is given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a lookup side (watchlist, term list, small offset tables) is
# broadcast.  Above it the join falls back to a shuffle join, so correctness never
# depends on the bound.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir).

    Intermediate tables and checkpoints go there so that every executor can reach them.
    Only a local-mode session without the setting gets a fresh temporary folder; on a
    cluster the setting is required.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
            base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a fresh local folder is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricecast-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder, for one job's own tables."""
    return f"{shared_dir(spark)}/pricecast/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive executors, and Spark knows the size of
    the table, so it broadcasts the small ones by itself and shuffles the others.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven under ``max_rows``.

    The proof is a count of ``bounded_by`` when given (a source table with at least as
    many rows as ``df``, such as the table ``df`` was deduplicated from; counting a
    Parquet table reads only file footers), else of ``df`` itself.  A side that may be
    larger is returned unchanged and Spark plans a shuffle join for it.
    """
    n = (bounded_by if bounded_by is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
