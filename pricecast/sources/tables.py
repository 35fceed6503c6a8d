"""Committed tables: stage outputs that are replaced as a whole and never read half-written.

A write goes to a fresh ``attempt-<id>`` folder under the table path.  Only after Spark
has finished writing it is a one-line commit record appended to ``_commits``.  Readers
follow the newest commit record, so an attempt cut short by a stopped job is never read,
and an earlier version stays readable until a newer one is complete.

A run that writes a table over and over keeps it small.  Every ``COMPACT_EVERY`` commits it sums
up the commit log in one record file, and it deletes the log files and attempts that it wrote
itself and that have been out of use for ``RETENTION_SECONDS``, so a reader that started on
them can finish.  What another run wrote stays on disk, as does an abandoned attempt.

Keyed commits (``key``) let one path hold several independently committed parts, such
as the micro-batches of a stream, where a replayed batch must replace, not add to,
the first delivery.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

# Commits are numbered in sequence, so their order does not hang on any machine's clock.
COMMIT_SCHEMA = "key string, attempt string, seq bigint, schema string, buckets int"
DEFAULT_KEY = "table"
COMPACT_EVERY = 50
RETENTION_SECONDS = 3600.0


@dataclass
class _Written:
    """Folders that this run wrote under one table path, and since when they are out of use."""

    logs: list[str] = field(default_factory=list)
    attempts: dict[str, str] = field(default_factory=dict)  # folder by attempt
    unused: dict[str, float] = field(default_factory=dict)
    since_summary: int = 0


_WRITTEN: dict[str, _Written] = {}


def write_committed(df: DataFrame, path: str, key: str = DEFAULT_KEY, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt under ``path`` and commit it under ``key``."""
    spark = df.sparkSession
    attempt = f"attempt-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{attempt}")
    _commit(spark, path, attempt, attempt, [(key, attempt, next_seq(spark, path), df.schema.json(), None)])
    return attempt


def _log(records: DataFrame, path: str) -> str:
    """Write commit records as one file in a folder of their own."""
    folder = f"_commits/log-{uuid.uuid4().hex}"
    records.coalesce(1).write.mode("errorifexists").json(f"{path}/{folder}")
    return folder


def _commit(spark: SparkSession, path: str, attempt: str, folder: str, records: list[tuple]) -> None:
    """Make an attempt, which lies in ``folder``, the newest version of the records' keys."""
    own = _WRITTEN.setdefault(path, _Written())
    own.attempts[attempt] = folder
    own.logs.append(_log(spark.createDataFrame(records, COMMIT_SCHEMA), path))
    own.since_summary += 1
    if own.since_summary >= COMPACT_EVERY:
        _compact(spark, path, own)


def _compact(spark: SparkSession, path: str, own: _Written) -> None:
    """Sum up the log, and delete what this run wrote and nobody has needed for a while."""
    newest = _newest(commits(spark, path)).persist()
    in_use = {r["attempt"] for r in newest.select("attempt").distinct().collect()}
    summary = _log(newest, path)
    newest.unpersist()
    now = time.monotonic()
    for folder in [*own.logs, *(f for a, f in own.attempts.items() if a not in in_use)]:
        own.unused.setdefault(folder, now)
    files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in [f for f, since in own.unused.items() if since <= now - RETENTION_SECONDS]:
        files.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}"), True)
        del own.unused[folder]
    own.attempts = {a: f for a, f in own.attempts.items() if a in in_use}
    own.logs, own.since_summary = [summary], 0


def split_by_reason(rows: DataFrame, reason: F.Column, path: str) -> DataFrame:
    """Write ``rows`` with the ``reason`` they failed, good and bad ones in a folder each, and read them back.

    ``quarantined`` tells the two parts apart; reading one of them skips the other's files.
    """
    checked = rows.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull())
    attempt = write_committed(checked, path, partition_by=["quarantined"])
    return rows.sparkSession.read.schema(checked.schema).parquet(f"{path}/{attempt}")


def commits(spark: SparkSession, path: str) -> DataFrame | None:
    """All commit records of a table path, or None when nothing was ever committed."""
    try:
        df = spark.read.schema(COMMIT_SCHEMA).json(f"{path}/_commits/log-*")
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def next_seq(spark: SparkSession, path: str) -> int:
    """One more than the highest commit number of a table."""
    log = commits(spark, path)
    return 1 + (log.agg(F.max("seq")).first()[0] or 0) if log is not None else 1


def _newest(log: DataFrame) -> DataFrame:
    """The newest record of each key; of two writers that took the same number, all readers follow the same one."""
    order = Window.partitionBy("key").orderBy(F.desc("seq"), F.desc("attempt"))
    return log.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r")


def latest_attempts(spark: SparkSession, path: str) -> dict[str, str]:
    """Newest committed attempt per key.  The commit log holds one short row per write."""
    log = commits(spark, path)
    if log is None:
        return {}
    return {r["key"]: r["attempt"] for r in _newest(log).select("key", "attempt").collect()}


def is_committed(spark: SparkSession, path: str, key: str = DEFAULT_KEY) -> bool:
    """True when some attempt of ``key`` finished writing."""
    return key in latest_attempts(spark, path)


def read_committed(spark: SparkSession, path: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The newest complete version of a committed table."""
    attempts = latest_attempts(spark, path)
    if key not in attempts:
        raise FileNotFoundError(f"no committed version of {key!r} under {path}")
    return spark.read.parquet(f"{path}/{attempts[key]}")


def read_all_keys(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Every key's newest complete attempt, read together (one scan over many folders)."""
    attempts = latest_attempts(spark, path)
    if not attempts:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{path}/{a}" for a in attempts.values()])


# --- bucketed tables -----------------------------------------------------------------
#
# A maintained table that is upserted batch by batch is split into buckets by a hash of
# its key.  A batch rewrites only the buckets it touches: one Spark write of those
# buckets into a fresh ``attempt=<id>`` folder (partitioned by bucket), then one commit
# record per bucket.  Readers take, for every bucket, the rows of its newest committed
# attempt, so an upsert costs the size of the touched buckets, not of the table.

BUCKET = "_bucket"
TABLE_RECORD = "bucketed-table"
DEFAULT_BUCKETS = 64


def bucket_of(cols: list[str], n_buckets: int = DEFAULT_BUCKETS) -> F.Column:
    """The bucket (0 .. n_buckets-1) of a row's key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n_buckets)).cast("int")


def touched_buckets(keys: DataFrame, cols: list[str], n_buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Buckets holding any of the given keys (at most ``n_buckets`` numbers)."""
    return sorted(r[0] for r in keys.select(bucket_of(cols, n_buckets)).distinct().collect())


def write_buckets(df: DataFrame, path: str, buckets: list[int], cols: list[str], n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the listed buckets of the table at ``path`` with the rows of ``df``.

    ``df`` must hold every row those buckets should contain after the write; a listed
    bucket without rows in ``df`` becomes empty.
    """
    spark = df.sparkSession
    seq, known = next_seq(spark, path), bucketed_schema(spark, path)
    if known and known[1] != n_buckets:
        raise ValueError(f"{path} has {known[1]} buckets, not {n_buckets}")
    attempt = f"a{uuid.uuid4().hex}"
    # one task per bucket, so each rewritten bucket is one file
    out = df.withColumn(BUCKET, bucket_of(cols, n_buckets)).repartition(BUCKET)
    out.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{path}/attempt={attempt}")
    schema = df.schema.json()
    records = [(TABLE_RECORD, attempt, seq, schema, n_buckets), *((f"bucket-{b}", attempt, seq, None, None) for b in buckets)]
    _commit(spark, path, attempt, f"attempt={attempt}", records)


def bucketed_schema(spark: SparkSession, path: str) -> tuple[StructType, int] | None:
    """Columns and bucket count of a bucketed table, None before its first write."""
    log = commits(spark, path)
    last = log.where(F.col("key") == TABLE_RECORD).agg(F.max_by(F.struct("schema", "buckets"), "seq")).first()[0] if log is not None else None
    return (StructType.fromJson(json.loads(last["schema"])), last["buckets"]) if last else None


def read_buckets(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The newest committed rows of every bucket (or of the listed ones), None before the first write."""
    known = bucketed_schema(spark, path)
    if known is None:
        return None
    attempts = latest_attempts(spark, path)
    pairs = [(a, int(k.split("-", 1)[1])) for k, a in attempts.items() if k.startswith("bucket-")]
    if buckets is not None:
        wanted = set(buckets)
        pairs = [p for p in pairs if p[1] in wanted]
    if not pairs:
        return spark.createDataFrame([], known[0])
    # one row per bucket at most, so the lookup is bounded by the bucket count
    current = F.broadcast(spark.createDataFrame(pairs, f"attempt string, {BUCKET} int"))
    schema = StructType(known[0].fields).add("attempt", "string").add(BUCKET, "integer")  # a bucket may have no file to infer it from
    rows = spark.read.schema(schema).option("basePath", path).parquet(*sorted({f"{path}/attempt={a}" for a, _ in pairs}))
    return rows.join(current, ["attempt", BUCKET], "left_semi").drop("attempt", BUCKET)
