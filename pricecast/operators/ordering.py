"""Global positions, seeded random splits and orders, and contiguous shards.

A 1..n position over a whole table is computed without a one-partition window: the
table is range-sorted, saved once (a reliable checkpoint, so every later step sees the
same rows in the same partitions, even after executor loss), and each row's position is
its partition's offset plus its place inside the partition.  Offsets are running sums
over one count per partition, a table bounded by the partition count.

Seeded choices hash the row key with the seed, so they depend on neither row order nor
partitioning nor cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.session import BROADCAST_MAX_ROWS, shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
TRAIN_SHARE = 0.8
DEFAULT_SEED = 42


def global_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n in the given order.  Rows tied in ``order`` take any of their places."""
    shared_dir(df.sparkSession)
    # The last sort key tells apart rows equal in ``order`` (even exact copies), so the
    # range partitioner can split a large group of them over several partitions.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranked = (
        tied.orderBy(*order, "_tie").drop("_tie")
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # one offset per partition of the saved table: its size is the partition count
    small = ranked.rdd.getNumPartitions() <= BROADCAST_MAX_ROWS
    out = ranked.withColumn("_part", part).join(F.broadcast(offsets) if small else offsets, "_part")
    return out.withColumn(name, F.col("_off") + local + 1).drop("_mid", "_part", "_off")


def seeded_unit(cols: list[Column | str], seed: int, salt: str) -> Column:
    """A number in [0, 1) that is a fixed function of the key columns, seed and salt."""
    h = F.xxhash64(F.lit(salt), F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))


def train_test_split(
    df: DataFrame, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE, key: tuple[str, ...] = ("ticker", "start_date")
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a seeded hash of the row key (about train_share)."""
    u = seeded_unit(list(key), seed, "split")
    return df.withColumn("split", F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))


def seeded_shuffle(df: DataFrame, seed: int = DEFAULT_SEED, key: tuple[str, ...] = ("ticker", "start_date")) -> DataFrame:
    """Add ``position`` 1..n in a seeded random order (a different hash from the split's)."""
    return global_position(df, [seeded_unit(list(key), seed, "shuffle"), *key])


def shard_of(position: Column, n: int | Column, k: int) -> Column:
    """Shard (0-based) of a 1-based position when n rows are cut into k contiguous shards.

    The first n mod k shards take floor(n/k) + 1 rows, the rest floor(n/k); with n < k
    there are n shards of one row each.
    """
    n = F.lit(n) if isinstance(n, int) else n
    base, extra = F.floor(n / k), n % k
    big = extra * (base + 1)
    p = position - 1
    first = (p / (base + 1)).cast("long")
    rest = extra + ((p - big) / F.greatest(base, F.lit(1))).cast("long")
    return F.when(position <= big, first).otherwise(rest).cast("int")


def assign_shards(positioned: DataFrame, k: int = 15, n: int | None = None) -> DataFrame:
    """Add ``shard`` from ``position``; n (the row count) is counted unless given."""
    n = positioned.count() if n is None else n
    return positioned.withColumn("shard", shard_of(F.col("position"), n, k))


def shards_within(df: DataFrame, by: str, seed: int = DEFAULT_SEED, k: int = 15, key: tuple[str, ...] = ("ticker", "start_date")) -> DataFrame:
    """Shuffle the rows of each value of ``by`` on their own and cut them into k shards.

    ``position`` and ``shard`` are those that ``seeded_shuffle`` and ``assign_shards`` give the rows alone.
    """
    placed = global_position(df, [by, seeded_unit(list(key), seed, "shuffle"), *key])
    groups = placed.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    sizes = groups.select(by, "_n", (F.sum("_n").over(Window.orderBy(by)) - F.col("_n")).alias("_before"))
    own = placed.join(F.broadcast(sizes), by).withColumn("position", F.col("position") - F.col("_before"))
    return own.withColumn("shard", shard_of(F.col("position"), F.col("_n"), k)).drop("_n", "_before")
