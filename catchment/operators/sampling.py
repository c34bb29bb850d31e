"""Seeded samples, splits and folds with exact sizes.

Keys are ordered by ``h = md5('<seed>:' || key)``, ties by the key.  A global
position in that order is computed without a single-partition window: keys
are bucketed by the first hex digits of ``h`` (which preserves the order),
each bucket is counted, the bounded table of bucket offsets is broadcast, and
keys are numbered within their bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.hashing import seeded_hash


def hash_positions(keys: DataFrame, key: str = "basin_id", seed: int = 42, prefix_digits: int = 3) -> DataFrame:
    """Distinct keys with ``position`` (1-based) in seeded-hash order and the total ``n``."""
    h = seeded_hash(key, seed)
    ranked = keys.select(key).distinct().withColumn("_h", h)
    ranked = ranked.withColumn("_bucket", F.conv(F.substring("_h", 1, prefix_digits), 16, 10).cast("int"))
    counts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    # At most 16**prefix_digits rows: one window over them is bounded.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(F.lit(1))).alias("n"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", key))
    numbered = ranked.withColumn("_rn", within).join(F.broadcast(offsets), "_bucket")
    return numbered.select(key, (F.col("_off") + F.col("_rn")).cast("int").alias("position"),
                           F.col("n").cast("long").alias("n"), F.col("_h").alias("hash"))


def holdout_split(keys: DataFrame, test_share: float = 0.2, seed: int = 42, key: str = "basin_id") -> DataFrame:
    """``test`` for the first ``ceil(test_share * n)`` keys in hash order, ``train`` for the rest."""
    pos = hash_positions(keys, key, seed)
    cut = F.ceil(F.lit(test_share) * F.col("n"))
    return pos.select(key, F.when(F.col("position") <= cut, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def assign_folds(keys: DataFrame, k: int = 5, seed: int = 42, key: str = "basin_id") -> DataFrame:
    """Folds 1..k as consecutive runs of the hash order; the first ``n mod k`` runs are one longer."""
    pos = hash_positions(keys, key, seed)
    n, p = F.col("n"), F.col("position")
    base = F.floor(n / k)
    rem = n - base * k
    long_part = rem * (base + 1)
    fold = F.when(p <= long_part, F.floor((p - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((p - long_part - 1) / base) + 1)
    return pos.select(key, fold.cast("int").alias("fold"))


def first_n_by_hash(keys: DataFrame, n: int, seed: int = 42, key: str = "basin_id") -> DataFrame:
    """Exactly ``n`` keys, the first in hash order; an error when there are fewer."""
    pos = hash_positions(keys, key, seed)
    available = pos.count()
    if available < n:
        raise ValueError(f"cannot sample {n} basins: only {available} are available")
    return pos.filter(F.col("position") <= n).select(key, "position")


def first_n_per_group(df: DataFrame, group: str, cap: int, seed: int = 42, key: str = "basin_id") -> DataFrame:
    """The first ``min(cap, available)`` keys of each group in hash order, with their position.

    ``row_number() <= cap`` lets Spark apply a per-partition group limit before the
    shuffle, so a large group costs ``cap`` rows per task in the exchange.
    """
    w = Window.partitionBy(group).orderBy(seeded_hash(key, seed), key)
    return (df.select(key, group).distinct().withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= cap).select(key, group, F.col("position").cast("int")))
