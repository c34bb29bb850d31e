"""Exact interpolated quantiles without gathering a group into one task.

``percentile`` keeps every value of a group in one aggregation buffer.
Here the values of each group are first cut into ``buckets`` ranges by an
approximate sketch (mergeable, map-side), ties are compressed to
``(value, count)`` pairs, bucket offsets give global ranks, and only the
buckets that hold a requested rank are ranked value by value.  The result is
exact: the value at position ``p * (n - 1)``, interpolated linearly between
its two neighbours, as ``numpy.percentile`` and pandas' ``quantile`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment.session import run_folder
from catchment.sources.sinks import stage_table


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    buckets: int = 256, accuracy: int = 10_000) -> DataFrame:
    """Long table ``(*group_cols, n, p, quantile)``; NULL values are ignored.

    Groups whose values are all NULL do not appear.
    """
    wanted = ", ".join(f"struct({float(p)!r}D AS p, {float(p)!r}D * (n - 1) AS pos)" for p in probs)
    return _ranked_values(df, group_cols, value_col, f"array({wanted})", buckets, accuracy)


def exact_landmarks(df: DataFrame, group_cols: list[str], value_col: str, most: int,
                    buckets: int = 256, accuracy: int = 10_000) -> DataFrame:
    """``m = min(most, n)`` evenly spaced quantiles of each group, in the form of ``exact_quantiles``.

    A group of up to ``most`` values gets exactly its sorted values."""
    last = f"(least({int(most)}, n) - 1)"
    wanted = (f"transform(sequence(0, {last}), j -> struct(j / greatest({last}, 1) AS p, "
              f"j * (n - 1) / greatest({last}, 1) AS pos))")
    return _ranked_values(df, group_cols, value_col, wanted, buckets, accuracy)


def _ranked_values(df: DataFrame, group_cols: list[str], value_col: str, wanted: str,
                   buckets: int, accuracy: int) -> DataFrame:
    """Interpolated values at the positions that the SQL array ``wanted`` derives from ``n``."""
    gkey = F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("")
    vals = df.select(gkey.alias("_g"), *[F.col(c) for c in group_cols], F.col(value_col).cast("double").alias("_v"))
    vals = vals.filter(F.col("_v").isNotNull())
    levels = [i / buckets for i in range(1, buckets)]
    # One row per group, written once: Spark broadcasts it if its files are small enough, so that the
    # values of a large group stay where they are.
    stats = stage_table(df.sparkSession, vals.groupBy("_g", *group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", levels, accuracy).alias("_cuts"),
    ), run_folder(df.sparkSession, "quantile-cuts"))
    counted = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.join(stats.select("_g", "_cuts"), "_g").select(
        "_g", "_v", "_c", F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))).alias("_b"))

    per_bucket = counted.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0)))

    req = stats.select("_g", *group_cols, "n", F.explode(F.expr(wanted)).alias("_q")).select(
        "_g", *group_cols, "n", F.col("_q.p").alias("p"), F.col("_q.pos").alias("pos"))
    req = req.withColumn("_r0", F.floor("pos").cast("long")).withColumn("_r1", F.ceil("pos").cast("long"))
    ranks = req.select("_g", F.explode(F.array_distinct(F.array("_r0", "_r1"))).alias("_r")).distinct()

    located = ranks.join(per_bucket, "_g").filter(
        (F.col("_off") <= F.col("_r")) & (F.col("_r") < F.col("_off") + F.col("_bc"))).select("_g", "_b", "_r", "_off")
    needed = counted.join(located.select("_g", "_b").distinct(), ["_g", "_b"], "left_semi")
    within = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    needed = needed.withColumn("_cum", F.sum("_c").over(within))
    hits = located.join(needed, ["_g", "_b"]).filter(
        (F.col("_r") >= F.col("_off") + F.col("_cum") - F.col("_c")) & (F.col("_r") < F.col("_off") + F.col("_cum"))
    ).select("_g", "_r", "_v")

    v0 = hits.select("_g", F.col("_r").alias("_r0"), F.col("_v").alias("_v0"))
    v1 = hits.select("_g", F.col("_r").alias("_r1"), F.col("_v").alias("_v1"))
    out = req.join(v0, ["_g", "_r0"]).join(v1, ["_g", "_r1"])
    q = F.col("_v0") + (F.col("pos") - F.col("_r0")) * (F.col("_v1") - F.col("_v0"))
    return out.select(*group_cols, "n", "p", q.alias("quantile"))


def exact_quantile_columns(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float],
                           buckets: int = 256) -> DataFrame:
    """One row per group with one column per named probability, and ``n``."""
    long = exact_quantiles(df, group_cols, value_col, list(probs.values()), buckets)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name) for name, p in probs.items()]
    return long.groupBy(*group_cols).agg(F.max("n").alias("n"), *aggs)
