"""Scoring a last-week persistence forecast of weekly flow.

The forecast for a panel row is the flow of the basin's previous panel row
(rows, not calendar weeks).  It needs no learner, so it serves as the
baseline that any trained forecaster must beat, and as the input of the
residual diagnostics.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchment.functions.metrics import kge, mae, nse, r2, rmse
from catchment.operators.quantiles import exact_quantile_columns, exact_quantiles
from catchment.operators.sequences import time_split
from catchment.plans.panel import PANEL_CTE, weekly_panel
from catchment.plans.panel_stats import load_clusters
from catchment.session import materialize, run_folder
from catchment.sources.sinks import export_csv
from catchment.sql import lit, run

TEST_AFTER = "2010-12-31"


def persistence_rows(panel: DataFrame, after: str | None = None) -> DataFrame:
    """``basin_id, date, observed, predicted`` for panel rows that have a previous row.

    The window holds one basin's weeks, a group bounded by the record length.
    """
    rows = panel.filter(F.col("date") > F.lit(after).cast("date")) if after else panel
    prev = F.lag("streamflow").over(Window.partitionBy("basin_id").orderBy("date"))
    scored = rows.select("basin_id", "date", F.col("streamflow").alias("observed"), prev.alias("predicted"))
    return scored.filter(F.col("predicted").isNotNull())


def basin_skill(scored: DataFrame) -> DataFrame:
    return scored.groupBy("basin_id").agg(
        F.count(F.lit(1)).alias("n_rows"), nse("observed", "predicted").alias("nse"),
        kge("observed", "predicted").alias("kge"))


def test_period_skill(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    return basin_skill(persistence_rows(weekly_panel(spark, source_dir, stored_panel), TEST_AFTER))


def persistence_basin_skill(spark: SparkSession, source_dir: str, out_dir: str | None = None, stored_panel: str | None = None) -> DataFrame:
    """NSE and KGE per basin of the persistence forecast over the test period (after 2010),
    also written as CSV with a header."""
    # One row per basin, saved once: the CSV and the returned table read the same copy.
    skill = materialize(test_period_skill(spark, source_dir, stored_panel))
    out = out_dir or run_folder(spark, "persistence_basin_skill")
    export_csv(skill, f"{out}/basin_scores_csv")
    return skill


def persistence_metrics(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """RMSE, MAE, R^2 and NSE of the persistence forecast, per time split and pooled ('all')."""
    scored = persistence_rows(weekly_panel(spark, source_dir, stored_panel)).withColumn("split", time_split("date"))
    agg = scored.rollup("split").agg(
        F.count(F.lit(1)).alias("n_rows"), rmse("observed", "predicted").alias("rmse"),
        mae("observed", "predicted").alias("mae"), r2("observed", "predicted").alias("r2"),
        nse("observed", "predicted").alias("nse"), F.grouping("split").alias("_total"))
    return agg.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
                      F.col("n_rows").cast("bigint"), "rmse", "mae", "r2", "nse")


def top_by_kge(skill: DataFrame, k: int = 6) -> DataFrame:
    top = skill.orderBy(F.desc_nulls_last("kge"), "basin_id").limit(k)
    # The window runs over the k rows kept by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("kge"), "basin_id"))
    return top.select(rank.cast("int").alias("rank"), "basin_id", "nse", "kge")


def top_basins_by_kge(spark: SparkSession, source_dir: str, k: int = 6, stored_panel: str | None = None) -> DataFrame:
    """The ``k`` basins with the best persistence KGE (NULLs last, ties by basin)."""
    return top_by_kge(test_period_skill(spark, source_dir, stored_panel), k)


def top_hydrographs(spark: SparkSession, source_dir: str, k: int = 6, stored_panel: str | None = None) -> DataFrame:
    """Dated observed and persistence-predicted flow of the ``k`` best basins by KGE."""
    scored = persistence_rows(weekly_panel(spark, source_dir, stored_panel), TEST_AFTER)
    top = top_by_kge(basin_skill(scored), k).select("basin_id")
    return scored.join(F.broadcast(top), "basin_id", "left_semi").select("basin_id", "date", "observed", "predicted")


def log_residual_rows(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    scored = persistence_rows(weekly_panel(spark, source_dir, stored_panel))
    positive = scored.filter((F.col("observed") > 0) & (F.col("predicted") > 0))
    return materialize(positive.withColumn("residual", F.log("observed") - F.log("predicted")))


def residual_summary(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Largest, median and smallest absolute log residual, as ratios, and the flow differences."""
    rows = log_residual_rows(spark, source_dir, stored_panel).select(
        F.abs("residual").alias("abs_log"), F.abs(F.col("observed") - F.col("predicted")).alias("diff_mm"))
    ends = rows.agg(F.max("abs_log").alias("max_abs"), F.max_by("diff_mm", "abs_log").alias("max_diff"),
                    F.min("abs_log").alias("min_abs"), F.min_by("diff_mm", "abs_log").alias("min_diff"))
    # Both medians in one pass over stacked columns.
    long = rows.selectExpr("stack(2, 'abs_log', abs_log, 'diff_mm', diff_mm) AS (column_name, value)")
    medians = exact_quantiles(long, ["column_name"], "value", [0.5]).agg(
        F.max(F.expr("IF(column_name = 'abs_log', quantile, NULL)")).alias("med_abs"),
        F.max(F.expr("IF(column_name = 'diff_mm', quantile, NULL)")).alias("med_diff"))
    # Two aggregates of one row each, side by side.
    one = ends.withColumn("_k", F.lit(1)).join(medians.withColumn("_k", F.lit(1)), "_k")
    stats = F.array(
        F.struct(F.lit("max").alias("statistic"), F.col("max_abs").alias("abs_log"), F.col("max_diff").alias("diff_mm")),
        F.struct(F.lit("median").alias("statistic"), F.col("med_abs").alias("abs_log"), F.col("med_diff").alias("diff_mm")),
        F.struct(F.lit("min").alias("statistic"), F.col("min_abs").alias("abs_log"), F.col("min_diff").alias("diff_mm")))
    return one.select(F.explode(stats).alias("s")).select(
        "s.statistic", "s.abs_log", F.exp("s.abs_log").alias("ratio"), "s.diff_mm")


def residual_histogram(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Equal-width histogram of log residuals; the width is the smaller of Sturges and
    Freedman-Diaconis (a zero FD width is ignored); the last bin includes the maximum."""
    rows = log_residual_rows(spark, source_dir, stored_panel).select("residual")
    stats = rows.agg(F.count("residual").alias("n"), F.min("residual").alias("lo"), F.max("residual").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    iqr_row = exact_quantile_columns(rows, [], "residual", {"q25": 0.25, "q75": 0.75}).first()
    span = hi - lo
    sturges = span / (math.ceil(math.log2(n)) + 1)
    fd = 2.0 * (iqr_row["q75"] - iqr_row["q25"]) * n ** (-1.0 / 3.0)
    width = min(sturges, fd) if fd > 0 else sturges
    bins = max(1, math.ceil(span / width)) if width > 0 else 1
    step = span / bins

    def edge(i):
        return F.when(i >= bins, F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * F.lit(step))

    r = F.col("residual")
    idx = F.least(((r - F.lit(lo)) * F.lit(bins / span if span > 0 else 0.0)).cast("int"), F.lit(bins - 1))
    binned = rows.withColumn("_i", idx)
    binned = binned.withColumn("_i", F.when(r < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    binned = binned.withColumn("_i", F.when((r >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1),
                                            F.col("_i") + 1).otherwise(F.col("_i")))
    counts = binned.groupBy((F.col("_i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    i = F.col("bin") - 1
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), edge(i).alias("lower"), edge(i + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


# Places on which residuals are counted before their density is summed.
FINE_GRID = 1 << 16


def residual_density(spark: SparkSession, source_dir: str, points: int = 200, stored_panel: str | None = None) -> DataFrame:
    """Gaussian kernel density of log residuals on an evenly spaced grid (Scott bandwidth).

    Residuals are first counted on a much finer grid, each split between its two neighbours by distance, so the
    kernel is summed over a fixed number of places however many residuals there are.
    """
    rows = log_residual_rows(spark, source_dir, stored_panel).select("residual")
    st = rows.agg(F.count("residual").alias("n"), F.min("residual").alias("lo"), F.max("residual").alias("hi"),
                  F.stddev_samp("residual").alias("s")).first()
    n, lo, hi, s = st["n"], st["lo"], st["hi"], st["s"]
    schema = "point int, x double, density double"
    if not n or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    width = (hi - lo) / FINE_GRID
    counted = run(f"""
      SELECT place, sum(share) AS n FROM (
        SELECT stack(2, i, 1 - (at - i), i + 1, at - i) AS (place, share)
        FROM (SELECT at, floor(at) AS i FROM (SELECT (residual - {lit(lo)}) / {lit(width)} AS at FROM {{r}})))
      GROUP BY place""", r=rows).toPandas()
    xs = np.linspace(lo - 3 * h, hi + 3 * h, points)
    places, weights = lo + width * counted["place"].to_numpy(float), counted["n"].to_numpy(float)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    density = [norm * float(weights @ np.exp(-0.5 * ((x - places) / h) ** 2)) for x in xs]
    return spark.createDataFrame([(i, float(x), d) for i, (x, d) in enumerate(zip(xs, density), 1)], schema)


def basin_skill_by_cluster(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Mean and median persistence NSE and KGE of the basins of each cluster (NULL: no cluster)."""
    skill = test_period_skill(spark, source_dir, stored_panel)
    joined = materialize(skill.join(load_clusters(spark, source_dir), "basin_id", "left"))
    # A text key keeps the NULL cluster joinable.
    gk = F.to_json(F.struct("kmeans_cluster"))
    means = joined.groupBy("kmeans_cluster").agg(
        F.count(F.lit(1)).alias("n_basins"), F.avg("nse").alias("mean_nse"), F.avg("kge").alias("mean_kge"))
    med_nse = exact_quantile_columns(joined, ["kmeans_cluster"], "nse", {"median_nse": 0.5})
    med_kge = exact_quantile_columns(joined, ["kmeans_cluster"], "kge", {"median_kge": 0.5})
    out = (means.withColumn("_gk", gk)
           .join(med_nse.select(gk.alias("_gk"), "median_nse"), "_gk", "left")
           .join(med_kge.select(gk.alias("_gk"), "median_kge"), "_gk", "left"))
    return out.select("kmeans_cluster", F.col("n_basins").cast("bigint"), "mean_nse", "median_nse",
                      "mean_kge", "median_kge")


# Reference SQL (DuckDB dialect) over the raw tables: persistence skill per basin in the test
# period, pooled metrics per time split, and the best basins by KGE.
_SKILL = """count(*) AS n_rows,
           1 - sum((o - p) * (o - p)) / nullif(var_pop(o) * count(*), 0) AS nse,
           1 - sqrt(power(covar_pop(o, p) / nullif(stddev_pop(o) * stddev_pop(p), 0) - 1, 2)
                    + power(stddev_pop(p) / nullif(stddev_pop(o), 0) - 1, 2)
                    + power(avg(p) / nullif(avg(o), 0) - 1, 2)) AS kge"""

TEST_SKILL_CTE = f"""{PANEL_CTE},
  test_rows AS (
    SELECT basin_id, date, streamflow AS o,
           lag(streamflow) OVER (PARTITION BY basin_id ORDER BY date) AS p
    FROM panel WHERE date > DATE '2010-12-31'),
  basin_skill AS (
    SELECT basin_id, {_SKILL} FROM test_rows WHERE p IS NOT NULL GROUP BY basin_id)"""

PERSISTENCE_BASIN_SKILL_SQL = f"WITH {TEST_SKILL_CTE} SELECT * FROM basin_skill"

TOP_BASINS_BY_KGE_SQL = f"""WITH {TEST_SKILL_CTE}
  SELECT CAST(row_number() OVER (ORDER BY kge DESC NULLS LAST, basin_id) AS INTEGER) AS rank, basin_id, nse, kge
  FROM basin_skill ORDER BY rank LIMIT 6"""

PERSISTENCE_METRICS_SQL = f"""WITH {PANEL_CTE},
  scored AS (
    SELECT date, o, p, o - p AS e,
           CASE WHEN date <= DATE '2005-12-31' THEN 'train'
                WHEN date <= DATE '2010-12-31' THEN 'val' ELSE 'test' END AS split
    FROM (SELECT date, streamflow AS o, lag(streamflow) OVER (PARTITION BY basin_id ORDER BY date) AS p FROM panel)
    WHERE p IS NOT NULL),
  tagged AS (SELECT split, o, e FROM scored UNION ALL SELECT 'all', o, e FROM scored)
  SELECT split, count(*) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
         1 - avg(e * e) / nullif(var_pop(o), 0) AS r2, 1 - sum(e * e) / nullif(var_pop(o) * count(*), 0) AS nse
  FROM tagged GROUP BY split"""

TOP_HYDROGRAPHS_SQL = f"""WITH {TEST_SKILL_CTE},
  top AS (SELECT basin_id FROM basin_skill ORDER BY kge DESC NULLS LAST, basin_id LIMIT 6)
  SELECT basin_id, date, o AS observed, p AS predicted FROM test_rows
  WHERE p IS NOT NULL AND basin_id IN (SELECT basin_id FROM top)"""

BASIN_SKILL_BY_CLUSTER_SQL = f"""WITH {TEST_SKILL_CTE}
  SELECT c.kmeans_cluster, count(*) AS n_basins, avg(s.nse) AS mean_nse, median(s.nse) AS median_nse,
         avg(s.kge) AS mean_kge, median(s.kge) AS median_kge
  FROM basin_skill s LEFT JOIN basin_clusters c ON s.basin_id = c.basin_id
  GROUP BY c.kmeans_cluster"""

RESIDUAL_SUMMARY_SQL = f"""WITH {PANEL_CTE},
  scored AS (
    SELECT streamflow AS o, lag(streamflow) OVER (PARTITION BY basin_id ORDER BY date) AS p FROM panel),
  res AS (SELECT abs(ln(o) - ln(p)) AS abs_log, abs(o - p) AS diff_mm FROM scored WHERE o > 0 AND p > 0),
  stats AS (
    SELECT 'max' AS statistic, max(abs_log) AS abs_log, arg_max(diff_mm, abs_log) AS diff_mm FROM res
    UNION ALL SELECT 'median', median(abs_log), median(diff_mm) FROM res
    UNION ALL SELECT 'min', min(abs_log), arg_min(diff_mm, abs_log) FROM res)
  SELECT statistic, abs_log, exp(abs_log) AS ratio, diff_mm FROM stats"""

LOG_RESIDUALS_CTE = f"""{PANEL_CTE},
  log_residuals AS (
    SELECT ln(o) - ln(p) AS r FROM (
      SELECT streamflow AS o, lag(streamflow) OVER (PARTITION BY basin_id ORDER BY date) AS p FROM panel)
    WHERE o > 0 AND p > 0)"""

RESIDUAL_HISTOGRAM_SQL = f"""WITH {LOG_RESIDUALS_CTE},
  st AS (
    SELECT count(*) AS n, min(r) AS lo, max(r) AS hi, max(r) - min(r) AS span,
           quantile_cont(r, 0.75) - quantile_cont(r, 0.25) AS iqr FROM log_residuals HAVING count(*) > 0),
  widths AS (
    SELECT *, span / (ceil(log2(n)) + 1) AS sturges, 2.0 * iqr * pow(n, -1.0 / 3.0) AS fd FROM st),
  sized AS (
    SELECT *, CASE WHEN fd > 0 THEN least(sturges, fd) ELSE sturges END AS width FROM widths),
  binned AS (
    SELECT *, CAST(CASE WHEN width > 0 THEN greatest(1, ceil(span / width)) ELSE 1 END AS INTEGER) AS bins
    FROM sized),
  edges AS (
    SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (span / bins) AS lower,
           CASE WHEN i >= bins THEN hi ELSE lo + i * (span / bins) END AS upper, i = bins AS last
    FROM binned, range(1, bins + 1) t(i))
  SELECT e.bin, e.lower, e.upper, count(x.r) AS count
  FROM edges e LEFT JOIN log_residuals x
    ON x.r >= e.lower AND (x.r < e.upper OR (e.last AND x.r <= e.upper))
  GROUP BY e.bin, e.lower, e.upper"""

RESIDUAL_DENSITY_SQL = f"""WITH {LOG_RESIDUALS_CTE},
  st AS (
    SELECT count(*) AS n, min(r) AS lo, max(r) AS hi, stddev_samp(r) * pow(count(*), -0.2) AS h
    FROM log_residuals HAVING count(*) > 0 AND stddev_samp(r) > 0),
  grid AS (
    SELECT CAST(i + 1 AS INTEGER) AS point,
           CASE WHEN i = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + i * (((hi + 3 * h) - (lo - 3 * h)) / 199) END AS x,
           h, n
    FROM st, range(0, 200) t(i))
  SELECT g.point, g.x, sum(exp(-0.5 * pow((g.x - x.r) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
  FROM grid g, log_residuals x GROUP BY g.point, g.x, g.h, g.n"""
