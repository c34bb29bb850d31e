"""Jobs over the weekly panel: scaling, encodings, moments, census, quantiles, skewness
and cluster membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchment.columns import PANEL_STATIC, PANEL_WEATHER
from catchment.functions.calendar import day_of_year, seasonal_encoding
from catchment.operators.scaling import per_entity_zscore, population_moments, zscore
from catchment.plans.panel import PANEL_CTE, weekly_panel
from catchment.session import materialize, run_folder
from catchment.sources.sinks import stage_table
from catchment.sources.tables import read_table

PREDICTORS = PANEL_WEATHER + PANEL_STATIC


def _scaled_predictors(panel: DataFrame) -> dict:
    moments = population_moments(panel, PREDICTORS)
    return {c: zscore(F.col(c), *moments[c]) for c in PREDICTORS}


def standardize_predictors(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Global z-scores (population std) of every numeric panel predictor; constant columns give 0."""
    panel = materialize(weekly_panel(spark, source_dir, stored_panel))
    scaled = _scaled_predictors(panel)
    return panel.select("basin_id", "date", *[scaled[c].alias(c) for c in PREDICTORS])


def seasonal_encoding_job(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Day of year and its sine and cosine for every panel week."""
    panel = weekly_panel(spark, source_dir, stored_panel)
    s, c = seasonal_encoding("date")
    return panel.select("basin_id", "date", day_of_year("date").alias("doy"), s.alias("doy_sin"), c.alias("doy_cos"))


def scaled_panel(panel: DataFrame) -> DataFrame:
    scaled = _scaled_predictors(panel)
    s, c = seasonal_encoding("date")
    return panel.select(
        "basin_id", "date", "year", "streamflow",
        per_entity_zscore("streamflow").alias("streamflow_std"),
        s.alias("doy_sin"), c.alias("doy_cos"),
        *[scaled[x].alias(x) for x in PREDICTORS])


def scale_weekly_panel(spark: SparkSession, source_dir: str, out_dir: str | None = None, stored_panel: str | None = None) -> DataFrame:
    """Panel with per-basin standardized flow, global predictor z-scores and seasonal encodings,
    written partitioned by year."""
    out = out_dir or run_folder(spark, "scale_weekly_panel")
    return stage_table(spark, scaled_panel(materialize(weekly_panel(spark, source_dir, stored_panel))), f"{out}/scaled_panel",
                       partition_by=["year"], sort_within=["basin_id", "date"])


def standardize_flow_per_basin(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Weekly flow standardized by its basin's mean and sample standard deviation."""
    panel = weekly_panel(spark, source_dir, stored_panel)
    return panel.select("basin_id", "date", "streamflow", per_entity_zscore("streamflow").alias("z"))


def flow_moments(panel: DataFrame) -> DataFrame:
    return panel.groupBy("basin_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("streamflow").alias("mean_flow"),
        F.stddev_samp("streamflow").alias("std_flow"))


def basin_flow_moments(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Mean and sample standard deviation of weekly flow per panel basin."""
    return flow_moments(weekly_panel(spark, source_dir, stored_panel))


def destandardize(z_rows: DataFrame, moments: DataFrame, global_mean: float, global_std: float) -> DataFrame:
    """Back to mm/day with each basin's moments (``flow_basin``) and with global moments (``flow_global``)."""
    joined = z_rows.join(moments.select("basin_id", "mean_flow", "std_flow"), "basin_id", "left")
    return joined.select(
        "basin_id", "date",
        (F.col("z") * F.col("std_flow") + F.col("mean_flow")).alias("flow_basin"),
        (F.col("z") * F.lit(global_std) + F.lit(global_mean)).alias("flow_global"))


def panel_basins(panel: DataFrame) -> DataFrame:
    return panel.select("basin_id").distinct()


def static_skew_screen(spark: SparkSession, source_dir: str, threshold: float = 1.0, stored_panel: str | None = None) -> DataFrame:
    """Bias-adjusted skewness of the 17 static attributes across panel basins, flagged above
    ``threshold`` in absolute value."""
    panel = weekly_panel(spark, source_dir, stored_panel)
    per_basin = panel.groupBy("basin_id").agg(*[F.max(c).alias(c) for c in PANEL_STATIC])
    aggs = []
    for c in PANEL_STATIC:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.skewness(x).alias(f"g_{c}"), F.var_pop(x).alias(f"v_{c}")]
    row = per_basin.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(f"n_{c}").alias("n"), F.col(f"g_{c}").alias("g1"),
                 F.col(f"v_{c}").alias("m2")) for c in PANEL_STATIC])).alias("s")).select("s.*")
    n = F.col("n").cast("double")
    adjusted = F.when((F.col("n") >= 3) & (F.col("m2") > 0),
                      F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    scored = stacked.select("attribute", F.col("n").cast("bigint").alias("n"), adjusted.alias("skewness"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("skewness"), "attribute"))
    return scored.select("attribute", "n", "skewness",
                         F.coalesce(F.abs("skewness") > F.lit(threshold), F.lit(False)).alias("flagged"),
                         rank.cast("int").alias("rank"))


def panel_census(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Rows, distinct basins and distinct years per panel year, plus a whole-panel row (year NULL).

    The whole-panel row exists also for an empty panel (with zero counts): a
    zero row is added to the rollup's handful of result rows and summed in.
    """
    panel = weekly_panel(spark, source_dir, stored_panel)
    counts = panel.rollup("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("basin_id").alias("n_basins"),
        F.count_distinct("year").alias("n_years"), F.grouping("year").alias("_total"))
    zero = spark.sql("SELECT CAST(NULL AS INT) AS year, 0L AS n_rows, 0L AS n_basins, 0L AS n_years, "
                     "CAST(1 AS TINYINT) AS _total")
    return counts.unionByName(zero).groupBy("year", "_total").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_basins").alias("n_basins"),
        F.sum("n_years").alias("n_years")).select(
        F.col("year").cast("int"), F.col("n_rows").cast("bigint"), F.col("n_basins").cast("bigint"),
        F.col("n_years").cast("bigint"))


def panel_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 1000, stored_panel: str | None = None) -> DataFrame:
    """Approximate 5/25/50/75/95 percentiles of weekly flow per basin.

    A mergeable sketch per basin; with ``accuracy`` 1000 each value's rank is
    within ``n / 1000`` of the exact rank, well inside the 1% allowed.
    """
    panel = weekly_panel(spark, source_dir, stored_panel)
    q = F.percentile_approx("streamflow", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    per = panel.groupBy("basin_id").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return per.select("basin_id", F.col("n_rows").cast("bigint"),
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(["p05", "q25", "q50", "q75", "p95"])])


def load_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "basin_clusters").filter(F.col("basin_id").isNotNull())


def cluster_coverage(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Per cluster: its basins, and how many of them survive into the weekly panel."""
    clusters = load_clusters(spark, source_dir)
    present = panel_basins(weekly_panel(spark, source_dir, stored_panel)).withColumn("_in", F.lit(True))
    joined = clusters.join(present, "basin_id", "left")
    return joined.groupBy("kmeans_cluster").agg(
        F.count_distinct("basin_id").cast("bigint").alias("total_basins"),
        F.count_distinct(F.when(F.col("_in"), F.col("basin_id"))).cast("bigint").alias("basins_in_final"))


def available_basins(spark: SparkSession, source_dir: str, stored_panel: str | None = None) -> DataFrame:
    """Basins that have a cluster and appear in the weekly panel."""
    panel = weekly_panel(spark, source_dir, stored_panel)
    return load_clusters(spark, source_dir).join(panel_basins(panel), "basin_id", "left_semi").select(
        "basin_id", "kmeans_cluster")


def filter_by_cluster(spark: SparkSession, source_dir: str, clusters: tuple[int, ...] = (5,), stored_panel: str | None = None) -> DataFrame:
    """Panel rows of basins in the chosen clusters."""
    chosen = load_clusters(spark, source_dir).filter(F.col("kmeans_cluster").isin(list(clusters)))
    panel = weekly_panel(spark, source_dir, stored_panel)
    return panel.join(chosen.select("basin_id"), "basin_id", "left_semi").select("basin_id", "date", "streamflow")


# Reference SQL (DuckDB dialect) over the raw tables for the panel summaries and the
# cluster views of the panel.
BASIN_FLOW_MOMENTS_SQL = f"""WITH {PANEL_CTE}
  SELECT basin_id, count(*) AS n_rows, avg(streamflow) AS mean_flow, stddev_samp(streamflow) AS std_flow
  FROM panel GROUP BY basin_id"""

PANEL_CENSUS_SQL = f"""WITH {PANEL_CTE}
  SELECT year, count(*) AS n_rows, count(DISTINCT basin_id) AS n_basins, count(DISTINCT year) AS n_years
  FROM panel GROUP BY year
  UNION ALL
  SELECT NULL, count(*), count(DISTINCT basin_id), count(DISTINCT year) FROM panel"""

AVAILABLE_BASINS_SQL = f"""WITH {PANEL_CTE}
  SELECT DISTINCT c.basin_id, c.kmeans_cluster FROM basin_clusters c
  WHERE c.basin_id IN (SELECT basin_id FROM panel)"""

CLUSTER_COVERAGE_SQL = f"""WITH {PANEL_CTE}
  SELECT kmeans_cluster, count(DISTINCT basin_id) AS total_basins,
         count(DISTINCT basin_id) FILTER (WHERE basin_id IN (SELECT basin_id FROM panel)) AS basins_in_final
  FROM basin_clusters GROUP BY kmeans_cluster"""

FILTER_BY_CLUSTER_SQL = f"""WITH {PANEL_CTE}
  SELECT basin_id, date, streamflow FROM panel
  WHERE basin_id IN (SELECT basin_id FROM basin_clusters WHERE kmeans_cluster = 5)"""

_Z = ", ".join(f"coalesce((CAST({c} AS DOUBLE) - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0.0) AS {c}"
               for c in PREDICTORS)

STANDARDIZE_PREDICTORS_SQL = f"WITH {PANEL_CTE} SELECT basin_id, date, {_Z} FROM panel"

SEASONAL_ENCODING_SQL = f"""WITH {PANEL_CTE}
  SELECT basin_id, date, CAST(dayofyear(date) AS INTEGER) AS doy,
         sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
  FROM panel"""

STANDARDIZE_FLOW_PER_BASIN_SQL = f"""WITH {PANEL_CTE}
  SELECT basin_id, date, streamflow,
         (streamflow - avg(streamflow) OVER (PARTITION BY basin_id))
           / nullif(stddev_samp(streamflow) OVER (PARTITION BY basin_id), 0) AS z
  FROM panel"""

STATIC_SKEW_SCREEN_SQL = f"""WITH {PANEL_CTE},
  per_basin AS (
    SELECT basin_id, {", ".join(f"CAST(max({c}) AS DOUBLE) AS {c}" for c in PANEL_STATIC)}
    FROM panel GROUP BY basin_id),
  long AS (SELECT attribute, x FROM per_basin UNPIVOT (x FOR attribute IN ({", ".join(PANEL_STATIC)}))),
  centred AS (SELECT attribute, x - avg(x) OVER (PARTITION BY attribute) AS d FROM long),
  moments AS (
    SELECT attribute, count(*) AS n, avg(d * d) AS m2, avg(d * d * d) AS m3 FROM centred GROUP BY attribute),
  attrs AS (SELECT unnest([{", ".join(f"'{c}'" for c in PANEL_STATIC)}]) AS attribute),
  scored AS (
    SELECT a.attribute, coalesce(m.n, 0) AS n,
           CASE WHEN m.n >= 3 AND m.m2 > 0 THEN sqrt(m.n * (m.n - 1)) / (m.n - 2) * m.m3 / pow(m.m2, 1.5) END
             AS skewness
    FROM attrs a LEFT JOIN moments m ON a.attribute = m.attribute)
  SELECT attribute, n, skewness, coalesce(abs(skewness) > 1.0, false) AS flagged,
         CAST(row_number() OVER (ORDER BY skewness DESC NULLS LAST, attribute) AS INTEGER) AS rank
  FROM scored"""

SCALE_WEEKLY_PANEL_SQL = f"""WITH {PANEL_CTE}
  SELECT basin_id, date, year, streamflow,
         (streamflow - avg(streamflow) OVER (PARTITION BY basin_id))
           / nullif(stddev_samp(streamflow) OVER (PARTITION BY basin_id), 0) AS streamflow_std,
         sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
         {_Z}
  FROM panel"""
