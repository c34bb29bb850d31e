"""Weekly streamflow jobs: ingest with date validation, completeness and basin qualification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchment.operators.quality import qualified_entities, yearly_completeness
from catchment.plans.weather import PANEL_END, PANEL_START
from catchment.session import prepare, run_folder
from catchment.sources.sinks import stage_table, write_parquet
from catchment.sources.tables import read_table
from catchment.sql import lit, run

FLOW_COLUMNS = ["basin_id", "date", "streamflow"]


def load_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(prepare(spark), source_dir, "flow_weekly")


def quarantined_flow(raw: DataFrame) -> DataFrame:
    """Rows that cannot enter the panel, each with the reason."""
    return run("""
      SELECT * FROM (SELECT *, CASE
          WHEN basin_id IS NULL THEN 'missing basin_id'
          WHEN date IS NULL THEN 'missing date'
          WHEN dayofweek(date) <> 1 THEN concat('week end is not a Sunday: ', date_format(date, 'EEEE'))
        END AS reason FROM {t}) WHERE reason IS NOT NULL""", t=raw)


def clean_flow(raw: DataFrame) -> DataFrame:
    """Valid weeks (dated on a Sunday), one row per basin and date; missing flow stays a row."""
    return run("SELECT basin_id, date, max(streamflow) AS streamflow FROM {t} "
               "WHERE basin_id IS NOT NULL AND date IS NOT NULL AND dayofweek(date) = 1 "
               "GROUP BY basin_id, date", t=raw)


def ingest_weekly_flow(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned weekly flow, written to ``<out>/flow``; rejected rows go to ``<out>/quarantine``."""
    raw = load_flow(spark, source_dir)
    out = out_dir or run_folder(spark, "ingest_weekly_flow")
    write_parquet(quarantined_flow(raw), f"{out}/quarantine")
    return stage_table(spark, clean_flow(raw).select(*FLOW_COLUMNS), f"{out}/flow",
                       sort_within=["basin_id", "date"])


def flow_in_period(flow: DataFrame) -> DataFrame:
    return flow.filter(f"date BETWEEN {lit(PANEL_START)} AND {lit(PANEL_END)}")


def flow_completeness(flow: DataFrame) -> DataFrame:
    return run("SELECT basin_id, CAST(year AS INT) AS year, CAST(n_rows AS BIGINT) AS n_rows, "
               "CAST(n_present AS BIGINT) AS n_present, share FROM {t}",
               t=yearly_completeness(flow_in_period(flow), "streamflow"))


def qualified_from_flow(flow: DataFrame, min_share: float = 1.0, min_years: int = 50) -> DataFrame:
    return qualified_entities(flow_completeness(flow), min_share, min_years)


def flow_yearly_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of present weekly flow values per basin and calendar year, 1950-2020."""
    return flow_completeness(clean_flow(load_flow(spark, source_dir)))


def qualified_basins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basins with at least 50 fully complete flow years in 1950-2020."""
    return qualified_from_flow(clean_flow(load_flow(spark, source_dir)))


def record_gaps(flow: DataFrame) -> DataFrame:
    """Runs of consecutive missing weeks per basin between its first and last valid week.

    A week is missing when its row is absent or its flow is NULL.  Missing weeks
    are numbered by their week index minus their rank among the basin's missing
    weeks, which is constant within a run (gaps and islands).  The window holds
    one basin's missing weeks, a group bounded by the record length.
    """
    return run("""
      WITH bounds AS (SELECT basin_id, min(date) AS lo, max(date) AS hi FROM {f} GROUP BY basin_id),
      spine AS (SELECT basin_id, explode(sequence(lo, hi, INTERVAL 7 DAYS)) AS date FROM bounds),
      missing AS (
        SELECT s.basin_id, s.date, f.basin_id IS NULL AS absent
        FROM spine s LEFT JOIN {f} f ON s.basin_id = f.basin_id AND s.date = f.date
        WHERE f.basin_id IS NULL OR f.streamflow IS NULL),
      runs AS (
        SELECT *, datediff(date, DATE'1900-01-07') DIV 7
                  - row_number() OVER (PARTITION BY basin_id ORDER BY date) AS run
        FROM missing)
      SELECT basin_id, min(date) AS gap_start, max(date) AS gap_end, count(1) AS n_weeks,
             count_if(NOT absent) AS n_null, count_if(absent) AS n_absent
      FROM runs GROUP BY basin_id, run""", f=flow)


def basin_record_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing weekly flow per basin (start, end, length, null and absent weeks), the
    record holes that keep basins from qualifying."""
    return record_gaps(clean_flow(load_flow(spark, source_dir)))


# Reference SQL (DuckDB dialect) over the raw table ``flow_weekly``: a second, independent
# statement of the cleaned flow, its yearly completeness and the qualified basins.
CLEAN_FLOW_CTE = """
  clean_flow AS (
    SELECT basin_id, date, max(CASE WHEN isnan(streamflow) THEN NULL ELSE streamflow END) AS streamflow
    FROM flow_weekly
    WHERE basin_id IS NOT NULL AND date IS NOT NULL AND isodow(date) = 7
    GROUP BY basin_id, date),
  flow_years AS (
    SELECT basin_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows, count(streamflow) AS n_present,
           count(streamflow) / count(*) AS share
    FROM clean_flow WHERE date BETWEEN DATE '1950-01-01' AND DATE '2020-12-31'
    GROUP BY basin_id, year(date)),
  qualified AS (
    SELECT basin_id, CAST(count(*) FILTER (WHERE share >= 1.0) AS INTEGER) AS complete_years
    FROM flow_years GROUP BY basin_id
    HAVING count(*) FILTER (WHERE share >= 1.0) >= 50)"""

INGEST_WEEKLY_FLOW_SQL = f"WITH {CLEAN_FLOW_CTE} SELECT basin_id, date, streamflow FROM clean_flow"

FLOW_YEARLY_COMPLETENESS_SQL = f"WITH {CLEAN_FLOW_CTE} SELECT * FROM flow_years"

QUALIFIED_BASINS_SQL = f"WITH {CLEAN_FLOW_CTE} SELECT basin_id, complete_years FROM qualified"

BASIN_RECORD_GAPS_SQL = f"""WITH {CLEAN_FLOW_CTE},
  spine AS (
    SELECT basin_id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                                 INTERVAL 7 DAY)) AS DATE) AS date
    FROM clean_flow GROUP BY basin_id),
  missing AS (
    SELECT s.basin_id, s.date, f.basin_id IS NULL AS absent
    FROM spine s LEFT JOIN clean_flow f ON s.basin_id = f.basin_id AND s.date = f.date
    WHERE f.basin_id IS NULL OR f.streamflow IS NULL),
  runs AS (
    SELECT *, (s.date - DATE '1900-01-07') // 7 - row_number() OVER (PARTITION BY basin_id ORDER BY date) AS run
    FROM missing s)
  SELECT basin_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_weeks,
         count(*) FILTER (WHERE NOT absent) AS n_null, count(*) FILTER (WHERE absent) AS n_absent
  FROM runs GROUP BY basin_id, run"""
