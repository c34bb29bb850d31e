"""Daily weather jobs: ingest, weekly resampling and delivery quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from catchment.columns import WEATHER_VARS, WEEKLY_SUM_VARS
from catchment.operators.dedup import latest_per_key
from catchment.operators.resample import resample_weekly
from catchment.session import prepare, run_folder
from catchment.sources.sinks import stage_table, write_parquet
from catchment.sources.tables import read_table
from catchment.sql import q, run

PANEL_START = dt.date(1950, 1, 1)
PANEL_END = dt.date(2020, 12, 31)
WEEKLY_MEAN_VARS = [v for v in WEATHER_VARS if v not in WEEKLY_SUM_VARS]
BASINS_PER_TASK = 5
DAILY_COLUMNS = ["basin_id", "date"] + WEATHER_VARS + ["delivered_at"]


def keyed_deliveries(raw: DataFrame) -> DataFrame:
    """Delivered rows that carry both a basin and a day."""
    return raw.filter("basin_id IS NOT NULL AND date IS NOT NULL")


def clean_daily(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per basin and day: the latest delivery wins (NaN is already NULL)."""
    return latest_per_key(keyed_deliveries(raw), ["basin_id", "date"], "delivered_at", WEATHER_VARS, together=["basin_id"], tasks=tasks)


def basin_tasks(basins: DataFrame) -> int:
    """So many tasks that each holds the days of about ``BASINS_PER_TASK`` basins, however many there are."""
    return 1 + basins.select("basin_id").distinct().count() // BASINS_PER_TASK


def daily_bounds(raw: DataFrame) -> DataFrame:
    """Each basin's first and last delivered day (the same before and after de-duplication)."""
    return run("SELECT basin_id, min(date) AS first_day, max(date) AS last_day FROM {t} "
               "WHERE basin_id IS NOT NULL AND date IS NOT NULL GROUP BY basin_id", t=raw)


def weekly_from_daily(clean: DataFrame, bounds: DataFrame, start: dt.date = PANEL_START,
                      end: dt.date = PANEL_END) -> DataFrame:
    """Monday-to-Sunday weeks labelled by the Sunday: precipitation and evaporation are
    7-day sums (NULL unless all 7 days are present), the rest are means of present days."""
    return resample_weekly(clean, bounds, WEEKLY_SUM_VARS, WEEKLY_MEAN_VARS, start=start, end=end)


def load_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(prepare(spark), source_dir, "meteo_daily")


def ingest_daily_weather(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned daily weather: declared schema, NaN as NULL, one row per basin and day.

    Rows without a basin or a day are set aside in ``<out>/set_aside``; the
    cleaned table is written to ``<out>/daily`` sorted by basin and day, and
    returned as read back.
    """
    raw = load_daily(spark, source_dir)
    out = out_dir or run_folder(spark, "ingest_daily_weather")
    write_parquet(raw.filter("basin_id IS NULL OR date IS NULL"), f"{out}/set_aside")
    return stage_table(spark, clean_daily(raw).select(*DAILY_COLUMNS), f"{out}/daily",
                       sort_within=["basin_id", "date"])


def weekly_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly weather per basin, every week from its first to last week with data, 1950-2020."""
    raw = load_daily(spark, source_dir)
    return weekly_from_daily(clean_daily(raw), daily_bounds(raw))


def daily_weather_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per basin: delivered rows, distinct days, exact repeats, delivery versions, first and
    last day, days missing between them, and days whose chosen row lacks precipitation."""
    raw = keyed_deliveries(load_daily(spark, source_dir))
    chosen = clean_daily(raw)
    # Copies are told by a 64-bit hash of the row, compared within a basin and day.  NULLs don't change a hash, so it
    # also takes in which columns are NULL.
    row = ", ".join(f"{q(c)}, {q(c)} IS NULL" for c in raw.columns)
    return run(f"""
      WITH per_row AS (SELECT basin_id, delivered_at, count(1) AS copies
                       FROM (SELECT basin_id, date, delivered_at, xxhash64({row}) AS row FROM {{raw}} DISTRIBUTE BY basin_id)
                       GROUP BY basin_id, date, delivered_at, row),
      delivered AS (
        SELECT basin_id, sum(copies) AS rows, count(1) AS distinct_rows,
               size(collect_set(delivered_at)) AS versions
        FROM per_row GROUP BY basin_id),
      days AS (
        SELECT basin_id, count(1) AS days, min(date) AS first_day, max(date) AS last_day,
               count_if(p_mean IS NULL) AS null_cells_p_mean
        FROM {{chosen}} GROUP BY basin_id)
      SELECT d.basin_id, CAST(d.rows AS BIGINT) AS rows, CAST(c.days AS BIGINT) AS days,
             CAST(d.rows - d.distinct_rows AS BIGINT) AS exact_repeats, CAST(d.versions AS BIGINT) AS versions,
             c.first_day, c.last_day,
             CAST(datediff(c.last_day, c.first_day) + 1 - c.days AS BIGINT) AS gap_days,
             CAST(c.null_cells_p_mean AS BIGINT) AS null_cells_p_mean
      FROM delivered d JOIN days c ON d.basin_id = c.basin_id
    """, raw=raw, chosen=chosen)


# Reference SQL (DuckDB dialect) over the raw table ``meteo_daily``: the cleaned daily table
# (latest delivery per basin and day, NaN as NULL) and its Monday-to-Sunday weeks.
_NAN_TO_NULL = ", ".join(f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {v}" for v in WEATHER_VARS)
_WEEK_SUMS = ", ".join(f"CASE WHEN count({v}) = 7 THEN sum({v}) END AS {v}" for v in WEEKLY_SUM_VARS)
_WEEK_MEANS = ", ".join(f"avg({v}) AS {v}" for v in WEEKLY_MEAN_VARS)

CLEAN_DAILY_CTE = f"""
  clean_daily AS (
    SELECT basin_id, date, {_NAN_TO_NULL}, delivered_at FROM meteo_daily
    WHERE basin_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY basin_id, date ORDER BY delivered_at DESC) = 1),
  daily_weeks AS (
    SELECT basin_id, CAST(date + CAST(7 - isodow(date) AS INTEGER) AS DATE) AS week, {", ".join(WEATHER_VARS)}
    FROM clean_daily),
  week_values AS (
    SELECT basin_id, week, {_WEEK_SUMS}, {_WEEK_MEANS} FROM daily_weeks GROUP BY basin_id, week),
  week_spine AS (
    SELECT basin_id, CAST(unnest(generate_series(CAST(min(week) AS TIMESTAMP), CAST(max(week) AS TIMESTAMP),
                                                 INTERVAL 7 DAY)) AS DATE) AS week
    FROM daily_weeks GROUP BY basin_id),
  weekly_weather AS (
    SELECT s.basin_id, s.week AS date, {", ".join("v." + v for v in WEATHER_VARS)}
    FROM week_spine s LEFT JOIN week_values v ON s.basin_id = v.basin_id AND s.week = v.week
    WHERE s.week BETWEEN DATE '1950-01-01' AND DATE '2020-12-31')"""

INGEST_DAILY_WEATHER_SQL = f"WITH {CLEAN_DAILY_CTE} SELECT * FROM clean_daily"

WEEKLY_WEATHER_SQL = f"WITH {CLEAN_DAILY_CTE} SELECT * FROM weekly_weather"

DAILY_WEATHER_QUALITY_SQL = f"""WITH {CLEAN_DAILY_CTE},
  delivered AS (
    SELECT basin_id, date, delivered_at, source_file, {_NAN_TO_NULL} FROM meteo_daily
    WHERE basin_id IS NOT NULL AND date IS NOT NULL),
  per_basin AS (
    SELECT basin_id, count(*) AS rows, count(DISTINCT delivered_at) AS versions FROM delivered GROUP BY basin_id),
  distinct_rows AS (SELECT basin_id, count(*) AS n FROM (SELECT DISTINCT * FROM delivered) GROUP BY basin_id),
  days AS (
    SELECT basin_id, count(*) AS days, min(date) AS first_day, max(date) AS last_day,
           count(*) FILTER (WHERE p_mean IS NULL) AS null_cells_p_mean
    FROM clean_daily GROUP BY basin_id)
  SELECT b.basin_id, b.rows, d.days, b.rows - r.n AS exact_repeats, b.versions, d.first_day, d.last_day,
         CAST(d.last_day - d.first_day + 1 - d.days AS BIGINT) AS gap_days, d.null_cells_p_mean
  FROM per_basin b JOIN distinct_rows r ON b.basin_id = r.basin_id JOIN days d ON b.basin_id = d.basin_id"""
