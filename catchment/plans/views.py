"""One-basin, one-year views used to inspect resampling and alignment.

Each view takes a basin, a year and the variables to show.  Without a basin
the smallest basin id in the data is used, so the views can run unattended
over any delivery.  Filters on basin and dates are applied to the raw
deliveries, before de-duplication, so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from catchment.columns import WEATHER_VARS
from catchment.plans.flow import CLEAN_FLOW_CTE, clean_flow, load_flow
from catchment.plans.weather import CLEAN_DAILY_CTE, clean_daily, daily_bounds, load_daily, weekly_from_daily
from catchment.sql import lit, q, run

DEFAULT_YEAR = 2000


def _basin_filter(basin_id: str | None) -> str:
    return (f"basin_id = {lit(basin_id)}" if basin_id is not None
            else "basin_id = (SELECT min(basin_id) FROM {all_days} WHERE basin_id IS NOT NULL)")


def _year_days(spark: SparkSession, source_dir: str, basin_id: str | None, year: int,
               margin_days: int = 0) -> DataFrame:
    raw = load_daily(spark, source_dir)
    lo = dt.date(year, 1, 1) - dt.timedelta(days=margin_days)
    hi = dt.date(year, 12, 31) + dt.timedelta(days=margin_days)
    return run(f"SELECT * FROM {{raw}} WHERE {_basin_filter(basin_id)} AND date BETWEEN {lit(lo)} AND {lit(hi)}",
               raw=raw, all_days=raw)


def basin_year_slice(spark: SparkSession, source_dir: str, basin_id: str | None = None, year: int = DEFAULT_YEAR,
                     variables: list[str] | None = None) -> DataFrame:
    """One basin's cleaned daily weather for one calendar year, in date order, chosen variables only."""
    chosen = [v for v in (variables or WEATHER_VARS) if v in WEATHER_VARS]
    days = clean_daily(_year_days(spark, source_dir, basin_id, year))
    return run(f"SELECT date{''.join(', ' + q(v) for v in chosen)} FROM {{t}} ORDER BY date", t=days)


def _basin_weeks(spark: SparkSession, source_dir: str, basin_id: str | None, year: int) -> DataFrame:
    """Weekly weather of the basin for the weeks touching the year, with the full-record bounds."""
    raw = load_daily(spark, source_dir)
    near = _year_days(spark, source_dir, basin_id, year, margin_days=7)
    bounds = run(f"SELECT * FROM {{b}} WHERE {_basin_filter(basin_id)}", b=daily_bounds(raw), all_days=raw)
    return weekly_from_daily(clean_daily(near), bounds)


def compare_daily_weekly(spark: SparkSession, source_dir: str, basin_id: str | None = None,
                         year: int = DEFAULT_YEAR, variables: list[str] | None = None) -> DataFrame:
    """Each day's value beside its week's aggregate and the week's streamflow, per variable."""
    requested = list(variables or WEATHER_VARS)
    known = [v for v in requested if v in WEATHER_VARS]
    unknown = [v for v in requested if v not in WEATHER_VARS]
    days = clean_daily(_year_days(spark, source_dir, basin_id, year))
    weeks = _basin_weeks(spark, source_dir, basin_id, year)
    flow = clean_flow(load_flow(spark, source_dir))
    stack_d = ", ".join(f"{lit(v)}, {q(v)}" for v in known)
    stack_w = ", ".join(f"{lit(v)}, {q(v)}" for v in known)
    parts = []
    if known:
        parts.append(f"""
          SELECT d.variable, d.date, d.daily, d.week_end, w.weekly, f.streamflow, CAST(NULL AS STRING) AS flag
          FROM (SELECT basin_id, date, next_day(date_sub(date, 1), 'Sun') AS week_end,
                       stack({len(known)}, {stack_d}) AS (variable, daily) FROM {{days}}) d
          LEFT JOIN (SELECT basin_id, date, stack({len(known)}, {stack_w}) AS (variable, weekly) FROM {{weeks}}) w
            ON d.basin_id = w.basin_id AND d.week_end = w.date AND d.variable = w.variable
          LEFT JOIN {{flow}} f ON d.basin_id = f.basin_id AND d.week_end = f.date""")
    for v in unknown:
        parts.append(f"SELECT {lit(v)} AS variable, CAST(NULL AS DATE) AS date, CAST(NULL AS DOUBLE) AS daily, "
                     f"CAST(NULL AS DATE) AS week_end, CAST(NULL AS DOUBLE) AS weekly, "
                     f"CAST(NULL AS DOUBLE) AS streamflow, 'unknown_variable' AS flag")
    return run(" UNION ALL ".join(parts), days=days, weeks=weeks, flow=flow)


def gather_variables(spark: SparkSession, source_dir: str, basin_id: str | None = None, year: int = DEFAULT_YEAR,
                     sources: dict[str, str] | None = None) -> DataFrame:
    """One basin-year in long form, each variable read from its own table.

    ``sources`` maps a variable to 'daily' (cleaned daily weather) or 'weekly'
    (weekly weather, or weekly flow for ``streamflow``); by default the nine
    weather variables come from the daily table and streamflow from the flow table.
    """
    mapping = sources or {**{v: "daily" for v in WEATHER_VARS}, "streamflow": "weekly"}
    frames: dict[str, DataFrame] = {}
    parts = []
    daily_vars = [v for v, s in mapping.items() if s == "daily" and v in WEATHER_VARS]
    weekly_vars = [v for v, s in mapping.items() if s == "weekly" and v in WEATHER_VARS]
    if daily_vars:
        frames["days"] = clean_daily(_year_days(spark, source_dir, basin_id, year))
        parts.append(f"SELECT stack({len(daily_vars)}, " + ", ".join(f"{lit(v)}, date, {q(v)}" for v in daily_vars)
                     + ") AS (variable, date, value) FROM {days}")
    if weekly_vars:
        frames["weeks"] = _basin_weeks(spark, source_dir, basin_id, year)
        parts.append(f"SELECT stack({len(weekly_vars)}, " + ", ".join(f"{lit(v)}, date, {q(v)}" for v in weekly_vars)
                     + f") AS (variable, date, value) FROM {{weeks}} WHERE year(date) = {int(year)}")
    if mapping.get("streamflow") == "weekly":
        raw = load_daily(spark, source_dir)
        frames["flow"] = clean_flow(load_flow(spark, source_dir))
        frames["all_days"] = raw
        parts.append(f"SELECT 'streamflow' AS variable, date, streamflow AS value FROM {{flow}} "
                     f"WHERE {_basin_filter(basin_id)} AND year(date) = {int(year)}")
    if not parts:
        return spark.createDataFrame([], "variable string, date date, value double")
    return run(" UNION ALL ".join(parts), **frames)


# Reference SQL (DuckDB dialect) over the raw tables: the default slice, every variable of the
# smallest basin id in the year 2000.
BASIN_YEAR_SLICE_SQL = f"""WITH {CLEAN_DAILY_CTE}
  SELECT date, {", ".join(WEATHER_VARS)} FROM clean_daily
  WHERE basin_id = (SELECT min(basin_id) FROM meteo_daily) AND year(date) = {DEFAULT_YEAR}
  ORDER BY date"""

_VARS = ", ".join(WEATHER_VARS)
_YEAR_DAYS_CTE = f"""{CLEAN_FLOW_CTE}, {CLEAN_DAILY_CTE},
  chosen AS (SELECT min(basin_id) AS basin_id FROM meteo_daily),
  year_days AS (
    SELECT basin_id, date, {_VARS} FROM clean_daily
    WHERE basin_id = (SELECT basin_id FROM chosen) AND year(date) = {DEFAULT_YEAR})"""

GATHER_VARIABLES_SQL = f"""WITH {_YEAR_DAYS_CTE}
  SELECT variable, date, value FROM (SELECT date, {_VARS} FROM year_days)
    UNPIVOT INCLUDE NULLS (value FOR variable IN ({_VARS}))
  UNION ALL
  SELECT 'streamflow', date, streamflow FROM clean_flow
  WHERE basin_id = (SELECT basin_id FROM chosen) AND year(date) = {DEFAULT_YEAR}"""

COMPARE_DAILY_WEEKLY_SQL = f"""WITH {_YEAR_DAYS_CTE},
  d AS (
    SELECT basin_id, date, CAST(date + CAST(7 - isodow(date) AS INTEGER) AS DATE) AS week_end, variable, daily
    FROM year_days UNPIVOT INCLUDE NULLS (daily FOR variable IN ({_VARS}))),
  w AS (
    SELECT basin_id, date, variable, weekly FROM weekly_weather
    UNPIVOT INCLUDE NULLS (weekly FOR variable IN ({_VARS})))
  SELECT d.variable, d.date, d.daily, d.week_end, w.weekly, f.streamflow, CAST(NULL AS VARCHAR) AS flag
  FROM d LEFT JOIN w ON d.basin_id = w.basin_id AND d.week_end = w.date AND d.variable = w.variable
  LEFT JOIN clean_flow f ON d.basin_id = f.basin_id AND d.week_end = f.date"""
