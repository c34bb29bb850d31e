"""The weekly panel: aligned flow and weather weeks of qualified basins, quality-filtered
and enriched with static attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchment.columns import PANEL_COLUMNS, PANEL_STATIC, PANEL_STATIC_BY_THEME, QUALITY_VARS
from catchment.operators.attributes import merge_attributes
from catchment.operators.quality import drop_incomplete_years, missing_by_entity_year, missing_by_year, missing_counts, missing_matrix
from catchment.plans.flow import CLEAN_FLOW_CTE, clean_flow, load_flow, qualified_from_flow
from catchment.plans.weather import (CLEAN_DAILY_CTE, PANEL_END, PANEL_START, clean_daily, daily_bounds, keyed_deliveries, load_daily,
                                     weekly_from_daily)
from catchment.session import materialize, prepare, run_folder
from catchment.sources.sinks import stage_table
from catchment.sources.tables import read_table
from catchment.sql import cols, run

MAX_MISSING_SHARE = 0.0001
PANEL_SCHEMA = ("basin_id string, date date, year int, "
                + ", ".join(f"{c} {'int' if c in ('dam_num', 'res_num') else 'double'}" for c in PANEL_COLUMNS[3:]))


def panel_static(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16 static panel attributes and the gauge area, one row per basin."""
    parts = [read_table(spark, source_dir, theme).select("basin_id", *names)
             for theme, names in PANEL_STATIC_BY_THEME.items()]
    parts.append(read_table(spark, source_dir, "gauges").select("basin_id", "area_estre"))
    return merge_attributes(parts)


def aligned_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid flow weeks of qualified basins joined to their weekly weather, with the year.

    The qualified set is applied to the raw deliveries, so that both the
    de-duplication shuffle and the week spine only see qualified basins.
    """
    prepare(spark)
    flow = clean_flow(load_flow(spark, source_dir))
    # One row per basin, saved once: the optimizer pushes this set into the daily scan and
    # into every static theme, and each of those would otherwise recompute it from the flow.
    qualified = materialize(qualified_from_flow(flow).select("basin_id"))
    raw = run("SELECT * FROM {raw} WHERE basin_id IN (SELECT basin_id FROM {q})",
              raw=keyed_deliveries(load_daily(spark, source_dir)), q=qualified)
    return align(flow, weekly_from_daily(clean_daily(raw), daily_bounds(raw)))


def align(flow: DataFrame, weekly: DataFrame) -> DataFrame:
    """Flow weeks beside the same weeks' weather, with the year."""
    return run("SELECT f.basin_id, f.date, f.streamflow, w.* EXCEPT (basin_id, date), "
               "CAST(year(f.date) AS INT) AS year "
               "FROM {f} f JOIN {w} w ON f.basin_id = w.basin_id AND f.date = w.date", f=flow, w=weekly)


def panel_before_complete_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_static(aligned_weeks(spark, source_dir), panel_static(spark, source_dir))


def with_static(aligned: DataFrame, static: DataFrame) -> DataFrame:
    """Aligned weeks of complete basin-years with the basins' attributes."""
    kept = drop_incomplete_years(aligned, QUALITY_VARS, max_missing=MAX_MISSING_SHARE)
    head = [c for c in PANEL_COLUMNS if c not in PANEL_STATIC]
    return run(f"SELECT {cols(head, 'k')}, {cols(PANEL_STATIC, 's')} FROM {{k}} k "
               f"LEFT JOIN {{s}} s ON k.basin_id = s.basin_id", k=kept, s=static)


def complete_panel(flow: DataFrame, weekly: DataFrame, static: DataFrame) -> DataFrame:
    """The panel from flow weeks of qualified basins, weekly weather and attributes."""
    return with_static(align(flow, weekly), static).dropna(how="any")


def weekly_panel(spark: SparkSession, source_dir: str, stored: str | None = None) -> DataFrame:
    """The quality-filtered weekly panel, one complete row per basin and week (lazy plan).

    ``stored`` names a panel folder that :func:`build_weekly_panel` wrote; it is read instead of building anew."""
    if stored is not None:
        return prepare(spark).read.schema(PANEL_SCHEMA).parquet(stored).select(*PANEL_COLUMNS)
    return panel_before_complete_cases(spark, source_dir).dropna(how="any")


def build_weekly_panel(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the weekly panel and write it partitioned by year; returns the written panel."""
    out = out_dir or run_folder(spark, "build_weekly_panel")
    return stage_table(spark, weekly_panel(spark, source_dir), f"{out}/panel", partition_by=["year"],
                       sort_within=["basin_id", "date"])


def missing_by_basin_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing share of the ten quality variables per basin-year of the aligned weeks."""
    return missing_by_entity_year(aligned_weeks(spark, source_dir), QUALITY_VARS, max_missing=MAX_MISSING_SHARE)


def missing_by_basin_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent missing of the quality variables with a row per variable and basin and a column per year."""
    return missing_matrix(aligned_weeks(spark, source_dir), QUALITY_VARS, range(PANEL_START.year, PANEL_END.year + 1))


def missing_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent missing per year and variable over all aligned weeks, before years are removed."""
    return missing_by_year(aligned_weeks(spark, source_dir), QUALITY_VARS)


def drop_incomplete_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned weeks without the basin-years that have any missing quality variable."""
    kept = drop_incomplete_years(aligned_weeks(spark, source_dir), QUALITY_VARS, max_missing=MAX_MISSING_SHARE)
    return kept.select("basin_id", "date", "year", *QUALITY_VARS)


def panel_missing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count per panel column before the complete-case filter, largest first."""
    df = panel_before_complete_cases(spark, source_dir)
    # One row per panel column: the ranking window is bounded by the column count.
    return run("SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, "
               "CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INT) AS rank FROM {t}",
               t=missing_counts(df, PANEL_COLUMNS))


# Reference SQL (DuckDB dialect) over the raw tables: the aligned weeks of qualified basins,
# their missing shares per basin-year, the kept weeks and the complete-case panel.

_SHARES = ", ".join(f"avg(CASE WHEN {v} IS NULL THEN 1.0 ELSE 0.0 END) AS {v}" for v in QUALITY_VARS)
_INT_STATIC = {"dam_num", "res_num"}


def _theme_join(theme: str, names: list[str]) -> str:
    picked = ", ".join(c if c in _INT_STATIC else f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                       for c in names)
    return f"LEFT JOIN (SELECT basin_id, {picked} FROM {theme}) {theme} ON k.basin_id = {theme}.basin_id"


_STATIC_JOINS = "\n    ".join(_theme_join(t, names) for t, names in PANEL_STATIC_BY_THEME.items())

PANEL_CTE = f"""{CLEAN_FLOW_CTE}, {CLEAN_DAILY_CTE},
  aligned AS (
    SELECT f.basin_id, f.date, CAST(year(f.date) AS INTEGER) AS year, f.streamflow,
           {", ".join("w." + v for v in QUALITY_VARS[1:])}
    FROM clean_flow f JOIN weekly_weather w ON f.basin_id = w.basin_id AND f.date = w.date
    WHERE f.basin_id IN (SELECT basin_id FROM qualified)),
  year_shares AS (
    SELECT basin_id, year, {_SHARES} FROM aligned GROUP BY basin_id, year),
  year_flags AS (
    SELECT *, greatest({", ".join(QUALITY_VARS)}) > {MAX_MISSING_SHARE} AS drop_year FROM year_shares),
  kept AS (
    SELECT a.* FROM aligned a JOIN year_flags y ON a.basin_id = y.basin_id AND a.year = y.year
    WHERE NOT y.drop_year),
  before_complete AS (
    SELECT {", ".join("k." + c for c in PANEL_COLUMNS if c not in PANEL_STATIC)},
           {", ".join(f"{t}.{c}" for t, names in PANEL_STATIC_BY_THEME.items() for c in names)},
           CASE WHEN isnan(g.area_estre) THEN NULL ELSE g.area_estre END AS area_estre
    FROM kept k
    {_STATIC_JOINS}
    LEFT JOIN gauges g ON k.basin_id = g.basin_id),
  panel AS (
    SELECT * FROM before_complete
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in PANEL_COLUMNS)})"""

BUILD_WEEKLY_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

MISSING_BY_BASIN_YEAR_SQL = f"""WITH {PANEL_CTE}
  SELECT basin_id, year, variable, missing_share, drop_year FROM year_flags
  UNPIVOT (missing_share FOR variable IN ({", ".join(QUALITY_VARS)}))"""

MISSING_BY_YEAR_SQL = f"""WITH {PANEL_CTE}
  SELECT year, variable, 100.0 * missing_share AS pct_missing FROM (
    SELECT year, {_SHARES} FROM aligned GROUP BY year)
  UNPIVOT (missing_share FOR variable IN ({", ".join(QUALITY_VARS)}))"""

DROP_INCOMPLETE_YEARS_SQL = f"WITH {PANEL_CTE} SELECT basin_id, date, year, {', '.join(QUALITY_VARS)} FROM kept"

PANEL_MISSING_COUNTS_SQL = f"""WITH {PANEL_CTE},
  counts AS (
    SELECT column_name, missing_count FROM (
      SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in PANEL_COLUMNS)} FROM before_complete)
    UNPIVOT (missing_count FOR column_name IN ({", ".join(PANEL_COLUMNS)})))
  SELECT column_name, missing_count,
         CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank
  FROM counts"""
