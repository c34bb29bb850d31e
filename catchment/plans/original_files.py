"""Jobs that start from files as their providers publish them: a wide flow file and one weather file per basin."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from catchment.columns import WEATHER_VARS
from catchment.operators.dedup import latest_per_key
from catchment.plans.flow import qualified_from_flow
from catchment.plans.panel import complete_panel, panel_static
from catchment.plans.weather import basin_tasks, daily_bounds, weekly_from_daily
from catchment.session import materialize, prepare, run_folder
from catchment.sources.files import read_entity_files, read_wide_series
from catchment.sources.sinks import stage_table, write_parquet
from catchment.sql import run

# Basins whose records are known to be wrong.
PROBLEM_BASINS = ("GB000410", "NO000136", "NO000180")


def ingest_wide_flow(spark: SparkSession, flow_file: str, out_dir: str | None = None) -> DataFrame:
    """The wide flow file as one row per basin and date, missing cells included, written to ``<out>/flow``.

    Lines without a readable date are set aside in ``<out>/set_aside``."""
    out = out_dir or run_folder(prepare(spark), "ingest_wide_flow")
    long = read_wide_series(spark, flow_file, "streamflow")
    write_parquet(long.filter("date IS NULL"), f"{out}/set_aside")
    return stage_table(spark, long.filter("date IS NOT NULL"), f"{out}/flow", sort_within=["basin_id", "date"])


def load_weather_files(spark: SparkSession, folder: str, requested: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Daily weather of the requested basins' files, and a report with one row per requested basin.

    Both are written: the days to ``<out>/weather/part=days``, the report, with the reason of each failure, to
    ``<out>/report``.
    """
    requested = materialize(requested.select("basin_id").filter("basin_id IS NOT NULL").distinct())
    rows = run("SELECT /*+ BROADCAST(r) */ f.*, IF(line = 0, 'files', 'days') AS part FROM {f} f LEFT SEMI JOIN {r} r ON f.basin_id = r.basin_id "
               "WHERE line = 0 OR has_time", f=read_entity_files(spark, folder, WEATHER_VARS), r=requested)
    # One pass over the files writes their headers and their days side by side.
    written = stage_table(spark, rows, f"{out}/weather", partition_by=["part"])
    days = written.filter("part = 'days'").select("basin_id", "date", *WEATHER_VARS, "line")
    empty = " + ".join(f"count_if({v} IS NULL)" for v in WEATHER_VARS)
    report = run(f"""
      SELECT r.basin_id, IF(f.has_time, 'loaded', 'failed') AS status,
             IF(f.has_time, coalesce(d.n_days, 0), NULL) AS n_days, d.first_date, d.last_date,
             IF(f.has_time, coalesce(d.missing_cells, 0), NULL) AS missing_cells,
             CASE WHEN f.basin_id IS NULL THEN 'no readable file' WHEN NOT f.has_time THEN 'no date column' END AS reason
      FROM {{r}} r
      LEFT JOIN (SELECT basin_id, has_time FROM {{w}} WHERE part = 'files') f ON r.basin_id = f.basin_id
      LEFT JOIN (SELECT basin_id, count(1) AS n_days, min(date) AS first_date, max(date) AS last_date, {empty} AS missing_cells
                 FROM {{d}} GROUP BY basin_id) d ON r.basin_id = d.basin_id""", r=requested, w=written, d=days)
    return days, stage_table(spark, report, f"{out}/report")


def load_basin_weather_files(spark: SparkSession, folder: str, requested: DataFrame, out_dir: str | None = None) -> DataFrame:
    """What became of each requested basin's weather file: its days, or that it failed."""
    out = out_dir or run_folder(prepare(spark), "load_basin_weather_files")
    return load_weather_files(spark, folder, requested, out)[1].drop("reason")


def build_panel_from_files(spark: SparkSession, flow_file: str, weather_folder: str, source_dir: str,
                           exclude: Iterable[str] = PROBLEM_BASINS, out_dir: str | None = None) -> DataFrame:
    """The weekly panel from a wide flow file, weather files per basin and the attribute tables of ``source_dir``.

    Basins named in ``exclude`` are left out.  So are basins without a readable weather file; ``<out>/report`` says
    why.  An empty cell of the flow file is a missing week.  The panel is written to ``<out>/panel``.
    """
    out = out_dir or run_folder(prepare(spark), "build_panel_from_files")
    flow = ingest_wide_flow(spark, flow_file, out)
    named = spark.createDataFrame([(b,) for b in exclude], "basin_id string")
    flow = run("SELECT * FROM {f} f LEFT ANTI JOIN {n} n ON f.basin_id = n.basin_id WHERE dayofweek(date) = 1", f=flow, n=named)
    qualified = materialize(qualified_from_flow(flow).select("basin_id"))
    days, _ = load_weather_files(spark, weather_folder, qualified, out)
    # Where a file repeats a day, its last line counts.
    daily = latest_per_key(days.filter("date IS NOT NULL"), ["basin_id", "date"], "line", WEATHER_VARS, together=["basin_id"],
                           tasks=basin_tasks(qualified))
    panel = complete_panel(flow, weekly_from_daily(daily, daily_bounds(days)), panel_static(spark, source_dir))
    return stage_table(spark, panel, f"{out}/panel", partition_by=["year"], sort_within=["basin_id", "date"])
