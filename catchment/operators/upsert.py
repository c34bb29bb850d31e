"""Merging late daily deliveries into a stored daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchment.columns import WEATHER_VARS
from catchment.operators.dedup import latest_per_key
from catchment.session import run_folder
from catchment.sources.sinks import stage_table
from catchment.sources.tables import nan_to_null
from catchment.sql import run

DAILY_COLUMNS = ["basin_id", "date"] + WEATHER_VARS + ["delivered_at"]


def upsert_latest(stored: DataFrame, batch: DataFrame, keys: tuple[str, ...] = ("basin_id", "date"),
                  order_col: str = "delivered_at", values: list[str] | None = None) -> DataFrame:
    """The stored table with the batch merged in, one row per key.

    A batch row replaces the stored row only when its ``order_col`` is later;
    on a tie the stored row stays, so applying the same batch twice changes
    nothing.  The merge is one grouped aggregate over the union: copies of a
    key combine on the map side, whatever their number.
    """
    vals = values or [c for c in stored.columns if c not in keys and c != order_col]
    clean = latest_per_key(nan_to_null(batch).filter(" AND ".join(f"{k} IS NOT NULL" for k in keys)),
                           list(keys), order_col, vals)
    key_sql = ", ".join(keys)
    cols_sql = ", ".join(vals)
    ordering = f"struct({order_col}, _stored)"
    picks = ", ".join(f"max_by({c}, {ordering}) AS {c}" for c in vals)
    return run(f"""
      SELECT {key_sql}, {picks}, max_by({order_col}, {ordering}) AS {order_col} FROM (
        SELECT {key_sql}, {cols_sql}, {order_col}, 1 AS _stored FROM {{s}}
        UNION ALL
        SELECT {key_sql}, {cols_sql}, {order_col}, 0 AS _stored FROM {{b}})
      GROUP BY {key_sql}""", s=stored, b=clean)


def merge_touched_years(stored: DataFrame, batch: DataFrame, touched: DataFrame) -> DataFrame:
    """``stored`` with the batch merged in, where ``touched`` holds each ``basin_id`` and ``year`` of the batch.

    Only the touched years are shuffled and merged; all others are passed on as they are."""
    same_year = "JOIN {t} t ON s.basin_id = t.basin_id AND year(s.date) = t.year"
    merged = upsert_latest(run(f"SELECT s.* FROM {{s}} s LEFT SEMI {same_year}", s=stored, t=touched), batch)
    others = run(f"SELECT s.* FROM {{s}} s LEFT ANTI {same_year}", s=stored, t=touched)
    return others.select(*DAILY_COLUMNS).unionAll(merged.select(*DAILY_COLUMNS))


def merge_into_stored(spark: SparkSession, stored_path: str, batch: DataFrame, out_path: str) -> DataFrame:
    """Apply one batch to the stored daily table at ``stored_path`` and write the new version
    to ``out_path`` (a new folder; earlier versions are left in place)."""
    stored = spark.read.parquet(stored_path)
    years = run("SELECT DISTINCT basin_id, year(date) AS year FROM {b} WHERE basin_id IS NOT NULL AND date IS NOT NULL", b=batch)
    # Read back from files, the years have a known size, and Spark broadcasts them unless they are many.
    touched = stage_table(spark, years, run_folder(spark, "touched-years"))
    return stage_table(spark, merge_touched_years(stored, batch, touched), out_path, sort_within=["basin_id", "date"])
