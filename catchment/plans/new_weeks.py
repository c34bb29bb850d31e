"""Forecasts for the weeks after the panel's end, from the saved forecaster and the latest weather."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.columns import SEQ_DYNAMIC, SEQ_SCALED_DYNAMIC
from catchment.functions.calendar import seasonal_encoding
from catchment.models.forecaster import with_vectors
from catchment.operators.scaling import zscore
from catchment.plans.flow import clean_flow, load_flow
from catchment.plans.forecast import train_streamflow_forecaster
from catchment.plans.sequences import WINDOW
from catchment.plans.weather import PANEL_END, PANEL_START, clean_daily, daily_bounds, keyed_deliveries, load_daily, weekly_from_daily
from catchment.session import run_folder
from catchment.sources.sinks import stage_table
from catchment.sql import cols, lit, run


def latest_weeks(weeks: DataFrame, features: list[str], first: dt.date, window: int = WINDOW) -> DataFrame:
    """A row per basin and Sunday from ``first`` to the week after its last complete week, with ``dynamic``: the
    features of the ``window`` latest complete weeks before that Sunday, oldest first.

    ``weeks`` holds complete weeks only.  Each of them is the latest one for the Sundays up to the next complete week,
    so gaps are spanned without a search.  The windows hold one basin's weeks."""
    step = "array(" + ", ".join(f"CAST({c} AS FLOAT)" for c in features) + ")"
    return run(f"""
      SELECT basin_id, explode(sequence(date + INTERVAL 7 DAYS, coalesce(next_week, date + INTERVAL 7 DAYS), INTERVAL 7 DAYS)) AS date, dynamic
      FROM (SELECT basin_id, date, lead(date) OVER (PARTITION BY basin_id ORDER BY date) AS next_week,
                   collect_list({step}) OVER (PARTITION BY basin_id ORDER BY date ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW) AS dynamic
            FROM {{w}})
      WHERE size(dynamic) = {window}""", w=weeks).filter(f"date >= {lit(first)}")


def load_forecaster(spark: SparkSession, folder: str) -> tuple[GBTRegressionModel, dict, DataFrame]:
    """The model, the scaling of its weather inputs, and each basin's static inputs and flow moments."""
    try:
        basins = spark.read.parquet(f"{folder}/basins")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no saved streamflow forecaster at {folder}") from e
    moments = {r.column_name: (r.mean, r.std) for r in spark.read.parquet(f"{folder}/weather_scaling").collect()}
    return GBTRegressionModel.load(f"{folder}/model"), moments, basins


def forecast_new_weeks(spark: SparkSession, source_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Weekly flow after the panel's end, in mm/day, beside what was observed.

    ``model_dir`` names a folder that :func:`train_streamflow_forecaster` wrote; without one, a model is trained first.
    A forecast uses the 36 latest complete weeks of weather before it.  It is written to ``<out>/forecasts``."""
    if model_dir is None:
        model_dir = run_folder(spark, "forecast_new_weeks_model")
        train_streamflow_forecaster(spark, source_dir, model_dir)
    model, moments, basins = load_forecaster(spark, model_dir)
    raw = run("SELECT r.* FROM {r} r LEFT SEMI JOIN {b} b ON r.basin_id = b.basin_id", r=keyed_deliveries(load_daily(spark, source_dir)), b=basins)
    # The record's end bounds the weeks, not a fixed year.
    weeks = weekly_from_daily(clean_daily(raw), daily_bounds(raw), PANEL_START, dt.date(9999, 12, 1)).dropna(subset=SEQ_SCALED_DYNAMIC)
    sine, cosine = seasonal_encoding("date")
    weeks = weeks.withColumns({c: zscore(F.col(c), *moments[c]) for c in SEQ_SCALED_DYNAMIC} | {"doy_sin": sine, "doy_cos": cosine})
    samples = run("SELECT s.*, b.static, b.mean_flow, b.std_flow FROM {s} s JOIN {b} b ON s.basin_id = b.basin_id",
                  s=latest_weeks(weeks.select("basin_id", "date", *SEQ_DYNAMIC), SEQ_DYNAMIC, PANEL_END + dt.timedelta(days=1)), b=basins)
    scored = model.transform(with_vectors(samples))
    forecasts = run(f"""
      SELECT {cols(['basin_id', 'date'], 's')}, f.streamflow AS observed, s.prediction * coalesce(s.std_flow, 0) + s.mean_flow AS predicted
      FROM {{s}} s LEFT JOIN {{f}} f ON s.basin_id = f.basin_id AND s.date = f.date""",
                    s=scored.drop("features"), f=clean_flow(load_flow(spark, source_dir)))
    return stage_table(spark, forecasts, f"{out_dir or run_folder(spark, 'forecast_new_weeks')}/forecasts")
