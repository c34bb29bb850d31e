"""Forecasts after the panel's end, and the table of missing shares by year."""

from __future__ import annotations

import datetime as dt

import pytest

from catchment.operators.quality import missing_matrix
from catchment.plans.new_weeks import forecast_new_weeks, latest_weeks


def test_windows_take_the_latest_complete_weeks(spark):
    first = dt.date(2020, 12, 6)
    kept = [0, 1, 2, 4, 5, 8]  # weeks 3, 6 and 7 are incomplete
    weeks = spark.createDataFrame([("A", first + dt.timedelta(7 * i), float(i)) for i in kept] + [("B", first, 1.0)],
                                  "basin_id string, date date, p double")
    rows = latest_weeks(weeks, ["p"], dt.date(2021, 1, 1), window=3).collect()
    got = {(r.date - first).days // 7: [x[0] for x in r.dynamic] for r in rows}
    # The first Sunday asked for is week 4; its forecast uses nothing of that week.
    want = {i: [k for k in kept if k < i][-3:] for i in range(4, 10)}
    assert got == want and {r.basin_id for r in rows} == {"A"}


def test_forecasts_reach_the_week_after_the_weather(spark, data_root, tmp_path):
    rows = forecast_new_weeks(spark, f"{data_root}/sf0.1", out_dir=str(tmp_path)).toPandas()
    assert rows.predicted.notna().all() and not rows.duplicated(["basin_id", "date"]).any()
    assert min(rows.date) == dt.date(2021, 1, 3) and all(d.weekday() == 6 for d in rows.date)
    ends = rows.groupby("basin_id").date.agg(["max", "count"])
    assert all((last - dt.date(2021, 1, 3)).days // 7 + 1 == n for last, n in zip(ends["max"], ends["count"]))
    seen = rows.dropna(subset="observed")
    assert 1 - ((seen.observed - seen.predicted) ** 2).sum() / ((seen.observed - seen.observed.mean()) ** 2).sum() > 0.3
    with pytest.raises(FileNotFoundError):
        forecast_new_weeks(spark, f"{data_root}/sf0.1", model_dir=str(tmp_path / "nothing"))


def test_missing_matrix_leaves_absent_years_empty(spark):
    df = spark.createDataFrame([("A", 2000, 1.0, None), ("A", 2000, None, None), ("A", 2002, 1.0, 1.0), ("B", 2001, None, 1.0)],
                               "basin_id string, year int, x double, z double")
    rows = {(r.variable, r.basin_id): (r.y2000, r.y2001, r.y2002) for r in missing_matrix(df, ["x", "z"], range(2000, 2003)).collect()}
    assert rows == {("x", "A"): (50, None, 0), ("z", "A"): (100, None, 0), ("x", "B"): (None, 100, None), ("z", "B"): (None, 0, None)}
