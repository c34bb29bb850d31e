"""Readers and jobs for files in the providers' layouts, on small made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from catchment.columns import WEATHER_VARS
from catchment.plans import original_files
from catchment.plans.panel import weekly_panel
from catchment.plans.weather import clean_daily, load_daily
from catchment.plans.flow import clean_flow, load_flow
from catchment.sources.files import read_wide_series


def test_wide_file_keeps_every_cell(spark, tmp_path):
    path = tmp_path / "flow.csv"
    path.write_text('B2,"date",A1,C3\n1.5,2000-01-09,,NaN\n\n,2000-01-02,"0.25",\n3,not a day,4,5\n')
    rows = {(r.basin_id, r.date): r.streamflow for r in original_files.ingest_wide_flow(spark, str(path), str(tmp_path / "out")).collect()}
    first, second = dt.date(2000, 1, 2), dt.date(2000, 1, 9)
    assert rows == {("A1", first): 0.25, ("B2", first): None, ("C3", first): None,
                    ("A1", second): None, ("B2", second): 1.5, ("C3", second): None}
    assert spark.read.parquet(str(tmp_path / "out" / "set_aside")).count() == 3


def test_wide_file_of_many_columns(spark, tmp_path):
    path, n = tmp_path / "flow.csv", 3000
    path.write_text("date," + ",".join(f"B{i}" for i in range(n)) + "\n2000-01-02," + ",".join(map(str, range(n))) + "\n")
    rows = read_wide_series(spark, str(path), "streamflow").collect()
    assert {r.basin_id: r.streamflow for r in rows} == {f"B{i}": i for i in range(n)}


@pytest.mark.parametrize("text", ["day,A1\n2000-01-02,1\n", "date,A1,A1\n2000-01-02,1,2\n", ""])
def test_wide_file_without_a_usable_header(spark, tmp_path, text):
    path = tmp_path / "flow.csv"
    path.write_text(text)
    with pytest.raises(ValueError):
        read_wide_series(spark, str(path), "streamflow")


def test_weather_files_load_by_column_name(spark, tmp_path):
    folder = tmp_path / "weather"
    folder.mkdir()
    (folder / "A1.csv").write_text("t_mean,date,p_mean\r\n1.5,2000-01-02,\r\n2.5,2000-01-01,3\r\n")
    (folder / "B2.csv").write_text("date," + ",".join(WEATHER_VARS) + "\n2000-01-01" + ",1" * 9)
    (folder / "C3.csv").write_text("p_mean,t_mean\n1,2\n")
    (folder / "D4.csv").write_text("date,p_mean\n")
    (folder / "E5.csv").write_text("")
    (folder / "other.csv").write_text("date,p_mean\n2000-01-01,1\n")
    asked = spark.createDataFrame([(b,) for b in ["A1", "B2", "C3", "D4", "E5", "F6", "A1", None]], "basin_id string")
    out = str(tmp_path / "out")
    rows = {r.basin_id: tuple(r)[1:] for r in original_files.load_basin_weather_files(spark, str(folder), asked, out).collect()}
    one, two, nothing = dt.date(2000, 1, 1), dt.date(2000, 1, 2), ("failed", None, None, None, None)
    assert rows == {"A1": ("loaded", 2, one, two, 7 * 2 + 1), "B2": ("loaded", 1, one, one, 0), "C3": nothing,
                    "D4": ("loaded", 0, None, None, 0), "E5": nothing, "F6": nothing}
    reasons = {r.basin_id: r.reason for r in spark.read.parquet(f"{out}/report").collect()}
    assert reasons == {"A1": None, "B2": None, "C3": "no date column", "D4": None, "E5": "no readable file", "F6": "no readable file"}
    days = spark.read.parquet(f"{out}/weather/part=days").select("basin_id", "date", "p_mean", "t_mean").collect()
    assert {tuple(r) for r in days} == {("A1", two, None, 1.5), ("A1", one, 3.0, 2.5), ("B2", one, 1.0, 1.0)}


def test_panel_from_files_equals_panel_from_tables(spark, small, tmp_path):
    """The tables of one basin, written in the files' layouts."""
    basin = weekly_panel(spark, small).groupBy("basin_id").count().orderBy("basin_id").first().basin_id
    flow = clean_flow(load_flow(spark, small)).filter(f"basin_id = '{basin}'").orderBy("date").toPandas()
    lines = [f"{d},{'' if v != v or v is None else repr(v)},{v if v == v else ''}" for d, v in zip(flow.date, flow.streamflow)]
    (tmp_path / "flow.csv").write_text(f"date,{basin},GB000410\n" + "\n".join(lines))
    daily = clean_daily(load_daily(spark, small)).filter(f"basin_id = '{basin}'").toPandas()
    (tmp_path / "weather").mkdir()
    daily[[*WEATHER_VARS, "date"]].to_csv(tmp_path / "weather" / f"{basin}.csv", index=False)
    built = original_files.build_panel_from_files(spark, str(tmp_path / "flow.csv"), str(tmp_path / "weather"), small, out_dir=str(tmp_path / "out"))
    want = weekly_panel(spark, small).filter(f"basin_id = '{basin}'")
    assert built.count() == want.count() > 0
    keys = ["basin_id", "date", "streamflow", "dam_num"]
    assert built.select(keys).exceptAll(want.select(keys)).isEmpty()
    near = built.alias("b").join(want.alias("w"), ["basin_id", "date"]).selectExpr("max(abs(b.p_mean - w.p_mean) + abs(b.t_max - w.t_max))").first()[0]
    assert near < 1e-9
    none = original_files.build_panel_from_files(spark, str(tmp_path / "flow.csv"), str(tmp_path / "weather"), small, exclude=[basin, "GB000410"],
                                                 out_dir=str(tmp_path / "none"))
    assert none.count() == 0
