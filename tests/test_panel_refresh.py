"""A stored panel after late deliveries equals a rebuild, and only grows by what changed."""

from __future__ import annotations

import os

from catchment.plans import panel_refresh
from catchment.plans.panel import build_weekly_panel, weekly_panel
from catchment.plans.panel_stats import panel_census
from catchment.plans.weather import keyed_deliveries, load_daily
from catchment.session import materialize


def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def differences(old, new):
    return {(r.basin_id, r.date): (r.change, tuple(r.changed_columns)) for r in panel_refresh.panel_changes(old, new).collect()}


def test_refreshed_panel_equals_a_rebuild(spark, small, tmp_path):
    raw = keyed_deliveries(load_daily(spark, small))
    full = materialize(weekly_panel(spark, small))
    basin, year = full.groupBy("basin_id", "year").count().orderBy("basin_id", "year").selectExpr("basin_id", "year").first()
    # The first build lacks a day of one basin-year, has other values in a second one, and ends early.
    late = f"basin_id = '{basin}' AND (date = '{year}-03-01' OR date = '{year + 1}-05-05' OR date > '2019-06-30')"
    early = raw.filter(f"NOT ({late})").unionByName(
        raw.filter(f"basin_id = '{basin}' AND date = '{year + 1}-05-05'").selectExpr(
            *[f"p_mean + 1 AS {c}" if c == "p_mean" else "delivered_at - INTERVAL 1 YEAR AS delivered_at" if c == "delivered_at" else c
              for c in raw.columns]))
    store = str(tmp_path / "store")
    old = materialize(panel_refresh.store_panel(spark, small, early, store))
    want = differences(old, full)
    assert {kind for kind, _ in want.values()} >= {"added"}
    before = files_below(store)

    changed = panel_refresh.refresh_stored_panel(spark, small, store, raw.filter(late))
    assert {(r.basin_id, r.date): (r.change, tuple(r.changed_columns)) for r in changed.collect()} == want
    assert differences(panel_refresh.read_stored_panel(spark, store), full) == {}
    after = files_below(store)
    assert before.items() <= after.items() and len(after) > len(before)

    assert panel_refresh.refresh_stored_panel(spark, small, store, raw.filter(late)).count() == 0
    assert differences(panel_refresh.read_stored_panel(spark, store), full) == {}


def test_days_are_not_shuffled_to_pick_basins_and_years(spark):
    rows = spark.createDataFrame([("a", 2001), ("a", 2002), ("b", 2001), ("c", 2002), (None, 2001)], "basin_id string, year int")
    touched = spark.createDataFrame([("a", [2002, 2005]), ("c", [2001])], "basin_id string, years array<int>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if no table were small
    try:
        for picked, want in ((panel_refresh.of_basins(rows, touched), [("a", 2001), ("a", 2002), ("c", 2002)]),
                             (panel_refresh.in_years(rows, touched, "r.year"), [("a", 2002)])):
            assert sorted(map(tuple, picked.collect())) == want
            assert "hashpartitioning" not in picked._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_jobs_read_a_stored_panel(spark, small, tmp_path):
    build_weekly_panel(spark, small, str(tmp_path))
    stored = panel_census(spark, small, stored_panel=str(tmp_path / "panel"))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, panel_census(spark, small).collect()), key=str)
    plan = weekly_panel(spark, small, str(tmp_path / "panel"))._jdf.queryExecution().toString()
    assert "meteo_daily" not in plan
