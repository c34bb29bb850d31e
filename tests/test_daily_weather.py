"""Daily weather is shuffled once, and late deliveries only touch their own years.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from catchment.columns import WEATHER_VARS
from catchment.operators.upsert import merge_into_stored, merge_touched_years
from catchment.plans import weather
from catchment.sources.tables import SCHEMAS


def delivered(spark, rows):
    """Deliveries of (basin, day, p_mean, t_mean, hour of delivery)."""
    place = [WEATHER_VARS.index(v) for v in ("p_mean", "t_mean")]
    full = []
    for basin, day, *values, hour in rows:
        held = [None] * len(WEATHER_VARS)
        for i, v in zip(place, values):
            held[i] = v
        full.append((basin, day, *held, "file.csv", dt.datetime(2021, 1, 1, hour)))
    return spark.createDataFrame(full, SCHEMAS["meteo_daily"])


def test_tasks_follow_the_number_of_basins(spark):
    raw = delivered(spark, [(f"b{i}", dt.date(2001, 1, 1), float(hour), 2.0, hour) for i in range(23) for hour in (1, 2)])
    assert weather.basin_tasks(raw) == 5
    days = weather.clean_daily(raw, weather.basin_tasks(raw))
    assert days.rdd.getNumPartitions() == 5
    assert sorted((r.basin_id, r.p_mean) for r in days.collect()) == sorted((f"b{i}", 2.0) for i in range(23))


def test_days_and_weeks_share_one_shuffle(spark, small, capsys):
    days = weather.clean_daily(weather.load_daily(spark, small))
    days.groupBy("basin_id", "date").count().groupBy("basin_id").count().explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    # The shuffle comes first: nothing is grouped over a whole input split.
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_rows_that_differ_in_which_value_is_missing_are_no_repeats(spark, tmp_path):
    day = dt.date(2000, 1, 1)
    rows = delivered(spark, [("A", day, 1.0, None, 1), ("A", day, None, 1.0, 1), ("A", day, 1.0, None, 1), ("A", day, 2.0, 2.0, 3)])
    rows.write.parquet(str(tmp_path / "meteo_daily.parquet"))
    got = weather.daily_weather_quality(spark, str(tmp_path)).first()
    assert (got["rows"], got["days"], got["exact_repeats"], got["versions"], got["null_cells_p_mean"]) == (4, 1, 1, 2, 0)


def test_late_days_replace_only_older_ones(spark, tmp_path, capsys):
    one, two, other = dt.date(2000, 1, 1), dt.date(2000, 1, 2), dt.date(2001, 1, 1)
    stored = delivered(spark, [("A", one, 1.0, 1.0, 5), ("A", two, 2.0, 2.0, 5), ("A", other, 3.0, 3.0, 5), ("B", one, 4.0, 4.0, 5)])
    weather.clean_daily(stored).select(*weather.DAILY_COLUMNS).write.parquet(str(tmp_path / "v0"))
    late = delivered(spark, [("A", one, 9.0, None, 6), ("A", two, 9.0, 9.0, 4), ("C", one, 5.0, 5.0, 1), ("C", one, 5.0, 5.0, 1), (None, one, 1.0, 1.0, 9)])
    rows = merge_into_stored(spark, str(tmp_path / "v0"), late, str(tmp_path / "v1")).collect()
    assert sorted((r.basin_id, r.date, r.p_mean, r.t_mean) for r in rows) == [
        ("A", one, 9.0, None), ("A", two, 2.0, 2.0), ("A", other, 3.0, 3.0), ("B", one, 4.0, 4.0), ("C", one, 5.0, 5.0)]

    spark.createDataFrame([("A", 2000), ("C", 2000)], "basin_id string, year int").write.parquet(str(tmp_path / "touched"))
    merge_touched_years(spark.read.parquet(str(tmp_path / "v0")), late, spark.read.parquet(str(tmp_path / "touched"))).explain()
    untouched = capsys.readouterr().out.split("LeftAnti")[1].split("LeftSemi")[0].split("Aggregate")[0]
    assert "Exchange hashpartitioning" not in untouched


def test_empty_weeks_are_filled_without_a_join_against_all_weeks(spark, capsys):
    sunday = dt.date(1999, 12, 26)
    day = lambda weeks: sunday + dt.timedelta(weeks=weeks)
    daily = weather.clean_daily(delivered(spark, [("A", day(2), 1.0, 2.0, 1), ("A", day(4), 1.0, 4.0, 1), ("B", day(0), 1.0, 1.0, 1)]))
    # C has no day left between its first and its last one.
    bounds = spark.createDataFrame([("A", day(0), day(5)), ("B", day(0), day(0)), ("C", day(1), day(2))],
                                   "basin_id string, first_day date, last_day date")
    weeks = weather.weekly_from_daily(daily, bounds)
    assert sorted((r.basin_id, r.date, r.t_mean) for r in weeks.collect() if r.t_mean) == [
        ("A", day(2), 2.0), ("A", day(4), 4.0), ("B", day(0), 1.0)]
    assert sorted((r.basin_id, r.date) for r in weeks.collect()) == [
        *(("A", day(i)) for i in range(6)), ("B", day(0)), ("C", day(1)), ("C", day(2))]

    weeks.filter("t_mean IS NOT NULL").explain()
    plan = capsys.readouterr().out
    assert plan.index("explode") < plan.index("Join")  # a plan's last step is printed first
