import pytest

from catchment.plans import flow, panel, weather
from tests import pandas_brute as pb


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weekly_weather_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = weather.weekly_weather(spark, base).toPandas()
    pb.assert_frames_close(got, pb.weekly(base), ["basin_id", "date"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_qualified_basins_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = flow.qualified_basins(spark, base).toPandas()
    want = pb.qualified(base)
    assert sorted(zip(got.basin_id, got.complete_years)) == sorted(zip(want.basin_id, want.complete_years))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_panel_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = panel.weekly_panel(spark, base).toPandas()
    want = pb.panel(base)[got.columns.tolist()]
    assert len(got) > 0 or which == "odd"
    pb.assert_frames_close(got, want, ["basin_id", "date"])
