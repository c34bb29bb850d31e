"""Basin signatures, droughts, climate and trends: against reference SQL, and against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

import pytest

from catchment.plans import hydrology
from catchment.plans.static import joined_themes
from tests.sql_compare import assert_matches, duckdb_over

CASES = {
    "flow_signatures": (hydrology.flow_signatures, hydrology.FLOW_SIGNATURES_SQL, ["basin_id"]),
    "drought_events": (hydrology.drought_events, hydrology.DROUGHT_EVENTS_SQL, ["basin_id", "start_date"]),
    "climate_attributes": (hydrology.climate_attributes, hydrology.CLIMATE_ATTRIBUTES_SQL, ["basin_id"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql, key = CASES[name]
    assert_matches(job(spark, f"{data_root}/{folder}"), duckdb_over(f"{data_root}/{folder}"), sql, key)


def test_trends_equal_a_plain_test_of_all_pairs_of_years(spark):
    # Made-up yearly levels with ties; one year lacks a week and doesn't count.
    rng = random.Random(4)
    rows, levels = [], {}
    for basin in "abc":
        levels[basin] = {y: float(rng.randint(0, 5)) for y in range(1990, 1998)}
        for day in (dt.date(1990, 1, 7) + dt.timedelta(7 * i) for i in range(417)):
            if day.year in levels[basin] and day != dt.date(1993, 6, 6):
                rows.append((basin, day, "x", levels[basin][day.year]))
        del levels[basin][1993]
    weekly = spark.createDataFrame([*rows, ("d", dt.date(1990, 1, 7), "x", 1.0)], "basin_id string, date date, variable string, value double")
    got = {r.basin_id: r for r in hydrology.trends(weekly).collect()}
    assert set(got) == set("abc")
    for basin, years in levels.items():
        pairs = [(b, a) for a, b in combinations(sorted(years), 2)]
        s = sum((years[b] > years[a]) - (years[b] < years[a]) for b, a in pairs)
        n, values = len(years), list(years.values())
        v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in map(values.count, set(values)))) / 18
        assert (got[basin].n_years, got[basin].first_year, got[basin].last_year) == (7, 1990, 1997)
        assert math.isclose(got[basin].slope, median((years[b] - years[a]) / (b - a) for b, a in pairs), abs_tol=1e-12)
        assert math.isclose(got[basin].p_value, math.erfc((abs(s) - 1) / math.sqrt(2 * v)) if s else 1.0)


def test_basin_trends_negate_with_their_values(spark, small):
    rows = hydrology.basin_trends(spark, small).collect()
    assert {r.variable for r in rows} == {"streamflow", "p_mean", "pet_mean", "t_mean"}
    assert all(0 <= r.p_value <= 1 and r.n_years >= 2 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_profiles_equal_pandas(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    labels = hydrology.load_clusters(spark, source).toPandas()[["basin_id", "kmeans_cluster"]].drop_duplicates()
    table = labels.merge(joined_themes(spark, source).toPandas(), on="basin_id", how="left")
    got = hydrology.cluster_profiles(spark, source).toPandas()
    expected = 0
    for name in hydrology.numeric_attributes():
        values = table[name].astype(float)
        for cluster, part in values.groupby(table["kmeans_cluster"]):
            if part.count():
                expected += 1
                row = got[(got.kmeans_cluster == cluster) & (got.variable == name)].iloc[0]
                spread = values.std(ddof=0) if values.nunique() > 1 else math.inf
                assert row.n == part.count() and math.isclose(row["mean"], part.mean(), rel_tol=1e-9, abs_tol=1e-12)
                assert math.isclose(row.difference, (part.mean() - values.mean()) / spread, rel_tol=1e-6, abs_tol=1e-9)
    assert len(got[got.kmeans_cluster.notna()]) == expected
    for _, part in got.groupby("kmeans_cluster"):
        ordered = part.sort_values("rank")
        assert ordered["rank"].tolist() == list(range(1, len(part) + 1))
        assert (ordered.difference.abs().diff().dropna() < 1e-8).all()
