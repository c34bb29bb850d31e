"""Approximate per-basin flow quantiles: every value is a real flow value of its basin whose rank
lies within 1% of the exact rank."""

from __future__ import annotations

import math

import numpy as np

from catchment.plans.panel import weekly_panel
from catchment.plans.panel_stats import panel_quantiles_approx

LEVELS = {"p05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "p95": 0.95}


def test_values_are_within_the_rank_error(spark, small):
    got = panel_quantiles_approx(spark, small).toPandas()
    flows = weekly_panel(spark, small).select("basin_id", "streamflow").toPandas()
    assert len(got) == flows["basin_id"].nunique() > 0
    for _, row in got.iterrows():
        values = np.sort(flows.loc[flows["basin_id"] == row["basin_id"], "streamflow"].to_numpy())
        n = len(values)
        assert row["n_rows"] == n
        slack = max(1.0, 0.01 * n)
        for name, p in LEVELS.items():
            v = row[name]
            first = int(np.searchsorted(values, v, side="left")) + 1
            last = int(np.searchsorted(values, v, side="right"))
            assert first <= last, (row["basin_id"], name, v)
            exact = math.ceil(p * n)
            assert first - slack <= exact <= last + slack, (row["basin_id"], name, first, last, exact)
