"""Parameter importance, basin clusters, split importance and forecasts of basins with constant flow."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from catchment.models.trees import split_importance
from catchment.plans import clusters, static


def test_every_basin_gets_one_cluster(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = clusters.cluster_basins(spark, folder)
    basins = static.joined_themes(spark, folder).select("basin_id")
    assert labels.count() == basins.count() == labels.join(basins, "basin_id").select("basin_id").distinct().count()


def test_split_gain_counts_a_node_as_often_as_it_has_rows(spark):
    nodes = spark.createDataFrame([(0, 0.5, 100.0, 1), (0, 0.1, 10.0, 3), (1, 2.0, 10.0, 5), (-1, 0.0, 5.0, -1)],
                                  "feature int, gain double, cover double, left int")
    got = {r.slot: r for r in split_importance(nodes).collect()}
    assert got[0].gain == pytest.approx((50 + 1) / 2) and got[1].gain == pytest.approx(20) and len(got) == 2
