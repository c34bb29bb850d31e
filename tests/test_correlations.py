"""Correlations of attribute pairs against pandas, which also ranks each pair's complete rows alone."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from catchment.plans.correlations import attribute_correlations, pairwise_correlations
from catchment.plans.hydrology import numeric_attributes
from catchment.plans.static import joined_themes


def assert_equals_pandas(rows: list, table: pd.DataFrame) -> None:
    got = {(r.column_a, r.column_b): r for r in rows}
    assert len(rows) == len(got) and set(got) == set(combinations(sorted(table.columns), 2))
    for (a, b), r in got.items():
        both = table[[a, b]].dropna()
        assert r.n == len(both)
        if len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2:
            assert r.pearson is None and r.spearman is None
        else:
            assert math.isclose(r.pearson, np.corrcoef(both[a], both[b])[0, 1], abs_tol=1e-9)
            ranks = both.rank()
            assert math.isclose(r.spearman, np.corrcoef(ranks[a], ranks[b])[0, 1], abs_tol=1e-9)


def test_pairs_with_gaps_ties_and_constants(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(0, 4)), rng.choice([None, rng.random()]), rng.choice([None, math.nan, float(i)]), 7, None) for i in range(60)]
    df = spark.createDataFrame(rows, "b double, a double, `odd name` double, constant int, empty double")
    table = pd.DataFrame(rows, columns=df.columns, dtype=float)
    assert_equals_pandas(pairwise_correlations(df, df.columns).collect(), table)
    nothing = pairwise_correlations(df.limit(0), df.columns).collect()
    assert len(nothing) == 10 and all((r.n, r.pearson, r.spearman) == (0, None, None) for r in nothing)


def test_ranks_do_not_change_with_a_rising_function(spark):
    rng = random.Random(6)
    df = spark.createDataFrame([(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(50)], "x double, y double")
    one, other = (pairwise_correlations(d, ["x", "y"]).first().spearman for d in (df, df.selectExpr("exp(x) AS x", "y")))
    assert math.isclose(one, other, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attributes_of_the_tables(spark, data_root, folder):
    attributes = joined_themes(spark, f"{data_root}/{folder}").select("q_mean", *[c for c in numeric_attributes() if c != "q_mean"]).toPandas()
    attributes = attributes[attributes.q_mean > 0].astype(float)
    table = attributes.drop(columns="q_mean").assign(log_q_mean=np.log(attributes.q_mean))
    assert_equals_pandas(attribute_correlations(spark, f"{data_root}/{folder}").collect(), table)
