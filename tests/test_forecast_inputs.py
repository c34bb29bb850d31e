"""Shuffled inputs of the streamflow forecaster."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from catchment.plans.forecast_inputs import exchanged, explain_forecaster, shuffled_errors


@pytest.fixture(scope="module")
def samples(spark):
    """Made-up samples whose flow depends on the first value strongly, on the second weakly, on the third not at all."""
    rng = random.Random(9)
    xs = [[rng.random(), rng.random(), 0.5] for _ in range(400)]
    return spark.createDataFrame([(f"s{i}", x, 5 * x[0] + x[1], 0.0, 1.0) for i, x in enumerate(xs)],
                                 "sample string, x array<double>, observed double, mean_flow double, std_flow double")


def test_every_sample_gives_its_values_once(samples):
    rows = exchanged(samples, 3).collect()
    assert sorted(r.x for r in rows) == sorted(r.other for r in rows) and len(rows) == 400
    assert sum(r.x != r.other for r in rows) > 380


def test_inputs_rank_by_their_weight(samples):
    model = GBTRegressor(labelCol="observed", maxIter=10, seed=1).fit(samples.withColumn("features", array_to_vector("x")))
    rows = shuffled_errors(model, samples, {"ignored": {2}, "strong": {0}, "weak": {1}, "both": {0, 1}}).collect()
    by_name = {r.input: r for r in rows}
    assert [r.rank for r in sorted(rows, key=lambda r: -r.increase)] == [1, 2, 3, 4]
    assert by_name["strong"].increase > by_name["weak"].increase > by_name["ignored"].increase == 0
    assert len({r.rmse for r in rows}) == 1 and all(r.shuffled_rmse - r.rmse == r.increase for r in rows)


def test_precipitation_matters(spark, data_root, tmp_path):
    rows = {r.input: r for r in explain_forecaster(spark, f"{data_root}/sf0.1").collect()}
    assert len(rows) == 12 and rows["p_mean"].increase > 0
    with pytest.raises(FileNotFoundError):
        explain_forecaster(spark, f"{data_root}/sf0.1", model_dir=str(tmp_path / "nothing"))
    assert explain_forecaster(spark, f"{data_root}/odd").count() == 0
