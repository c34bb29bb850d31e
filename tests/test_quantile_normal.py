from statistics import NormalDist

import numpy as np
import pytest

from catchment.functions.normal import normal_quantile
from catchment.operators.quantile_normal import apply_landmarks, fit_landmarks


def test_probit_matches_python_inverse_normal():
    ps = [1e-12, 1e-7, 0.001, 0.02425, 0.2, 0.375, 0.5, 0.6, 0.9, 0.975, 0.999, 1 - 1e-9]
    assert normal_quantile([0.0, 1.0]).tolist() == [-np.inf, np.inf]
    for p, g in zip(ps, normal_quantile(ps)):
        assert g == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_fit_one_to_five(spark):
    fit = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5]], "a double")
    marks = fit_landmarks(fit, ["a"])
    assert marks["a"] == [1.0, 2.0, 3.0, 4.0, 5.0]
    apply = spark.createDataFrame([(i, x) for i, x in enumerate([0.0, 2.0, 2.5, 3.0, 5.0, None])], "k int, a double")
    got = {r["k"]: r["a"] for r in apply_landmarks(apply, marks, ["k"]).collect()}
    want = [-5.199338, -0.674490, -0.318639, 0.0, 5.199338]
    for k, w in enumerate(want):
        assert got[k] == pytest.approx(w, abs=1e-6)
    assert got[5] is None


def test_repeated_landmarks_map_to_the_middle(spark):
    fit = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 2, 5]], "a double")
    marks = fit_landmarks(fit, ["a"])
    got = apply_landmarks(spark.createDataFrame([(2.0,)], "a double"), marks, []).collect()[0]["a"]
    assert got == pytest.approx(0.0, abs=1e-12)


def test_matches_numpy_interpolation_on_random_data(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.gamma(2.0, size=300), 2)
    fit = spark.createDataFrame([(float(v),) for v in x], "a double")
    marks = fit_landmarks(fit, ["a"], n_quantiles=50)
    refs = np.linspace(0, 1, 50)
    lm = np.percentile(x, refs * 100)
    assert np.allclose(marks["a"], lm)
    probe = np.concatenate([x[:40], [lm[0] - 1, lm[-1] + 1]])
    got = [r["a"] for r in apply_landmarks(spark.createDataFrame([(float(v),) for v in probe], "a double"),
                                           marks, []).collect()]
    p = 0.5 * (np.interp(probe, lm, refs) - np.interp(-probe, -lm[::-1], -refs[::-1]))
    p[probe + 1e-7 > lm[-1]] = 1
    p[probe - 1e-7 < lm[0]] = 0
    clip = NormalDist().inv_cdf(1e-7 - np.finfo(float).eps)
    want = [clip if v <= 0 else -clip if v >= 1 else min(max(NormalDist().inv_cdf(v), clip), -clip) for v in p]
    assert np.allclose(got, want, atol=1e-9)
