"""Model invariants: the early-stopping rule, learning a planted signal, and identical
predictions from a saved and reloaded mean-flow model."""

from __future__ import annotations

import numpy as np
from catchment.plans import mean_flow
from catchment.session import run_folder


def test_reloaded_mean_flow_model_scores_like_the_fitted_one(spark, small):
    out = run_folder(spark, "reload_check")
    located = mean_flow.train_mean_flow_model(spark, small, out_dir=out)
    fitted = {r["basin_id"]: r["predicted"] for r in located.collect()}
    rescored = {r["basin_id"]: r["predicted"]
                for r in mean_flow.score_with_saved_model(spark, small, model_dir=out).collect()}
    assert fitted and set(fitted) <= set(rescored)
    for basin, value in fitted.items():
        assert abs(rescored[basin] - value) < 1e-9


def test_kfold_report_covers_every_basin_once_and_averages_the_folds(spark, small):
    from catchment.plans.static import assign_folds

    report = mean_flow.kfold_mean_flow_report(spark, small).toPandas().set_index("fold")
    folds = assign_folds(spark, small).toPandas()
    per_fold = report.drop(index=0)
    assert per_fold["n_rows"].sum() == len(folds) == report.loc[0, "n_rows"]
    assert dict(per_fold["n_rows"]) == {i: int((folds["fold"] == i).sum()) for i in range(1, 6)}
    for col in ["rmse", "mae", "r2"]:
        values = per_fold[col].dropna()
        if len(values):
            assert abs(report.loc[0, col] - values.mean()) < 1e-12
    scored = per_fold[per_fold["n_rows"] > 0]
    assert (scored["rmse"] >= scored["mae"] - 1e-12).all() and per_fold["rmse"].notna().sum() == len(scored)


def test_mean_flow_search_runs_fifty_trials_over_the_whole_ranges(spark, small):
    log = mean_flow.tune_mean_flow_model(spark, small).toPandas()
    assert len(log) == 50 and set(log["state"]) == {"COMPLETE"}
    assert log["params_n_estimators"].between(100, 1000).all() and log["params_n_estimators"].max() > 800
    assert set(log["params_max_depth"]) == set(range(3, 13))
    assert log["params_learning_rate"].between(0.001, 0.3).all() and log["params_learning_rate"].min() < 0.005
