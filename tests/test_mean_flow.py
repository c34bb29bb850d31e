"""The mean-flow model: what it explains, what it predicts for ungauged basins, and its search."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from catchment.models import mean_flow as mf
from catchment.plans import explain, mean_flow
from catchment.plans.static import joined_themes, labelled_basins


def test_held_out_basins_are_predicted(spark, data_root):
    rows, _ = labelled_basins(spark, os.path.join(data_root, "sf0.1"))
    oof = mean_flow.out_of_fold(rows, 5).toPandas()
    assert len(oof) == rows.count() and oof.fold.nunique() == 5
    assert 1 - ((oof.observed - oof.predicted) ** 2).mean() / oof.observed.var(ddof=0) > 0.5


def test_attributions_add_up_to_predictions(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.1")
    rows, state, model = mean_flow.train_and_save(spark, source, str(tmp_path))
    assert model.stages[mf.tree_stage(model)].totalNumNodes > model.stages[mf.tree_stage(model)].getNumTrees
    want = {r.basin_id: r.predicted for r in mf.predict(rows, state, model).collect()}
    explained = explain.explain_mean_flow_model(spark, source, str(tmp_path)).toPandas()
    got = explained.groupby("basin_id").shap.sum() + explained.base.iloc[0]
    assert got.to_dict() == pytest.approx(want, abs=1e-8)

    ranked = explained.groupby("feature").shap.apply(lambda s: s.abs().mean()).sort_values(ascending=False)
    order = explain.shap_importance(spark, source, str(tmp_path)).orderBy("rank").toPandas()
    assert np.allclose(order.mean_abs_shap, ranked) and order.feature[0] == ranked.index[0]
    pairs = explain.shap_dependence(spark, source, ["aridity"], str(tmp_path)).toPandas()
    same = explained[explained.source_column == "aridity"]
    assert pairs.set_index("basin_id").shap.to_dict() == pytest.approx(same.set_index("basin_id").shap.to_dict())
    summary = explain.shap_summary(spark, source, str(tmp_path)).toPandas()
    assert len(summary) == len(explained) and summary.relative_value.between(0, 1).all()
    splits = explain.split_importance(spark, source, str(tmp_path)).toPandas()
    columns = explain.importance_by_column(spark, source, str(tmp_path)).toPandas().set_index("source_column")
    assert splits.groupby("source_column").weight.sum().to_dict() == columns.weight.to_dict() and columns.weight.sum() > 0
    top = explain.top_features(spark, source, 3, str(tmp_path)).filter("importance_type = 'gain'").orderBy("rank").toPandas()
    assert top.value.tolist() == sorted(splits.gain, reverse=True)[:3]


def test_ungauged_basins(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.1")
    rows = mean_flow.predict_ungauged_flow(spark, source, out_dir=str(tmp_path)).toPandas()
    missing = {r.basin_id for r in joined_themes(spark, source).filter("q_mean IS NULL").collect()}
    assert set(rows.basin_id) == missing and len(rows) == len(missing) > 0
    assert np.allclose(np.exp(rows.predicted_log), rows.predicted_mm) and rows.expected_rmse.nunique() == 1
    assert spark.read.option("header", True).csv(f"{tmp_path}/predictions_csv").count() == len(rows)
    # Each basin's prediction stands by itself, also from the saved model.
    state, model = mf.load(spark, f"{tmp_path}/model")
    one = joined_themes(spark, source).filter(f"basin_id = '{rows.basin_id[0]}'")
    assert mf.predict(one, state, model).first().predicted == pytest.approx(rows.predicted_log[0])
    with pytest.raises(FileNotFoundError):
        mf.load(spark, f"{tmp_path}/nothing")


def test_refit_uses_the_exported_settings(spark, small, tmp_path):
    row = mean_flow.refit_best_settings(spark, small, str(tmp_path)).first()
    trials = spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/trials_csv").toPandas()
    done = trials[(trials.state == "COMPLETE") & trials.value.notna()].sort_values(["value", "study", "number"]).iloc[0]
    assert (row.study, row.number, row.cv_rmse) == (done.study, done.number, pytest.approx(done.value))
    assert row.unused_settings == ["reg_alpha", "reg_lambda"]
    basins, _ = labelled_basins(spark, small)
    assert row.n_train + row.n_test == basins.count()
    name = next(f for f in os.listdir(tmp_path / "best_settings") if f.endswith(".json") and os.path.getsize(tmp_path / "best_settings" / f))
    settings = json.loads((tmp_path / "best_settings" / name).read_text())
    _, model = mf.load(spark, f"{tmp_path}/model")
    trees = model.stages[mf.tree_stage(model)]
    assert trees.getMaxIter() == settings["params_n_estimators"] and trees.getStepSize() == settings["params_learning_rate"]
