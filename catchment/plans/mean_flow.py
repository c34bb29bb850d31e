"""Jobs of the mean-flow regression: train and locate test predictions, score with a saved
model, out-of-fold report and the tuning search."""

from __future__ import annotations

import datetime as dt
import logging
import math
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.metrics import regression_metrics
from catchment.models import mean_flow as mf
from catchment.operators.sampling import assign_folds
from catchment.plans.static import joined_themes, labelled_basins, model_basins
from catchment.plans.trials import PARAMS, completed, load_trials
from catchment.session import materialize, run_folder
from catchment.sources.sinks import export_csv, stage_table
from catchment.sources.tables import read_table
from catchment.sql import lit, run

# Model inputs that only a flow record gives.
FROM_FLOW_RECORD = ("zero_q_freq",)


def train_and_save(spark: SparkSession, source_dir: str, out: str, params: dict | None = None):
    rows, train = labelled_basins(spark, source_dir)
    state, model = mf.fit_mean_flow(train, params)
    mf.save(spark, state, model, f"{out}/model")
    return rows, state, model


def train_mean_flow_model(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          params: dict | None = None) -> DataFrame:
    """Fit on the training basins, persist the model, and return located test predictions
    (also written as CSV)."""
    out = out_dir or run_folder(spark, "train_mean_flow_model")
    rows, state, model = train_and_save(spark, source_dir, out, params)
    test = rows.filter("split = 'test'")
    pred = mf.predict(test, state, model, ["label"]).withColumnRenamed("label", "observed")
    located = mf.locate(pred, read_table(spark, source_dir, "gauges")).select(
        "basin_id", "observed", "predicted", "residual", "lon", "lat")
    located = materialize(located)
    export_csv(located, f"{out}/located_predictions_csv")
    return located


def score_with_saved_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every model basin with a saved mean-flow model.

    ``model_dir`` names a folder written by :func:`train_mean_flow_model`
    (holding ``model/``); without one, a model is trained and saved first.
    """
    if model_dir is None:
        model_dir = run_folder(spark, "score_with_saved_model")
        train_and_save(spark, source_dir, model_dir)
    state, model = mf.load(spark, f"{model_dir}/model")
    return mf.predict(model_basins(spark, source_dir), state, model)


def side_by_side(jobs: list[Callable], at_once: int = 8) -> list:
    """Results of independent fits.  Each is a chain of small Spark jobs, so several at once keep the cluster busy."""
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def out_of_fold(rows: DataFrame, k: int, params: dict | None = None, without: tuple[str, ...] = ()) -> DataFrame:
    """``basin_id, fold, observed, predicted`` for rows with a ``label``, each basin predicted by transforms and a
    learner fitted without its fold.  Folds without rows, or without others to learn from, give none."""
    folds = assign_folds(rows.select("basin_id"), k, 42)
    rows = materialize(run("SELECT r.*, f.fold FROM {r} r JOIN {f} f ON r.basin_id = f.basin_id", r=rows, f=folds))
    filled = sorted(r.fold for r in rows.select("fold").distinct().collect())

    def predict(i: int) -> DataFrame:
        state, model = mf.fit_mean_flow(rows.filter(f"fold <> {i}"), params, without)
        return materialize(mf.predict(rows.filter(f"fold = {i}"), state, model, ["label", "fold"]))

    parts = side_by_side([partial(predict, i) for i in filled]) if len(filled) > 1 else []
    empty = rows.sparkSession.createDataFrame([], "basin_id string, label double, fold int, predicted double")
    return reduce(DataFrame.unionByName, parts, empty).withColumnRenamed("label", "observed")


def kfold_mean_flow_report(spark: SparkSession, source_dir: str, k: int = 5, out_dir: str | None = None,
                           params: dict | None = None) -> DataFrame:
    """Out-of-fold RMSE, MAE and R^2 per fold (1..k) and their unweighted mean (fold 0).

    Feature transforms and learner are refitted on the other folds each time;
    out-of-fold predictions are written to ``<out>/oof``.  A fold without rows has no scores.
    """
    rows, _ = labelled_basins(spark, source_dir)
    out = out_dir or run_folder(spark, "kfold_mean_flow_report")
    oof = stage_table(spark, out_of_fold(rows, k, params), f"{out}/oof")
    per_fold = oof.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), *regression_metrics("observed", "predicted"))
    per_fold = run(f"SELECT i AS fold, coalesce(n, 0) AS n, rmse, mae, r2 FROM (SELECT explode(sequence(1, {int(k)})) AS i) "
                   f"LEFT JOIN {{p}} ON i = fold", p=per_fold)
    return run("""
      SELECT CAST(fold AS INT) AS fold, CAST(n AS BIGINT) AS n_rows, rmse, mae, r2 FROM {f}
      UNION ALL
      SELECT 0, CAST(sum(n) AS BIGINT), avg(rmse), avg(mae), avg(r2) FROM {f}""", f=per_fold)


def predict_ungauged_flow(spark: SparkSession, source_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Mean flow of every basin without a flow record, from attributes that need none, with the error to expect.

    The error is the root mean squared one on the log scale over all gauged basins, each predicted without its fold.
    The model is saved to ``<out>/model``; predictions are also written as CSV."""
    joined = materialize(joined_themes(spark, source_dir).filter("basin_id IS NOT NULL"))
    gauged = run("SELECT *, ln(q_mean) AS label FROM {j} WHERE q_mean > 0", j=joined)
    expected = out_of_fold(gauged, k, without=FROM_FLOW_RECORD).selectExpr("sqrt(avg(pow(observed - predicted, 2)))").first()[0]
    state, model = mf.fit_mean_flow(gauged, without=FROM_FLOW_RECORD)
    out = out_dir or run_folder(spark, "predict_ungauged_flow")
    mf.save(spark, state, model, f"{out}/model")
    predicted = materialize(run(f"""
      SELECT p.basin_id, p.predicted AS predicted_log, exp(p.predicted) AS predicted_mm, CAST({lit(expected)} AS DOUBLE) AS expected_rmse, g.lon, g.lat
      FROM {{p}} p LEFT JOIN {{g}} g ON p.basin_id = g.basin_id""",
      p=mf.predict(joined.filter("q_mean IS NULL"), state, model), g=read_table(spark, source_dir, "gauges")))
    export_csv(predicted, f"{out}/predictions_csv")
    return predicted


# A logged setting's name in this learner; the others have no counterpart.
SETTINGS = {"params_n_estimators": "maxIter", "params_max_depth": "maxDepth", "params_learning_rate": "stepSize",
            "params_subsample": "subsamplingRate", "params_colsample_bytree": "featureSubsetStrategy"}


def refit_best_settings(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the tuning trials and the best one's settings, and fit and test the model with the settings as read back.

    ``<out>/trials_csv`` holds all trials, ``<out>/best_settings`` the settings as JSON, ``<out>/model`` the model.
    """
    out = out_dir or run_folder(spark, "refit_best_settings")
    trials = materialize(load_trials(spark, source_dir))
    export_csv(trials, f"{out}/trials_csv")
    completed(trials).orderBy("value", "study", "number").limit(1).select("study", "number", "value", *PARAMS).write.json(f"{out}/best_settings")
    best = spark.read.schema(trials.select("study", "number", "value", *PARAMS).schema).json(f"{out}/best_settings").first()
    if best is None:
        raise ValueError("no completed tuning trial to take settings from")
    params = {ours: best[name] for name, ours in SETTINGS.items()}
    params["featureSubsetStrategy"] = str(params["featureSubsetStrategy"])

    rows, train = labelled_basins(spark, source_dir)
    state, model = mf.fit_mean_flow(train.coalesce(1), params)
    mf.save(spark, state, model, f"{out}/model")
    tested = mf.predict(rows.filter("split = 'test'"), state, model, ["label"]).agg(
        F.count(F.lit(1)).alias("n_test"), *regression_metrics("label", "predicted"))
    unused = sorted(p.removeprefix("params_") for p in PARAMS if p not in SETTINGS)
    return run(f"""
      SELECT {lit(best.study)} AS study, {lit(best.number)} AS number, {lit(best.value)} AS cv_rmse, (SELECT count(1) FROM {{train}}) AS n_train,
             n_test, rmse AS test_rmse, r2 AS test_r2, array({", ".join(map(lit, unused))}) AS unused_settings FROM {{t}}""",
               train=train, t=materialize(tested))


# Search ranges: trees, depth, shrinkage (log), row and column sampling.
SEARCH_SPACE = {"maxIter": (100, 1000), "maxDepth": (3, 12), "stepSize": (0.001, 0.3),
                "subsamplingRate": (0.5, 1.0), "colsample": (0.5, 1.0)}


def sample_params(rng: random.Random) -> dict:
    lo, hi = SEARCH_SPACE["stepSize"]
    return {
        "maxIter": rng.randint(*SEARCH_SPACE["maxIter"]),
        "maxDepth": rng.randint(*SEARCH_SPACE["maxDepth"]),
        "stepSize": math.exp(rng.uniform(math.log(lo), math.log(hi))),
        "subsamplingRate": rng.uniform(*SEARCH_SPACE["subsamplingRate"]),
        "featureSubsetStrategy": f"{rng.uniform(*SEARCH_SPACE['colsample']):.3f}",
    }


def tune_mean_flow_model(spark: SparkSession, source_dir: str, n_trials: int = 50, k: int = 5, seed: int = 42,
                         study: str = "mean_flow_gbt") -> DataFrame:
    """Seeded random search over boosted-tree settings, scored by k-fold CV RMSE on the
    training basins; one logged row per trial.

    The feature transforms of each fold are fitted once and shared by all trials.  Each fit keeps the next fold's
    basins aside to stop adding trees when they no longer help there; ``trees_kept`` is the mean over the folds.
    Trials run side by side.
    """
    _, train = labelled_basins(spark, source_dir)
    folds = assign_folds(train.select("basin_id"), k, seed)
    train = materialize(run("SELECT r.*, f.fold FROM {r} r JOIN {f} f ON r.basin_id = f.basin_id", r=train, f=folds))

    def prepare_fold(i: int):
        fit_rows, held = train.filter(f"fold <> {i}"), train.filter(f"fold = {i}")
        if held.isEmpty() or fit_rows.isEmpty():
            return None
        state = mf.fit_features(fit_rows)
        slots = mf.slot_names(state)
        wide = mf.fillable(mf.feature_columns(fit_rows, state, ["label", "fold"]), slots)
        # One file each: a few basins need no more tasks than that, and every tree reads them again.
        wide = materialize(wide.selectExpr("*", f"fold = {i % k + 1} AS validate").coalesce(1))
        sizes = wide.selectExpr("count(1) AS n", "count_if(validate) AS aside").first()
        return slots, wide, materialize(mf.feature_columns(held, state, ["label"]).coalesce(1)), sizes.n - sizes.aside, sizes.aside

    prepared = [p for p in side_by_side([partial(prepare_fold, i) for i in range(1, k + 1)]) if p]

    def score(params: dict, slots: list[str], fit_wide: DataFrame, held_wide: DataFrame, learning: int, aside: int) -> tuple[float, int]:
        settings = {**params, "validationIndicatorCol": "validate"} if learning and aside else params
        if learning < 2 * mf.DEFAULT_PARAMS["minInstancesPerNode"]:
            # No tree can split so few basins; one constant tree says the same as many.
            settings = {**params, "maxIter": 1}
        model = mf.learner(slots, settings).fit(fit_wide)
        rmse = model.transform(held_wide).selectExpr("sqrt(avg((label - prediction) * (label - prediction))) AS rmse").first()["rmse"]
        return rmse, model.stages[mf.tree_stage(model)].getNumTrees

    def trial(number: int, params: dict) -> tuple:
        start, t0 = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.monotonic()
        value, kept, state = None, None, "COMPLETE"
        try:
            scores = [score(params, *fold) for fold in prepared]
            if scores:
                value, kept = (sum(x) / len(scores) for x in zip(*scores))
        except (PySparkException, Py4JJavaError) as e:
            logging.getLogger(__name__).warning("trial %d failed: %s", number, e)
            state = "FAIL"
        end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return (study, number, value, start, end, time.monotonic() - t0, state, float(params["featureSubsetStrategy"]),
                params["stepSize"], params["maxDepth"], params["maxIter"], params["subsamplingRate"], kept)

    rng = random.Random(seed)
    log = side_by_side([partial(trial, number, sample_params(rng)) for number in range(n_trials)])
    return spark.createDataFrame(log, "study string, number int, value double, datetime_start timestamp, "
                                      "datetime_complete timestamp, duration_s double, state string, "
                                      "params_colsample_bytree double, params_learning_rate double, "
                                      "params_max_depth int, params_n_estimators int, params_subsample double, trees_kept double")
