"""The mean-flow model: boosted regression trees on 18 static attributes, predicting
log mean streamflow per basin.

Feature transforms are fitted on training basins only (quantile landmarks,
lithology classes) and kept as a small state table; the learner is an MLlib
pipeline: median imputation, vector assembly, a sparse linear model, and
gradient-boosted trees that learn what the linear model leaves over.  With few
basins the linear part carries the prediction; trees split only where enough
basins fall on either side.  State and learner are persisted and reloaded together.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession

from catchment.plans.static import (FeatureState, feature_columns, feature_slots, fit_features, read_feature_state, slot_names,
                                    write_feature_state)
from catchment.sql import run

# Tree settings: trees, depth, shrinkage, row and column sampling, basins per leaf.
DEFAULT_PARAMS = {"maxIter": 20, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 0.8,
                  "featureSubsetStrategy": "0.8", "minInstancesPerNode": 5, "seed": 42}
# Penalty of the linear part (in units of the label) and its share of absolute values, which drops inputs.
PENALTY, SPARSITY = 0.1, 0.5


def learner(slots: list[str], params: dict | None = None) -> Pipeline:
    """Predicts ``label``; a table to be scored needs the column too, which may be NULL."""
    imputed = [f"{s}_i" for s in slots]
    settings = {**DEFAULT_PARAMS, **(params or {})}
    return Pipeline(stages=[
        Imputer(inputCols=slots, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="linear", regParam=PENALTY, elasticNetParam=SPARSITY),
        SQLTransformer(statement="SELECT *, label - linear AS left_over FROM __THIS__"),
        GBTRegressor(featuresCol="features", labelCol="left_over", predictionCol="corrected", lossType="squared", **settings),
        SQLTransformer(statement="SELECT *, linear + corrected AS prediction FROM __THIS__"),
    ])


def tree_stage(model: PipelineModel) -> int:
    """Position of the fitted trees in the pipeline."""
    return next(i for i, stage in enumerate(model.stages) if isinstance(stage, GBTRegressionModel))


def fillable(wide: DataFrame, slots: list[str]) -> DataFrame:
    """Give slots without any training value a constant 0, so the imputer has a median for every slot."""
    counts = wide.selectExpr(*[f"count({s}) AS {s}" for s in slots]).first()
    empty = [s for s in slots if not counts[s]]
    return wide.fillna(0.0, subset=empty) if empty else wide


def used_slots(state: FeatureState, without: tuple[str, ...] = ()) -> list[str]:
    """The feature columns whose source attribute isn't in ``without``."""
    return [name for name, (source, _) in zip(slot_names(state), feature_slots(state)) if source not in without]


def fit_mean_flow(train: DataFrame, params: dict | None = None, without: tuple[str, ...] = ()) -> tuple[FeatureState, PipelineModel]:
    """Fit feature state and learner on training rows (``label`` = ln of mean flow), leaving out some attributes."""
    state = fit_features(train)
    slots = used_slots(state, without)
    wide = fillable(feature_columns(train, state, ["label"]), slots)
    return state, learner(slots, params).fit(wide)


def predict(rows: DataFrame, state: FeatureState, model: PipelineModel, extra: list[str] | None = None) -> DataFrame:
    """``basin_id``, ``extra`` columns and ``predicted`` for every row."""
    extra = extra or []
    wide = feature_columns(rows, state, extra)
    if "label" not in extra:
        wide = wide.selectExpr("*", "CAST(NULL AS DOUBLE) AS label")
    scored = model.transform(wide)
    return scored.select("basin_id", *extra, scored["prediction"].alias("predicted"))


def save(spark: SparkSession, state: FeatureState, model: PipelineModel, path: str) -> None:
    write_feature_state(spark, state, f"{path}/feature_state")
    model.write().save(f"{path}/learner")


def load(spark: SparkSession, path: str) -> tuple[FeatureState, PipelineModel]:
    """Reload a saved model; a missing model is a clear error."""
    try:
        state = read_feature_state(spark, f"{path}/feature_state")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no saved mean-flow model at {path}") from e
    return state, PipelineModel.load(f"{path}/learner")


def locate(predictions: DataFrame, gauges: DataFrame) -> DataFrame:
    """Predictions with residual, ratio, difference in mm/day and the gauge coordinates."""
    return run("""
      SELECT p.basin_id, p.observed, p.predicted, p.observed - p.predicted AS residual,
             exp(p.observed - p.predicted) AS ratio, exp(p.observed) - exp(p.predicted) AS diff_mm,
             g.lon, g.lat
      FROM {p} p LEFT JOIN (SELECT basin_id, lon, lat FROM {g} WHERE basin_id IS NOT NULL) g
        ON p.basin_id = g.basin_id""", p=predictions, g=gauges)


def tree_stage_path(model_path: str, model: PipelineModel) -> str:
    """Folder of the saved boosted-tree stage inside a saved pipeline.

    A saved pipeline keeps stage ``i`` in ``stages/<i>_<uid>``, ``i`` padded to
    the width of the stage count, so the folder follows from the loaded model
    without listing the (possibly remote) file system.
    """
    stages = model.stages
    idx = tree_stage(model)
    return f"{model_path}/learner/stages/{idx:0{len(str(len(stages)))}d}_{stages[idx].uid}"
