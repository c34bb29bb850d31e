"""Explaining the mean-flow model: split importances of its trees, importances summed per
source column, top features, and per-basin TreeSHAP attributions with their summaries."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from catchment.models import mean_flow as mf
from catchment.models.trees import collect_trees, shap_rows, split_importance as node_importance, tree_nodes
from catchment.plans.mean_flow import train_and_save
from catchment.plans.static import feature_slots
from catchment.session import materialize, run_folder
from catchment.sql import lit, run

# Features whose attribution is plotted against their transformed value.
DEPENDENCE_FEATURES = ["aridity", "slp_dg_mean", "frac_snow", "ndvi_08", "zero_q_freq"]


def _fitted(spark: SparkSession, source_dir: str, model_dir: str | None = None):
    if model_dir is None:
        model_dir = run_folder(spark, "mean_flow_explained")
        rows, _, _ = train_and_save(spark, source_dir, model_dir)
    else:
        from catchment.plans.static import labelled_basins
        rows, _ = labelled_basins(spark, source_dir)
    state, model = mf.load(spark, f"{model_dir}/model")
    nodes = tree_nodes(spark, mf.tree_stage_path(f"{model_dir}/model", model))
    slots = feature_slots(state)
    values = ", ".join(f"({i}, {lit(src)}, {lit(label)})" for i, (src, label) in enumerate(slots))
    slot_table = spark.sql(f"SELECT CAST(slot AS INT) AS slot, source_column, "
                           f"regexp_replace(label, '[\\\\[\\\\]<]', '_') AS feature "
                           f"FROM VALUES {values} AS v(slot, source_column, label)")
    return rows, state, model, nodes, slot_table


def _importance(nodes: DataFrame, slot_table: DataFrame) -> DataFrame:
    return run("SELECT s.slot, s.feature, s.source_column, CAST(coalesce(i.weight, 0) AS BIGINT) AS weight, "
               "coalesce(i.gain, 0.0D) AS gain, coalesce(i.cover, 0.0D) AS cover "
               "FROM {s} s LEFT JOIN {i} i ON s.slot = i.slot", s=slot_table, i=node_importance(nodes))


def split_importance(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per encoded feature: split count, mean gain and mean training cover per split."""
    _, _, _, nodes, slots = _fitted(spark, source_dir, model_dir)
    return _importance(nodes, slots)


def importance_by_column(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Encoded-feature importances summed back to their source attribute columns."""
    _, _, _, nodes, slots = _fitted(spark, source_dir, model_dir)
    return run("SELECT source_column, CAST(sum(weight) AS BIGINT) AS weight, sum(gain) AS gain, sum(cover) AS cover, "
               "CAST(count(1) AS BIGINT) AS n_slots FROM {t} GROUP BY source_column", t=_importance(nodes, slots))


def top_features(spark: SparkSession, source_dir: str, n: int = 10, model_dir: str | None = None) -> DataFrame:
    """The ``n`` most important encoded features for each importance type (weight, gain, cover)."""
    _, _, _, nodes, slots = _fitted(spark, source_dir, model_dir)
    imp = _importance(nodes, slots)
    return run(f"""
      SELECT importance_type, rank, feature, value FROM (
        SELECT importance_type, feature, value,
               CAST(row_number() OVER (PARTITION BY importance_type ORDER BY value DESC, feature) AS INT) AS rank
        FROM (SELECT feature, stack(3, 'weight', CAST(weight AS DOUBLE), 'gain', gain, 'cover', cover)
                     AS (importance_type, value) FROM {{t}}))
      WHERE rank <= {int(n)}""", t=imp)


def attributions(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """``basin_id, slot, feature, source_column, value, shap, base, prediction`` for every model
    basin and encoded feature; ``value`` is the model's input after imputation."""
    rows, state, model, nodes, slots = _fitted(spark, source_dir, model_dir)
    trees = collect_trees(nodes)
    imputer, assembler, linear = model.stages[:3]
    inputs = PipelineModel(stages=[imputer, assembler]).transform(mf.feature_columns(rows, state, ["split"]))
    vectors = materialize(inputs.select("basin_id", "split", vector_to_array("features").alias("x")))
    # The linear part adds its coefficient times the distance from the training basins' mean.
    means = run("SELECT slot, avg(value) AS mean FROM (SELECT posexplode(x) AS (slot, value) FROM {v} WHERE split = 'train') "
                "GROUP BY slot", v=vectors)
    weights = spark.createDataFrame([(i, float(c)) for i, c in enumerate(linear.coefficients)], "slot int, weight double")
    shap = run(f"""
      SELECT a.basin_id, a.slot, a.value, a.shap + w.weight * (a.value - m.mean) AS shap,
             a.base + {lit(float(linear.intercept))} + (SELECT sum(w.weight * m.mean) FROM {{w}} w JOIN {{m}} m ON w.slot = m.slot) AS base
      FROM {{a}} a JOIN {{w}} w ON a.slot = w.slot JOIN {{m}} m ON a.slot = m.slot""",
               a=shap_rows(vectors, trees, len(feature_slots(state))), w=weights, m=means)
    return materialize(run("""
      SELECT a.basin_id, a.slot, s.feature, s.source_column, a.value, a.shap, a.base,
             a.base + sum(a.shap) OVER (PARTITION BY a.basin_id) AS prediction
      FROM {a} a JOIN {s} s ON a.slot = s.slot""", a=shap, s=slots))


def explain_mean_flow_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per-basin, per-feature TreeSHAP attributions of the fitted mean-flow model; base value
    plus a basin's attributions equals its prediction.  ``mean_abs_shap`` and ``rank`` give the
    feature's importance over all basins."""
    attr = attributions(spark, source_dir, model_dir)
    return run("SELECT a.*, r.mean_abs_shap, r.rank FROM {a} a JOIN {r} r ON a.feature = r.feature", a=attr, r=_ranked(attr))


def _ranked(attr: DataFrame) -> DataFrame:
    return run("SELECT feature, avg(abs(shap)) AS mean_abs_shap, count(1) AS n_basins, "
               "CAST(row_number() OVER (ORDER BY avg(abs(shap)) DESC, feature) AS INT) AS rank "
               "FROM {t} GROUP BY feature", t=attr)


def shap_importance(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Encoded features ranked by mean absolute attribution over all basins (one row per feature)."""
    return _ranked(attributions(spark, source_dir, model_dir))


def shap_summary(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each attribution with its feature's rank and the basin's feature value relative to the
    feature's 5th-95th percentile range (clipped to 0..1)."""
    attr = attributions(spark, source_dir, model_dir)
    return run("""
      WITH bounds AS (SELECT feature, percentile_approx(value, 0.05) AS lo, percentile_approx(value, 0.95) AS hi
                      FROM {a} GROUP BY feature)
      SELECT a.basin_id, a.feature, r.rank, a.shap, a.value,
             CASE WHEN b.hi > b.lo THEN least(greatest((a.value - b.lo) / (b.hi - b.lo), 0.0D), 1.0D)
                  ELSE 0.5D END AS relative_value
      FROM {a} a JOIN {r} r ON a.feature = r.feature JOIN bounds b ON a.feature = b.feature""",
               a=attr, r=_ranked(attr))


def shap_dependence(spark: SparkSession, source_dir: str, features: list[str] | None = None,
                    model_dir: str | None = None) -> DataFrame:
    """(transformed value, attribution) pairs per basin for the chosen source features."""
    chosen = features or DEPENDENCE_FEATURES
    attr = attributions(spark, source_dir, model_dir)
    names = ", ".join(lit(c) for c in chosen)
    return run(f"SELECT source_column, feature, basin_id, value, shap FROM {{a}} WHERE source_column IN ({names})",
               a=attr)
