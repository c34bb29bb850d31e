"""Clustering basins by their standardized static attributes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catchment.plans.static import joined_themes
from catchment.session import run_folder
from catchment.sources.sinks import stage_table

# Attributes derived from a basin's flow record.
FLOW_SIGNATURES = {"q_mean", "q_runoff_ratio", "q_elas_sankarasubramanian", "slope_sawicz", "baseflow_index", "hfd_mean",
                   "hfd_std", "q_5", "q_95", "hq_freq", "hq_dur", "lq_freq", "lq_dur", "zero_q_freq", "num_years_hydro"}


def cluster_basins(spark: SparkSession, source_dir: str, k: int = 8, seed: int = 42,
                   out_dir: str | None = None) -> DataFrame:
    """K-means labels (``kmeans_cluster`` 0..k-1) of every basin from its numeric attributes, each
    imputed with its median and scaled to unit variance; written as a basin-to-cluster table.

    Flow signatures are left out, since basins without a flow record have none.  There can't be
    more labels than basins, so a table of fewer than ``k`` basins gets one label for each.
    """
    clean = joined_themes(spark, source_dir)
    numeric = [f.name for f in clean.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in FLOW_SIGNATURES]
    counts = clean.selectExpr("count(1) AS n", *[f"count({c}) AS {c}" for c in numeric]).first()
    usable = [c for c in numeric if counts[c]]
    rows = clean.select("basin_id", *[clean[c].cast("double").alias(c) for c in usable])
    imputed = [f"{c}_i" for c in usable]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=usable, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(2, min(k, counts["n"])), seed=seed, featuresCol="features", predictionCol="kmeans_cluster"),
    ])
    labels = pipeline.fit(rows).transform(rows).selectExpr("basin_id", "CAST(kmeans_cluster AS INT) AS kmeans_cluster")
    out = out_dir or run_folder(spark, "cluster_basins")
    return stage_table(spark, labels, f"{out}/basin_clusters")
