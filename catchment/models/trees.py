"""Reading fitted boosted trees and explaining their predictions.

A saved MLlib tree ensemble stores its nodes as a Parquet table (tree id,
node id, prediction, training count, gain, children, split feature and
threshold) and the tree weights beside it; both are read back with Spark.
Attributions use path-dependent TreeSHAP (Lundberg et al., 2018): the
trees are small fitted state, broadcast to the tasks, and the rows of an
Arrow batch are explained together, one pass over each tree's leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from catchment.sql import run


def tree_nodes(spark: SparkSession, stage_path: str) -> DataFrame:
    """One row per node: ``tree, node, value, cover, gain, left, right, feature, threshold, weight``."""
    nodes = spark.read.parquet(f"{stage_path}/data")
    weights = spark.read.parquet(f"{stage_path}/treesMetadata")
    return run("""
      SELECT n.treeID AS tree, n.nodeData.id AS node, n.nodeData.prediction AS value,
             n.nodeData.rawCount AS cover, n.nodeData.gain AS gain, n.nodeData.leftChild AS left,
             n.nodeData.rightChild AS right, n.nodeData.split.featureIndex AS feature,
             try_element_at(n.nodeData.split.leftCategoriesOrThreshold, 1) AS threshold, w._3 AS weight
      FROM {n} n JOIN {w} w ON n.treeID = w._1""", n=nodes, w=weights)


def split_importance(nodes: DataFrame) -> DataFrame:
    """Per feature slot: number of splits (weight), mean gain and mean cover per split.

    A node's gain is per row, so it counts as often as the node has training rows."""
    return run("SELECT feature AS slot, count(1) AS weight, avg(gain * cover) AS gain, avg(cover) AS cover "
               "FROM {t} WHERE left >= 0 GROUP BY feature", t=nodes)


class Tree:
    """Arrays of one fitted tree, indexed by node id."""

    def __init__(self, rows: list[dict]):
        size = max(r["node"] for r in rows) + 1
        self.left = np.full(size, -1, dtype=np.int64)
        self.right = np.full(size, -1, dtype=np.int64)
        self.feature = np.full(size, -1, dtype=np.int64)
        self.threshold = np.zeros(size)
        self.value = np.zeros(size)
        self.cover = np.zeros(size)
        for r in rows:
            i = r["node"]
            self.left[i], self.right[i] = r["left"], r["right"]
            self.feature[i], self.threshold[i] = r["feature"], r["threshold"] if r["threshold"] is not None else 0.0
            self.value[i], self.cover[i] = r["value"], r["cover"]
        self.weight = rows[0]["weight"]

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])

    def predict(self, x: np.ndarray) -> float:
        j = 0
        while self.left[j] >= 0:
            j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
        return float(self.value[j])


    def leaf_paths(self) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
        """Each leaf's value and, per feature on its path, the range ``(low, high]`` that leads there and the
        share of training rows that went the leaf's way at the feature's splits."""
        stack = [(0, {})]
        while stack:
            j, path = stack.pop()
            if self.left[j] < 0:
                yield self.value[j], path
                continue
            d, cut = int(self.feature[j]), self.threshold[j]
            low, high, share = path.get(d, (-np.inf, np.inf, 1.0))
            for child, bounds in ((self.left[j], (low, min(high, cut))), (self.right[j], (max(low, cut), high))):
                stack.append((child, {**path, d: (*bounds, share * self.cover[child] / self.cover[j])}))


def tree_shap(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Path-dependent TreeSHAP values of one tree for all rows of ``x`` (row x feature) at once.

    A leaf's Shapley weights are the integral over t in [0, 1] of a product with the factor
    ``t * followed + (1 - t) * share`` for each other feature on its path.  The product is a polynomial
    in t, so Gauss-Legendre points give the integral exactly.
    """
    phi = np.zeros(x.shape)
    for value, path in tree.leaf_paths():
        if not path:
            continue
        features = list(path)
        low, high, share = np.array(list(path.values())).T
        at = x[:, features]
        followed = (~(at <= low) & ((high == np.inf) | (at <= high))).astype(float)  # NaN goes right
        points, weights = np.polynomial.legendre.leggauss(len(features) // 2 + 1)
        for t, weight in zip((points + 1) / 2, weights / 2):
            factors = t * followed + (1 - t) * share
            before, after = np.ones_like(factors), np.ones_like(factors)
            before[:, 1:] = np.cumprod(factors[:, :-1], axis=1)
            after[:, :-1] = np.cumprod(factors[:, :0:-1], axis=1)[:, ::-1]
            phi[:, features] += value * weight * (followed - share) * before * after
    return phi


def ensemble_shap(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    return sum((t.weight * tree_shap(t, x) for t in trees), np.zeros(x.shape))


def collect_trees(nodes: DataFrame) -> list[Tree]:
    """The fitted trees as arrays; their size is set by the model settings, not by the data."""
    by_tree: dict[int, list[dict]] = {}
    for r in nodes.collect():
        by_tree.setdefault(r["tree"], []).append(r.asDict())
    return [Tree(by_tree[t]) for t in sorted(by_tree)]


def shap_rows(df: DataFrame, trees: list[Tree], n_features: int, key: str = "basin_id",
              vector: str = "x") -> DataFrame:
    """Long table ``key, slot, value, shap`` plus ``base`` for every row of ``df``.

    ``vector`` is an ``array<double>`` column of the model's input features.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(trees)
    base = float(sum(t.weight * t.expected_value() for t in trees))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for pdf in batches:
            x = np.array(pdf[vector].tolist(), dtype=float).reshape(len(pdf), n_features)
            yield pd.DataFrame({key: pdf[key].repeat(n_features), "slot": np.tile(np.arange(n_features, dtype=np.int32), len(pdf)),
                                "value": x.ravel(), "shap": ensemble_shap(model, x).ravel(), "base": base})

    return df.select(key, vector).mapInPandas(
        explain, f"{key} string, slot int, value double, shap double, base double")
