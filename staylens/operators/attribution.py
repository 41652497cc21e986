"""Per-row feature attributions of tree ensembles (path-dependent Tree SHAP).

The values are those of Lundberg, Erion and Lee, "Consistent Individualized
Feature Attribution for Tree Ensembles" (2018). Each row's values add up, with
the expected value of the model, to the model's raw output. The tree walk is
the same for every row - only whether a row follows the left or right branch
differs - so it is run once per tree for many rows, with NumPy arrays over the
rows in place of per-row scalars.

The trees (splits, children, leaf values and training counts) are read from
the saved model, bounded by the number of trees and their depth, and shipped
to tasks as a broadcast variable; rows stay distributed in ``mapInPandas``.
Equal rows of a listing are worked out once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.ml.regression import RandomForestRegressionModel

from staylens.operators.aggregates import ranked
from staylens.operators.boosting import BoostedTrees
from staylens.session import ship_package
from staylens.sources.tables import stage_root


TASK_ROWS = 1_000  # few, as every row passes all nodes of all trees


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=int)
        for _ in range(len(self.left)):
            inner = self.left[node] >= 0
            if not inner.any():
                break
            go_left = x[np.arange(len(x)), np.maximum(self.feature[node], 0)] <= self.threshold[node]
            node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)
        return self.value[node]


def trees_from_saved(spark, path: str) -> list[Tree]:
    """Trees of a saved Spark tree-ensemble regressor, root at index 0."""
    data = spark.read.parquet(f"{path}/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("value"),
        F.try_element_at("nodeData.impurityStats", F.lit(1)).alias("cover"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
    ).toPandas()
    trees = []
    for _, g in data.sort_values(["treeID", "id"]).groupby("treeID"):
        n = int(g["id"].max()) + 1
        arr = {k: np.full(n, -1 if k in ("left", "right", "feature") else 0.0) for k in
               ("left", "right", "feature", "threshold", "value", "cover")}
        idx = g["id"].to_numpy()
        for k in arr:
            arr[k][idx] = g[k].fillna(-1 if k in ("left", "right", "feature") else 0.0).to_numpy()
        trees.append(Tree(arr["left"].astype(int), arr["right"].astype(int), arr["feature"].astype(int),
                          arr["threshold"].astype(float), arr["value"].astype(float), arr["cover"].astype(float)))
    return trees


def boosted_trees(model: BoostedTrees) -> list[Tree]:
    """The trees of a boosted model, with a single leaf for its start."""
    nodes = np.arange(model.feature.shape[1])
    start = Tree(np.array([-1]), np.array([-1]), np.array([-1]), np.zeros(1), np.array([model.start]), np.ones(1))
    return [start] + [Tree(np.where(f < 0, -1, 2 * nodes + 1), np.where(f < 0, -1, 2 * nodes + 2), f, t, v, c)
                      for f, t, v, c in zip(model.feature, model.threshold, model.value, model.cover)]


def _shares(tree: Tree) -> tuple[np.ndarray, np.ndarray, int]:
    """Per node, the share of training rows that its parent's feature lets through above it and with it, and the tree's height."""
    outer, inner, height = np.ones(len(tree.left)), np.ones(len(tree.left)), 0
    waiting = [(0, {}, 0)]
    while waiting:
        j, passed, level = waiting.pop()
        height = max(height, level)
        if tree.left[j] >= 0:
            f = tree.feature[j]
            for child in (tree.left[j], tree.right[j]):
                outer[child] = passed.get(f, 1.0)
                inner[child] = outer[child] * tree.cover[child] / tree.cover[j]
                waiting.append((child, passed | {f: inner[child]}, level + 1))
    return outer, inner, height


def tree_shap(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Attributions (rows x features) of one tree; they add up to output minus expected value.

    A feature on the way to a leaf lets the share z of the training rows
    through, and o = 1 or 0 of this row. Its attribution from a leaf of value v
    is v (o - z) times the integral over t in [0, 1] of the product of
    (1 - t) z + t o over the other features on the way. That is a polynomial in
    t, so a few Gauss-Legendre nodes give it exactly, and products and sums over
    branches are shared by all leaves below a node.
    """
    phi = np.zeros((x.shape[1], len(x)))
    columns = np.ascontiguousarray(x.T)
    outer, inner, height = _shares(tree)
    nodes, weights = np.polynomial.legendre.leggauss(max(1, -(-min(height, x.shape[1]) // 2)))
    t = (nodes + 1) / 2
    # by whether the row passed so far and passes here: neither, the first, both
    o_outer, o_inner = np.array([[0], [1], [1]]), np.array([[0], [0], [1]])
    outer, inner = outer[:, None, None], inner[:, None, None]
    before, after = (1 - t) * outer + t * o_outer, (1 - t) * inner + t * o_inner
    factors, gains = after / before, weights / 2 * ((o_inner - inner) / after - (o_outer - outer) / before)

    def below(j: int, product: np.ndarray, passed: dict) -> np.ndarray:
        """The total of the products at the leaves below node ``j``, times their values."""
        if tree.left[j] < 0:
            return product * tree.value[j]
        f, total = tree.feature[j], 0.0
        inside = passed.get(f)
        left = columns[f] <= tree.threshold[j]
        for child, goes in ((tree.left[j], left), (tree.right[j], ~left)):
            still = goes if inside is None else goes & inside
            case = still + (np.int8(1) if inside is None else inside.view(np.int8))
            sums = below(child, product * factors[child].take(case, axis=0), passed | {f: still})
            phi[f] += np.einsum("rq,rq->r", sums, gains[child].take(case, axis=0))
            total = sums + total
        return total

    below(0, np.ones((len(x), len(t))), {})
    return phi.T


def ensemble_shap(trees: list[Tree], weights: list[float], x: np.ndarray, average: bool) -> tuple[np.ndarray, float]:
    """Attributions of a weighted sum (or average) of trees and the ensemble's expected value."""
    scale = 1.0 / len(trees) if average else 1.0
    phi = np.zeros(x.shape)
    base = 0.0
    for t, w in zip(trees, weights):
        phi += scale * w * tree_shap(t, x)
        base += scale * w * t.expected_value()
    return phi, base


def row_attributions(model, rows: DataFrame, features: str = "features") -> DataFrame:
    """Per row: its attribution array and the ensemble's expected value (raw, log-price units)."""
    spark = rows.sparkSession
    ship_package(spark)
    if isinstance(model, BoostedTrees):
        trees = boosted_trees(model)
        weights = [1.0] * len(trees)
    else:
        path = f"{stage_root(spark)}/models/attribution-{uuid.uuid4().hex}"
        model.write().save(path)
        trees = trees_from_saved(spark, path)
        weights = list(model.treeWeights)
    average = isinstance(model, RandomForestRegressionModel)
    shipped = spark.sparkContext.broadcast((trees, weights, average))

    distinct = rows.groupBy("listing_id", features).agg(F.count(F.lit(1)).alias("n")).cache()
    tasks = max(1, -(-distinct.count() // TASK_ROWS))

    def run(batches):
        tr, ws, avg = shipped.value
        for pdf in (b[i:i + TASK_ROWS] for b in batches for i in range(0, len(b), TASK_ROWS)):
            x = np.stack(pdf[features].to_numpy()).astype(float)
            phi, base = ensemble_shap(tr, ws, x, avg)
            yield pd.DataFrame({"listing_id": pdf["listing_id"].to_numpy(), "shap": list(phi),
                                "base_value": np.full(len(pdf), base), "n": pdf["n"].to_numpy()})

    found = distinct.repartition(tasks).mapInPandas(run, "listing_id bigint, shap array<double>, base_value double, n bigint")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n")))).drop("_copy", "n")


def attribution_table(per_row: DataFrame, names: list[str]) -> DataFrame:
    """One row per listing and feature from ``row_attributions``' result.

    ``rank`` orders the features by their mean absolute attribution over all rows.
    """
    name_of = F.array(*[F.lit(n) for n in names])
    values = per_row.select("listing_id", "base_value", F.posexplode("shap").alias("i", "attribution")).select(
        "listing_id", F.element_at(name_of, F.col("i") + 1).alias("feature"), "attribution", "base_value")
    means = values.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_contribution"))
    order = ranked(means, F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return values.join(order, "feature").select(
        "listing_id", "rank", "feature", "attribution", "base_value", "mean_abs_contribution")
