"""Shapley-value explanations of Spark ML regression trees and their ensembles, computed over a whole table.

The fitted trees are read from the model once and shipped to the tasks inside
the function closure; ``mapInPandas`` explains each Arrow batch of rows with
vectorised NumPy.

The path-dependent expectation E[f(x) | x_S] splits into a sum over the
leaves of all trees.  For a leaf with value v whose path tests the set P of
features, feature j contributes a factor o_j(x) (1 when x satisfies every test
on j along the path, else 0) if j is in S, and z_j (the share of training rows
that follow those tests) otherwise.  The weights of the Shapley value are
those of a Beta integral, so that of feature i is, per leaf,

    v * (o_i - z_i) * integral over t from 0 to 1
        of the product over the other j in P of ((1 - t) z_j + t o_j).

The integrand is a polynomial, for which Gauss-Legendre quadrature is exact.
This gives the TreeSHAP values (Lundberg, Erion and Lee, 2018) in a time that
grows with the square of a path's features, not with the number of their subsets.

A missing feature is unknown to the trees: o_j is z_j for it, so that it
contributes nothing and the prediction is the expectation over both ways.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, RandomForestRegressionModel
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Leaf:
    value: float
    tests: tuple  # (feature, threshold, goes_left, cover_ratio) along the path


def tree_leaves(model: DecisionTreeRegressionModel) -> list[Leaf]:
    """The leaves of a fitted Spark ML regression tree with their paths and cover ratios.

    Continuous splits send rows with ``value <= threshold`` left.  Covers are
    the training row counts Spark keeps in each node's impurity statistics.
    """
    leaves = []

    def walk(node, tests):
        if node.getClass().getSimpleName() == "LeafNode":
            leaves.append(Leaf(float(node.prediction()), tuple(tests)))
            return
        split = node.split()
        feature, threshold = int(split.featureIndex()), float(split.threshold())
        total = float(node.impurityStats().count())
        left, right = node.leftChild(), node.rightChild()
        for child, goes_left in ((left, True), (right, False)):
            ratio = float(child.impurityStats().count()) / total if total else 0.0
            walk(child, tests + [(feature, threshold, goes_left, ratio)])

    walk(model._java_obj.rootNode(), [])
    return leaves


def model_leaves(model) -> list[Leaf]:
    """The leaves of a regression tree, or those of all trees of a forest or boosted model, scaled by tree weight."""
    if isinstance(model, DecisionTreeRegressionModel):
        return tree_leaves(model)
    share = 1 / model.getNumTrees if isinstance(model, RandomForestRegressionModel) else 1
    return [Leaf(leaf.value * weight * share, leaf.tests)
            for tree, weight in zip(model.trees, model.treeWeights) for leaf in tree_leaves(tree)]


def base_value(leaves: list[Leaf]) -> float:
    return float(sum(leaf.value * math.prod(t[3] for t in leaf.tests) for leaf in leaves))


def _path_factors(leaf: Leaf, x: np.ndarray) -> tuple[dict, dict]:
    """o_j for every row and z_j, by the features j on the leaf's path."""
    one, zero = {}, {}
    for f in sorted({t[0] for t in leaf.tests}):
        ok = np.ones(x.shape[0], dtype=bool)
        z = 1.0
        for tf, thr, goes_left, ratio in leaf.tests:
            if tf == f:
                ok &= (x[:, f] <= thr) if goes_left else (x[:, f] > thr)
                z *= ratio
        one[f], zero[f] = np.where(np.isnan(x[:, f]), z, ok), z
    return one, zero


def predict(leaves: list[Leaf], x: np.ndarray) -> np.ndarray:
    """The tree's value for every row, expected over the features that are missing (NaN)."""
    out = np.zeros(x.shape[0])
    for leaf in leaves:
        out += leaf.value * math.prod(_path_factors(leaf, x)[0].values())
    return out


def shap_values(leaves: list[Leaf], x: np.ndarray) -> np.ndarray:
    """Exact path-dependent Shapley values, rows x features; 0 for missing features (NaN)."""
    phi = np.zeros(x.shape)
    for leaf in leaves:
        one, zero = _path_factors(leaf, x)
        if not one:
            continue
        places, weights = np.polynomial.legendre.leggauss(len(one) // 2 + 1)
        t = (places[:, None] + 1) / 2
        factors = [(1 - t) * zero[f] + t * one[f] for f in one]
        below = list(accumulate(factors[:-1], np.multiply, initial=np.ones_like(t)))
        above = list(accumulate(factors[:0:-1], np.multiply, initial=np.ones_like(t)))[::-1]
        for f, lower, upper in zip(one, below, above):
            phi[:, f] += leaf.value * (one[f] - zero[f]) * (weights / 2 @ np.broadcast_to(lower * upper, (len(t), len(x))))
    return phi


def fit_tree(df: DataFrame, features, label: str, max_depth: int = 4, seed: int = 11) -> DecisionTreeRegressionModel:
    """Fit a regression tree on the rows of ``df`` with all features and the label present."""
    usable = df.dropna(subset=[*features, label])
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(usable)
    return DecisionTreeRegressor(maxDepth=max_depth, seed=seed, labelCol=label,
                                 featuresCol="features").fit(assembled)


def explain(df: DataFrame, keys, features, leaves: list[Leaf]) -> DataFrame:
    """One row per input row and feature: the feature's value and Shapley contribution,
    with the model's base value and prediction for the row.

    A missing feature has a null value and a contribution of 0.
    """
    keys, features = list(keys), list(features)
    base = base_value(leaves)
    key_schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, feature string, feature_value double, shap double, base_value double, prediction double"

    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            phi = shap_values(leaves, x)
            pred = predict(leaves, x)
            parts = []
            for j, name in enumerate(features):
                part = pdf[keys].copy()
                part["feature"] = name
                part["feature_value"] = x[:, j]
                part["shap"] = phi[:, j]
                part["base_value"] = base
                part["prediction"] = pred
                parts.append(part)
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=[*keys, "feature"])

    return df.select(*keys, *features).mapInPandas(run, schema)


def with_parts(df: DataFrame, features, leaves: list[Leaf]) -> DataFrame:
    """``df`` with the model's forecast, its base value and each feature's contribution as ``<feature>_part``."""
    features = list(features)
    base = base_value(leaves)
    names = ["forecast", "base", *(f"{f}_part" for f in features)]

    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            values = np.column_stack([predict(leaves, x), np.full(len(x), base), shap_values(leaves, x)])
            yield pd.concat([pdf, pd.DataFrame(values, columns=names, index=pdf.index)], axis=1)

    types = ", ".join(f"{c} {t}" for c, t in [*df.dtypes, *((n, "double") for n in names)])
    return df.mapInPandas(run, types)
