import itertools
import math

import numpy as np

from tickwise.operators.explain import Leaf, base_value, predict, shap_values
from tickwise.plans import bars


def _tree():
    # A small fixed tree over three features: (feature, threshold, goes_left, cover ratio).
    return [
        Leaf(1.0, ((0, 0.5, True, 0.6), (1, 2.0, True, 0.5))),
        Leaf(2.0, ((0, 0.5, True, 0.6), (1, 2.0, False, 0.5))),
        Leaf(5.0, ((0, 0.5, False, 0.4), (2, 1.0, True, 0.25), (0, 0.8, True, 0.5))),
        Leaf(-1.0, ((0, 0.5, False, 0.4), (2, 1.0, True, 0.25), (0, 0.8, False, 0.5))),
        Leaf(3.0, ((0, 0.5, False, 0.4), (2, 1.0, False, 0.75))),
    ]


def _expectation(leaves, x, known):
    """Path-dependent expectation of the tree given the features in ``known``."""
    total = 0.0
    for leaf in leaves:
        w = 1.0
        for f, thr, left, ratio in leaf.tests:
            if f in known:
                w *= 1.0 if ((x[f] <= thr) == left) else 0.0
            else:
                w *= ratio
        total += w * leaf.value
    return total


def test_shap_equals_brute_force_enumeration():
    leaves = _tree()
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 3, size=(25, 3))
    phi = shap_values(leaves, x)
    m = 3
    for r in range(x.shape[0]):
        for i in range(m):
            others = [j for j in range(m) if j != i]
            want = 0.0
            for size in range(m):
                for s in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    want += w * (_expectation(leaves, x[r], set(s) | {i}) - _expectation(leaves, x[r], set(s)))
            assert abs(phi[r, i] - want) < 1e-12
    assert np.allclose(phi.sum(axis=1) + base_value(leaves), predict(leaves, x))


def test_long_paths_of_several_trees_equal_brute_force():
    rng = np.random.default_rng(8)
    leaves = []
    for _ in range(6):
        path = [(int(f), float(rng.uniform(0, 3)), bool(rng.integers(2)), float(rng.uniform(0.1, 0.9)))
                for f in rng.integers(0, 7, rng.integers(1, 10))]
        leaves.append(Leaf(float(rng.normal()), tuple(path)))
    leaves.append(Leaf(0.5, ()))
    x = rng.uniform(0, 3, size=(4, 7))
    phi = shap_values(leaves, x)
    for r, i in itertools.product(range(4), range(7)):
        want = 0.0
        for size in range(7):
            for s in itertools.combinations([j for j in range(7) if j != i], size):
                w = math.factorial(size) * math.factorial(6 - size) / math.factorial(7)
                want += w * (_expectation(leaves, x[r], {*s, i}) - _expectation(leaves, x[r], set(s)))
        assert abs(phi[r, i] - want) < 1e-12


def test_missing_features_contribute_nothing():
    leaves = _tree()
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 3, size=(40, 3))
    x[rng.random(x.shape) < 0.4] = np.nan
    phi = shap_values(leaves, x)
    want = [_expectation(leaves, row, set(np.flatnonzero(~np.isnan(row)))) for row in x]
    assert np.allclose(predict(leaves, x), want)
    assert np.allclose(phi.sum(axis=1) + base_value(leaves), want)
    assert not phi[np.isnan(x)].any()


def test_every_bar_is_explained(spark, small_dir):
    got = bars.explain_tree_model(spark, small_dir)
    feats = bars.bar_features(bars._bars30(spark, small_dir))
    assert feats.where("prev_ret is null").count() > 0
    assert got.count() == feats.count() * len(bars.BAR_FEATURES)
    missing = got.where("feature_value is null").select("shap").distinct().collect()
    assert [r["shap"] for r in missing] == [0.0]


def test_explain_job_adds_up(spark, small_dir):
    rows = bars.explain_tree_model(spark, small_dir).collect()
    assert rows
    per_row = {}
    for r in rows:
        key = (r["ticker"], r["bar_ts"])
        acc = per_row.setdefault(key, [0.0, r["base_value"], r["prediction"], 0])
        acc[0] += r["shap"]
        acc[3] += 1
    for total, base, pred, n in per_row.values():
        assert n == len(bars.BAR_FEATURES)
        assert abs(total + base - pred) < 1e-9


def test_extracted_tree_predicts_like_spark(spark, small_dir):
    from pyspark.ml.feature import VectorAssembler
    from tickwise.operators.explain import fit_tree, tree_leaves
    feats = bars.bar_features(bars._bars30(spark, small_dir)).dropna(subset=[*bars.BAR_FEATURES, "next_ret"])
    model = fit_tree(feats, bars.BAR_FEATURES, "next_ret")
    scored = model.transform(VectorAssembler(inputCols=list(bars.BAR_FEATURES), outputCol="features").transform(feats))
    pdf = scored.select(*bars.BAR_FEATURES, "prediction").toPandas()
    mine = predict(tree_leaves(model), pdf[list(bars.BAR_FEATURES)].to_numpy(float))
    assert np.allclose(mine, pdf["prediction"].to_numpy())
