import itertools
import math

import numpy as np

from catchment.models.trees import Tree, ensemble_shap, tree_shap


def _and_tree():
    # 8 when both binary features are 1, else 0; one training row per combination.
    rows = [
        dict(node=0, left=1, right=2, feature=0, threshold=0.5, value=2.0, cover=4, weight=1.0),
        dict(node=1, left=-1, right=-1, feature=-1, threshold=None, value=0.0, cover=2, weight=1.0),
        dict(node=2, left=3, right=4, feature=1, threshold=0.5, value=4.0, cover=2, weight=1.0),
        dict(node=3, left=-1, right=-1, feature=-1, threshold=None, value=0.0, cover=1, weight=1.0),
        dict(node=4, left=-1, right=-1, feature=-1, threshold=None, value=8.0, cover=1, weight=1.0),
    ]
    return Tree(rows)


def test_and_tree_attributions():
    t = _and_tree()
    assert t.expected_value() == 2.0
    phi = tree_shap(t, np.array([[1.0, 1.0]]))
    assert np.allclose(phi, [[3.0, 3.0]])


def _conditional_expectation(tree, x, subset):
    def walk(j):
        if tree.left[j] < 0:
            return tree.value[j]
        d = tree.feature[j]
        if d in subset:
            return walk(tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j])
        lc, rc = tree.cover[tree.left[j]], tree.cover[tree.right[j]]
        return (lc * walk(tree.left[j]) + rc * walk(tree.right[j])) / tree.cover[j]
    return walk(0)


def test_matches_brute_force_shapley_on_a_random_tree():
    rng = np.random.default_rng(0)
    rows, nid = [], [0]

    def grow(depth, cover):
        me = nid[0]
        nid[0] += 1
        if depth == 0 or cover < 2:
            rows.append(dict(node=me, left=-1, right=-1, feature=-1, threshold=None,
                             value=float(rng.normal()), cover=cover, weight=0.5))
            return me
        rec = dict(node=me, feature=int(rng.integers(0, 3)), threshold=float(rng.normal()), value=0.0,
                   cover=cover, weight=0.5)
        rows.append(rec)
        lc = int(rng.integers(1, cover))
        rec["left"] = grow(depth - 1, lc)
        rec["right"] = grow(depth - 1, cover - lc)
        return me

    grow(4, 40)
    t = Tree(rows)
    rows = rng.normal(size=(20, 3))
    rows[7, 1] = np.nan  # goes right at every split
    m = 3
    for x, phi in zip(rows, ensemble_shap([t], rows)):
        want = np.zeros(m)
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for r in range(len(others) + 1):
                for s in itertools.combinations(others, r):
                    wgt = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                    want[i] += wgt * (_conditional_expectation(t, x, set(s) | {i})
                                      - _conditional_expectation(t, x, set(s)))
        assert np.allclose(phi, 0.5 * want)
        assert math.isclose(phi.sum() + 0.5 * t.expected_value(), 0.5 * t.predict(x), abs_tol=1e-12)
