"""Second-order boosting against sums by hand and a plain numpy booster. All rows are made up for the tests."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from claimrisk.operators import boosting
from claimrisk.operators.boosting import BoostedTrees, Growth, fit_boosted_trees


@pytest.fixture(autouse=True)
def shared_among_tasks(monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 3)


def _gain(y, left, l2):
    g, h = 0.5 - y.astype(float), np.full(len(y), 0.25)

    def strength(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + l2)

    return strength(left) + strength(~left) - strength(np.ones(len(y), dtype=bool))


def test_a_split_needs_its_least_gain(spark):
    y = np.array([0, 0, 1, 0, 1, 1, 0, 1])
    df = spark.createDataFrame([(float(i), int(v)) for i, v in enumerate(y)], "x double, y int").repartition(3)
    own = dict(trees=1, depth=1, l2=1.0, least_rows=1)
    best = max(_gain(y, np.arange(8) <= i, 1.0) for i in range(7))
    below, above = fit_boosted_trees(df, ["x"], "y", [Growth(least_gain=best - 1e-5, **own),
                                                      Growth(least_gain=best + 1e-5, **own)])
    assert below.trees[0].gain[0] == pytest.approx(best, abs=1e-6)
    assert above.trees[0].feature[0] == -1 and len(above.nodes()) == 1


def _rows(n=500, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 30, size=(n, 3)).astype(float)
    p = 1 / (1 + np.exp(-(0.3 * x[:, 0] - 0.2 * x[:, 1] - 1)))
    return x, (rng.uniform(size=n) < p).astype(int)


def test_every_split_of_every_tree_gains_enough(spark):
    x, y = _rows()
    df = spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(x, y)], "a double, b double, c double, y int")
    how = Growth(trees=12, depth=4, rate=0.3, least_gain=2.0, l2=1.0, least_rows=1, least_hessian=1.0, most_leaves=6)
    model, = fit_boosted_trees(df.repartition(4), ["a", "b", "c"], "y", [how])
    score = np.full(len(y), model.base)
    for tree in model.trees:  # gains, values and covers recomputed from the rows that reach each node
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        at = np.zeros(len(y), dtype=int)
        for node in range(len(tree.feature)):
            here = at == node
            if not here.any():
                continue
            if tree.feature[node] >= 0:
                left = here & (x[:, tree.feature[node]] <= tree.threshold[node])
                parts = [g[m].sum() ** 2 / (h[m].sum() + 1) for m in (left, here & ~left, here)]
                assert tree.gain[node] == pytest.approx(parts[0] + parts[1] - parts[2], abs=1e-3)
                assert tree.gain[node] >= 2.0
                at[left], at[here & ~left] = 2 * node + 1, 2 * node + 2
            elif node:
                assert tree.value[node] == pytest.approx(-0.3 * g[here].sum() / (h[here].sum() + 1), abs=1e-5)
                assert tree.cover[node] == here.sum()
        assert len(set(at)) <= 6
        score += tree.value[at]
    assert np.allclose(model.log_odds(x), score)
    assert ((score > 0) == y).mean() > 0.75


def test_models_grown_together_equal_models_grown_alone(spark, tmp_path):
    x, y = _rows(seed=9)
    rows = [(*map(float, r), int(v), float(i % 5 > 0), float(0.1 + v)) for i, (r, v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int, most double, own double")
    names = ["a", "b", "c"]
    plans = [Growth(weight="most", trees=7, rate=0.2), Growth(weight="own", trees=3, depth=2)]
    together = fit_boosted_trees(df, names, "y", plans)
    alone, = fit_boosted_trees(df.where("most > 0").repartition(3), names, "y", plans[:1])
    assert np.array_equal(together[0].log_odds(x), alone.log_odds(x))
    together[1].save(spark, str(tmp_path / "m"))
    again = BoostedTrees.load(spark, str(tmp_path / "m"))
    assert np.array_equal(again.log_odds(x), together[1].log_odds(x)) and again.features == names
    p = df.select(again.probability(spark).alias("p")).toPandas()["p"]
    assert np.allclose(np.sort(p), np.sort(1 / (1 + np.exp(-again.log_odds(x)))))


def test_one_class_and_missing_values(spark):
    df = spark.createDataFrame([(None, 1), (float("nan"), 1), (2.0, 1), (3.0, None)], "x double, y int")
    model, = fit_boosted_trees(df, ["x"], "y", [Growth(trees=2, least_rows=1)])
    assert (model.log_odds(np.array([[1.0], [np.nan]])) > 5).all()


def test_tasks_share_the_rows_of_one_file_and_send_the_driver_only_splits(spark, monkeypatch):
    x, y = _rows()
    rows = [(*map(float, r), int(v)) for r, v in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int").coalesce(1)
    sizes, collect = [], RDD.collect

    def measured(rdd):
        out = collect(rdd)
        sizes.append(len(pickle.dumps(out)))
        return out

    monkeypatch.setattr(RDD, "collect", measured)
    spread, = fit_boosted_trees(df, ["a", "b", "c"], "y", [Growth(trees=6)])
    assert len(sizes) >= 6 and max(sizes) < 16 * 500  # at most 16 nodes of a level are split
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 1000)
    alone, = fit_boosted_trees(df.repartition(4), ["a", "b", "c"], "y", [Growth(trees=6)])
    assert np.array_equal(spread.log_odds(x), alone.log_odds(x))
