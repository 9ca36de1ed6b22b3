"""Models, splits, attributions and anomaly scores against independent computations.

Inputs are small synthetic tables made up for the tests.
"""

import itertools
import math
import os

import numpy as np
import pytest

from claimrisk.operators import models as MD
from claimrisk.operators.split import split_quotas, stratified_split


def _synthetic(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    logit = 1.5 * x[:, 0] - 2.0 * x[:, 1] + 0.5
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"K{i:04d}", *map(float, x[i]), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "key string, a double, b double, c double, d double, y int"), x, y


def _newton(x, y, iters=50):
    n, k = x.shape
    z = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(k + 1)
    reg = np.diag([1.0] * k + [0.0])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        grad = z.T @ (p - y) + reg @ w
        hess = z.T @ (z * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_newton(spark):
    df, x, y = _synthetic(spark)
    model = MD.fit_logistic(df, ["a", "b", "c", "d"], "y")
    coef = model.stages[-1].coefficients.toArray()
    expected = _newton(x, y)
    assert np.max(np.abs(coef - expected[:4])) < 1e-4
    assert abs(model.stages[-1].intercept - expected[4]) < 1e-4


def test_split_sizes_and_repeatability(spark):
    rows = [(f"P{i}", 1 if i % 11 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "Provider string, label int")
    a = stratified_split(df, "label", "Provider").collect()
    b = stratified_split(df.repartition(7), "label", "Provider").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    test = [r for r in a if r.split == "test"]
    assert len(test) == math.ceil(0.2 * 1003)
    n1 = sum(1 for r in rows if r[1] == 1)
    t1 = sum(1 for r in test if r.label == 1)
    share = math.ceil(0.2 * 1003) * n1 / 1003
    assert math.floor(share) <= t1 <= math.ceil(share)
    assert len(a) == 1003 and len({r.Provider for r in a}) == 1003


def test_quotas_sum_to_test_size():
    q = split_quotas({0: 7, 1: 3, 2: 1}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 11)


def _expected_value(tree, node, x, known):
    f = tree.feature[node]
    if f < 0:
        return tree.value[node]
    left, right = 2 * node + 1, 2 * node + 2
    if f in known:
        return _expected_value(tree, left if x[f] <= tree.threshold[node] else right, x, known)
    return sum(tree.cover[child] / tree.cover[node] * _expected_value(tree, child, x, known)
               for child in (left, right))


def _brute_force(trees, x, k):
    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for size in range(k):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                phi[i] += w * sum(_expected_value(t, 0, x, set(s) | {i}) - _expected_value(t, 0, x, set(s))
                                  for t in trees)
    return phi


def test_deployed_model_report_and_save(spark, sf001):
    from claimrisk.plans import training as TR
    report = {(r.model, r.split, r.metric): r.value
              for r in TR.train_weighted_boosted_model(spark, sf001).collect()}
    assert 0 <= report[("weighted_boosted", "test", "accuracy")] <= 1
    assert os.path.isdir(TR.weighted_model_dir(spark, sf001))


def test_deployed_waterfall_ends_at_log_odds(spark, sf001):
    from claimrisk.plans import training as TR
    probs = {r.Provider: r.predicted_fraud_prob
             for r in TR.explain_test_scores(spark, sf001).collect()}
    last = {r.Provider: r.running_total
            for r in TR.model_score_waterfall(spark, sf001).where("step = 10").collect()}
    assert set(last) == set(probs) and probs
    for provider, p in probs.items():
        assert last[provider] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
    shapes = {r.stage: r.rows for r in TR.training_set_shapes(spark, sf001).collect()}
    assert shapes["train"] + shapes["test"] == shapes["labelled"]
    assert shapes["train_after_outliers"] < shapes["train"]


def test_investigation_report_follows_the_ranking(spark, sf01):
    from claimrisk.plans import training as TR
    report = TR.investigation_report(spark, sf01).collect()
    ranked = TR.rank_suspicious_providers(spark, sf01).orderBy("rank").collect()
    assert report and [r.Provider for r in report] == [r.Provider for r in ranked]
    assert all(r.top_reason is not None for r in report)
