"""Drift, folds, deliveries and case files against plain computations. Small tables are made up for the tests."""

import os
from collections import Counter

import numpy as np
from claimrisk.operators.deliveries import delivery_changes
from claimrisk.operators.drift import distribution_gaps
from claimrisk.operators.quality import table_shapes
from claimrisk.operators.split import stratified_folds
from claimrisk.plans import preparation as P


def _gap(a, b):
    points = np.unique(np.concatenate([a, b]))
    return max(abs((a <= x).mean() - (b <= x).mean()) for x in points)


def test_gaps_equal_plain_computation(spark):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 9, size=(300, 3)).astype(float), rng.integers(2, 12, size=(170, 3)).astype(float)
    a[:, 2], b[:, 2] = 1.0, 1.0
    frames = [spark.createDataFrame([tuple(map(float, r)) for r in rows], "x double, y double, z double") for rows in (a, b)]
    got = {r["feature"]: r for r in distribution_gaps(*frames, ["x", "y", "z"]).collect()}
    swapped = {r["feature"]: r["max_gap"] for r in distribution_gaps(*frames[::-1], ["x", "y", "z"]).collect()}
    for i, f in enumerate("xyz"):
        assert np.isclose(got[f]["max_gap"], _gap(a[:, i], b[:, i])) and np.isclose(swapped[f], got[f]["max_gap"])
        assert np.isclose(got[f]["before_mean"], a[:, i].mean()) and got[f]["position"] == i + 1
    assert got["z"]["max_gap"] == 0
    one, two = (spark.createDataFrame([(float(x),) for x in v], "x double") for v in ((1, 2, 2), (2, 3)))
    assert distribution_gaps(one, two, ["x"]).first()["max_gap"] == 0.5


def test_folds_share_each_class_evenly(spark):
    rows = [(f"P{i}", int(i % 7 == 0)) for i in range(203)]
    got = stratified_folds(spark.createDataFrame(rows, "Provider string, y int"), "y", "Provider").collect()
    for label in (0, 1):
        sizes = Counter(r.fold for r in got if r.y == label)
        assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) - min(sizes.values()) <= 1
    assert len(got) == 203


def test_deliveries_pair_equal_rows(spark):
    schema = "id string, amount double, note string"
    nan = float("nan")
    old = [("a", 1.0, None), ("a", 1.0, None), ("b", nan, "x"), ("c", 2.0, "x"), ("d", 3.0, "x"), ("d", None, "y")]
    new = [("a", 1.0, None), ("b", nan, "x"), ("d", 3.0, "z"), ("d", None, "y"), ("e", 4.0, "x"), ("e", 4.0, "x")]
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    assert sorted(map(tuple, delivery_changes(*frames, "id", "amount").collect())) == [
        ("a", "changed", 0, 1, -1.0), ("c", "removed", 0, 1, -2.0), ("d", "changed", 1, 1, 0.0), ("e", "added", 2, 0, 8.0)]
    back = delivery_changes(*frames[::-1], "id", "amount").collect()
    assert sorted(map(tuple, back))[0] == ("a", "changed", 1, 0, 1.0) and len(back) == 4


def _walk(links, fraud, rounds=20):
    providers, patients = ({x: i for i, x in enumerate(sorted({link[k] for link in links}))} for k in (0, 1))
    m = np.zeros((len(providers), len(patients)))
    for a, b in links:
        m[providers[a], patients[b]] = 1
    start = np.array([float(p in fraud) for p in providers])
    start /= max(1, start.sum())
    w = start
    for _ in range(rounds):
        w = 0.15 * start + 0.85 * (m / m.sum(axis=0)) @ ((w / m.sum(axis=1)) @ m)
    return dict(zip(providers, w))


def _plan_lines(df, step):
    return [line for line in df._jdf.queryExecution().toString().split("== Physical Plan ==")[1].splitlines() if step in line]


def test_rows_are_compared_by_hashes_that_tell_nulls_apart(spark):
    rows = [(None, "a", 0.0, [1]), ("a", None, 0.0, [1]), ("a", None, -0.0, [1]), ("a", None, float("nan"), [1]),
            ("a", None, float("nan"), [1]), ("a", None, None, [1]), ("a", None, None, [None, 1]), ("a", None, None, [1, None])]
    df = spark.createDataFrame(rows, "id string, note string, amount double, more array<int>")
    shapes = table_shapes({"t": df})
    assert tuple(shapes.first()) == ("t", 8, 4, 6)
    changes = delivery_changes(df, df.union(df.where("id IS NULL")), "id", "amount")
    assert [tuple(r) for r in changes.collect()] == [(None, "changed", 1, 0, 0.0)]
    for out in (shapes, changes):
        shuffles = _plan_lines(out, "hashpartitioning")
        assert shuffles and not any("note" in line for line in shuffles)
