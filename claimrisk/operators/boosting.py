"""Second-order gradient boosting of decision trees for a yes/no label.

Each tree level is one Spark job, unless the rows are few enough for one task. Every partition sums the
gradients and hessians of its rows per node, feature and bin. The sums of a node meet in one task, which picks
its split, and only the splits reach the driver. Several models can grow in the same jobs, for example those of
all folds of a cross-validation.

With G and H for the sums of a node's gradients and hessians, a split gains
``G_left² / (H_left + l2) + G_right² / (H_right + l2) - G² / (H + l2)``. That is twice the fall in
loss, as summed over the node's rows, and is compared with ``least_gain`` at every node.
"""

from __future__ import annotations

import heapq
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.session import ship_package

log = logging.getLogger("claimrisk")

#: Gradients are rounded to this fraction, so that their sums are exact and repeat in any order.
GRAIN = 2.0**24
#: Trees that rows remember only as their running score; newer ones are applied anew in each job.
TREES_PER_STEP = 5
BINS = 64
#: Training rows that one task grows trees from without help, and the most that any task holds.
ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Growth:
    """How one model grows. ``weight`` names a column; rows whose weight is null or 0 take no part."""

    weight: str | None = None
    trees: int = 70
    depth: int = 5
    rate: float = 0.05
    least_gain: float = 0.0
    l2: float = 0.0
    least_hessian: float = 1e-3
    least_rows: int = 20
    most_leaves: int = 31


@dataclass
class Tree:
    """Nodes in heap order: those below node i are 2i + 1 and 2i + 2. A leaf has feature -1."""

    feature: np.ndarray
    bin: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @staticmethod
    def empty(depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return Tree(np.full(n, -1), np.zeros(n, dtype=int), *[np.zeros(n) for _ in range(4)])

    def leaf_of(self, columns: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The node where each row ends; it goes left if its column is at most the node's limit."""
        at, rows = np.zeros(columns.shape[1], dtype=int), np.arange(columns.shape[1])
        for _ in range(int(np.log2(len(self.feature)))):
            inner = self.feature[at] >= 0
            right = ~(columns[self.feature[at], rows] <= limits[at])
            at = np.where(inner, 2 * at + 1 + right, at)
        return at


@dataclass
class BoostedTrees:
    """A fitted model: log-odds ``base`` plus the value that each tree gives a row."""

    features: list[str]
    base: float
    trees: list[Tree]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """For rows of feature values, in the order of ``features``. Missing values go right."""
        columns = np.ascontiguousarray(x.T)
        return self.base + sum((t.value[t.leaf_of(columns, t.threshold)] for t in self.trees), np.zeros(len(x)))

    def probability(self, spark: SparkSession) -> Column:
        """The class-1 probability, from the feature columns of a DataFrame."""
        ship_package(spark)
        model = self

        @F.pandas_udf("double")
        def p(x: pd.DataFrame) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-model.log_odds(x.to_numpy(dtype=float)))))

        return p(F.struct(*[F.col(f).cast("double").alias(f) for f in self.features]))

    def nodes(self) -> pd.DataFrame:
        """All nodes that rows can reach, one row each."""
        parts = []
        for number, t in enumerate(self.trees):
            inner = t.feature >= 0
            used = np.zeros(len(inner), dtype=bool)
            used[0] = True
            below = 2 * np.flatnonzero(inner)
            used[below + 1] = used[below + 2] = True
            parts.append(pd.DataFrame({
                "tree": number, "node": np.arange(len(inner)), "feature": t.feature, "bin": t.bin,
                "threshold": t.threshold, "value": t.value, "cover": t.cover, "gain": t.gain})[used])
        return pd.concat(parts, ignore_index=True)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two small tables, replacing an earlier one at ``path``."""
        spark.createDataFrame(self.nodes()).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        depth = int(np.log2(len(self.trees[0].feature)))
        spark.createDataFrame([(self.features, self.base, depth)], "features array<string>, base double, depth int"
                              ).write.mode("overwrite").parquet(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        about = spark.read.parquet(f"{path}/metadata").first()
        trees = []
        for _, rows in spark.read.parquet(f"{path}/nodes").toPandas().groupby("tree"):
            tree = Tree.empty(about["depth"])
            for name in ("feature", "bin", "threshold", "value", "cover", "gain"):
                getattr(tree, name)[rows["node"]] = rows[name]
            trees.append(tree)
        return BoostedTrees(list(about["features"]), about["base"], trees)


# ------------------------------------------------------------------ rows of a partition


@dataclass
class _Rows:
    """What one model needs of a partition: binned features (a row each), labels, weights and log-odds."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    score: np.ndarray

    def after(self, trees: Sequence[Tree]) -> _Rows:
        score = self.score
        for t in trees:
            score = score + t.value[t.leaf_of(self.bins, t.bin)]
        return _Rows(self.bins, self.label, self.weight, score)


def _sums(rows: _Rows, tree: Tree, level: int) -> np.ndarray:
    """Gradient, hessian and number of rows by node of ``level``, feature and bin."""
    first, n_features = 2**level - 1, len(rows.bins)
    node = tree.leaf_of(rows.bins, tree.bin) - first
    here = node >= 0
    p = 1 / (1 + np.exp(-rows.score[here]))
    w = rows.weight[here]
    gradient, hessian = np.rint(w * (p - rows.label[here]) * GRAIN), np.rint(w * p * (1 - p) * GRAIN)
    start, size = node[here] * BINS, (first + 1) * BINS
    sums = np.empty((3, first + 1, n_features, BINS))
    for f in range(n_features):
        place = start + rows.bins[f, here]
        for part, values in enumerate((gradient, hessian, None)):
            sums[part, :, f] = np.bincount(place, values, size).reshape(-1, BINS)
    return sums


# ------------------------------------------------------------------ choosing splits


@dataclass
class _Split:
    """The best split of a node, with gradient, hessian and number of rows on each side."""

    feature: int
    bin: int
    gain: float
    left: np.ndarray
    right: np.ndarray


def _best_split(sums: np.ndarray, cuts: list[np.ndarray], how: Growth) -> _Split | None:
    """The split of one node that gains most, from its sums by feature and bin; None if none gains enough."""
    left = np.cumsum(sums, axis=2)
    left[:2] /= GRAIN
    whole = left[:, :1, -1:]
    right = whole - left

    def strength(part: np.ndarray) -> np.ndarray:
        return part[0] ** 2 / np.maximum(part[1] + how.l2, 1e-12)

    gain = strength(left) + strength(right) - strength(whole)
    usable = np.minimum(left[1], right[1]) >= how.least_hessian
    usable &= np.minimum(left[2], right[2]) >= max(1, how.least_rows)
    usable &= np.arange(BINS) < np.array([len(c) for c in cuts])[:, None]
    gain = np.where(usable, gain, -np.inf)
    f, b = divmod(int(gain.argmax()), BINS)
    if not (gain[f, b] >= how.least_gain and gain[f, b] > 1e-9):
        return None
    return _Split(f, b, float(gain[f, b]), left[:, f, b].copy(), right[:, f, b].copy())


def _split_node(tree: Tree, node: int, split: _Split, cuts: list[np.ndarray], how: Growth) -> None:
    tree.feature[node], tree.bin[node], tree.gain[node] = split.feature, split.bin, split.gain
    tree.threshold[node] = cuts[split.feature][split.bin]
    for child, part in ((2 * node + 1, split.left), (2 * node + 2, split.right)):
        tree.value[child] = -how.rate * part[0] / max(part[1] + how.l2, 1e-12)
        tree.cover[child] = part[2]
    if node == 0:
        tree.cover[0] = tree.cover[1] + tree.cover[2]


def _keep_best_splits(tree: Tree, most_leaves: int) -> None:
    """Keep the splits that growing leaf by leaf, always at the largest gain, would have made."""
    open_nodes, kept = [(-tree.gain[0], 0)], set()
    while open_nodes and len(kept) + 1 < most_leaves:
        _, node = heapq.heappop(open_nodes)
        if tree.feature[node] >= 0:
            kept.add(node)
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(open_nodes, (-tree.gain[child], child))
    for node in np.flatnonzero(tree.feature >= 0):
        if node not in kept:
            tree.feature[node], tree.gain[node] = -1, 0.0


# ------------------------------------------------------------------ fitting


def _cut_points(rows: DataFrame, features: Sequence[str], weight: str | None) -> list[np.ndarray]:
    """Values that can divide each feature: about ``BINS`` quantiles of the rows that take part."""
    if weight is not None:
        rows = rows.where(F.col(weight) > 0)
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.select(*[F.col(f).cast("double").alias(f) for f in features]).approxQuantile(
        list(features), shares, 0.25 / BINS)
    return [np.unique(values) for values in found]


#: Best splits by model and by place of the node in its level.
_Splits = dict[tuple[int, int], _Split | None]


class _Partition:
    """The rows of one partition, for each model."""

    def __init__(self, parts: list[_Rows]):
        self.parts = parts

    def sums(self, level: int, growing: dict[int, Tree], fresh: list[list[Tree]]
             ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        """Sums of each node that has rows here. The rows' scores lack the ``fresh`` trees."""
        for k, tree in growing.items():
            sums = _sums(self.parts[k].after(fresh[k]), tree, level)
            for at in np.flatnonzero(sums[2, :, 0].any(axis=1)):
                yield (k, int(at)), sums[:, at]

    def splits(self, level: int, growing: dict[int, Tree], fresh: list[list[Tree]],
               cuts: list[list[np.ndarray]], models: Sequence[Growth]) -> _Splits:
        return {(k, at): _best_split(sums, cuts[k], models[k]) for (k, at), sums in self.sums(level, growing, fresh)}

    def add(self, trees: list[list[Tree]]) -> None:
        """Bring the rows' scores up to date."""
        self.parts = [part.after(own) for part, own in zip(self.parts, trees)]


class _Partitions:
    """The rows of all partitions, cached where they were read; each call of ``splits`` is a job."""

    def __init__(self, blocks: RDD):
        self.blocks, self.before = blocks, None
        self.number = blocks.getNumPartitions()

    def splits(self, level: int, growing: dict[int, Tree], fresh: list[list[Tree]],
               cuts: list[list[np.ndarray]], models: Sequence[Growth]) -> _Splits:
        def best(node):
            (k, at), sums = node
            return (k, at), _best_split(sums, cuts[k], models[k])

        nodes = self.blocks.flatMap(lambda parts: _Partition(parts).sums(level, growing, fresh))
        tasks = min(self.number, len(growing) * 2**level)
        out = nodes.reduceByKey(np.add, tasks, partitionFunc=sum).map(best).collectAsMap()
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return out

    def add(self, trees: list[list[Tree]]) -> None:
        self.before = self.blocks
        self.blocks = self.blocks.map(lambda parts: [part.after(own) for part, own in zip(parts, trees)]).persist()


def _grow(models: Sequence[Growth], cuts: list[list[np.ndarray]], rows: _Partition | _Partitions) -> list[list[Tree]]:
    """All trees of all models, tree by tree and level by level."""
    grown: list[list[Tree]] = [[] for _ in models]
    for number in range(max(m.trees for m in models)):
        fresh = [own[number // TREES_PER_STEP * TREES_PER_STEP:] for own in grown]
        trees = {k: Tree.empty(m.depth) for k, m in enumerate(models) if number < m.trees}
        growing, level = dict(trees), 0
        while growing:
            found = {place: s for place, s in rows.splits(level, growing, fresh, cuts, models).items() if s is not None}
            for (k, at), split in found.items():
                _split_node(trees[k], 2**level - 1 + at, split, cuts[k], models[k])
            level += 1
            growing = {k: trees[k] for k in sorted({k for k, _ in found}) if level < models[k].depth}
        for k, tree in trees.items():
            _keep_best_splits(tree, models[k].most_leaves)
            grown[k].append(tree)
        if (number + 1) % TREES_PER_STEP == 0:
            rows.add([own[number + 1 - TREES_PER_STEP:] for own in grown])
    return grown


def _tasks(rows: int, cores: int) -> int:
    """Tasks to share training rows among: no more than cores, unless they would hold too many rows each."""
    return max(1, min(cores, -(-rows // ROWS_PER_TASK)), -(-rows // MOST_ROWS_PER_TASK))


def fit_boosted_trees(rows: DataFrame, features: Sequence[str], label: str,
                      models: Sequence[Growth]) -> list[BoostedTrees]:
    """Fit one model per entry of ``models``, all in the same jobs over ``rows``.

    The label is 0 or 1. Rows with a null label take no part. Null and NaN features count as larger
    than any number. A model without rows or with one class only gives everyone the same probability.
    """
    ship_package(rows.sparkSession)
    features, n = list(features), len(features)
    rows = rows.where(F.col(label).isNotNull())
    weights = [F.lit(1.0) if m.weight is None else F.coalesce(F.col(m.weight).cast("double"), F.lit(0.0)) for m in models]
    by_weight = {m.weight: _cut_points(rows, features, m.weight) for m in models}
    cuts = [by_weight[m.weight] for m in models]
    size, *totals = rows.agg(F.count(F.lit(1)), *[F.struct(F.sum(w), F.sum(w * F.col(label))) for w in weights]).first()
    bases = []
    for whole, positive in totals:
        share = np.clip((positive or 0.0) / (whole or 1.0), 1e-6, 1 - 1e-6)
        bases.append(float(np.log(share / (1 - share))))

    def blocks(part):
        x = np.fromiter(part, np.dtype((float, n + 1 + len(cuts))))
        if len(x):
            out = []
            for k, own in enumerate(cuts):
                use = x[:, n + 1 + k] > 0
                bins = np.stack([np.searchsorted(own[f], x[use, f]) for f in range(n)]).astype(np.uint8)
                out.append(_Rows(bins, x[use, n], x[use, n + 1 + k], np.full(use.sum(), bases[k])))
            yield out

    # Stored tables may hold all rows in one file, or a few in each of many.
    tasks = _tasks(size, rows.sparkSession.sparkContext.defaultParallelism)
    values = rows.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double"), *weights)
    blocks_of = values.repartition(tasks).rdd.mapPartitions(blocks)
    if tasks == 1:
        # The sums of a single partition are complete where its rows are, which saves a job per level.
        grown = (blocks_of.map(lambda parts: _grow(models, cuts, _Partition(parts))).collect() or [[[] for _ in models]])[0]
    else:
        spread = _Partitions(blocks_of.persist())
        grown = _grow(models, cuts, spread)
        for cached in (spread.before, spread.blocks):
            if cached is not None:
                cached.unpersist()
    log.info("boosted %d models of up to %d trees", len(models), max(m.trees for m in models))
    return [BoostedTrees(features, base, trees) for base, trees in zip(bases, grown)]
