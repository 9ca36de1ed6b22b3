"""Seeded stratified train/test split and class weights.

Membership comes from a hash of ``seed:key``, so it repeats for the same input
and seed whatever the partitioning. The test set has exactly
``ceil(fraction · n)`` rows, shared among classes by largest remainder.
Ranking the hashes uses range buckets (the first three hex digits of the
hash) so no window sorts a whole class in one task: each bucket is numbered
on its own and offset by the (bounded) bucket totals of its class.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_DIGITS = 3  # 16^3 = 4096 buckets per class


def split_quotas(class_counts: Mapping[object, int], fraction: float) -> dict[object, int]:
    """Test rows per class: floor of the proportional share, remainders to the largest."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    frac = Fraction(str(fraction))
    total = math.ceil(frac * n)
    shares = {c: Fraction(total * k, n) for c, k in class_counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(shares[c] - quotas[c]), -class_counts[c], str(c)))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def hash_rank_key(key: str, seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def _class_ranks(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Add ``_rank``: a row's place from 1 within its class, in the order of its seeded hash."""
    ranked = df.withColumn("_h", hash_rank_key(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, HASH_BUCKET_DIGITS), 16, 10).cast("int"))
    # Per (class, bucket) totals: at most classes × 4096 rows.
    totals = ranked.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_t"))
    wt = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(label, "_b", F.coalesce(F.sum("_t").over(wt), F.lit(0)).alias("_o"))
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (ranked.join(F.broadcast(offsets), [label, "_b"], "inner")
            .withColumn("_rank", F.col("_o") + F.row_number().over(w)).drop("_h", "_b", "_o"))


def stratified_split(df: DataFrame, label: str, key: str, fraction: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for the hash-first ``quota`` rows of each class, else 'train'."""
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota_col = F.lit(0)
    for c, q in split_quotas(counts, fraction).items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        quota_col = F.when(cond, F.lit(q)).otherwise(quota_col)
    return _class_ranks(df, label, key, seed).withColumn(
        split_col, F.when(F.col("_rank") <= quota_col, F.lit("test")).otherwise(F.lit("train"))).drop("_rank")


def stratified_folds(df: DataFrame, label: str, key: str, folds: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` 1 to ``folds``; each class's numbers of rows differ by at most one between folds."""
    return _class_ranks(df, label, key, seed).withColumn(
        fold_col, ((F.col("_rank") - 1) % folds + 1).cast("int")).drop("_rank")


def class_weights(df: DataFrame, label: str, weights: Mapping[int, float],
                  weight_col: str = "weight") -> DataFrame:
    """Attach a per-row training weight by class."""
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col(label) == c, F.lit(float(w))).otherwise(expr)
    return df.withColumn(weight_col, expr.cast("double"))
