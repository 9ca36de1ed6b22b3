"""How far the distribution of each feature differs between two populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.ordered import running_totals


def distribution_gaps(before: DataFrame, after: DataFrame, features: Sequence[str]) -> DataFrame:
    """(position, feature, before_mean, after_mean, max_gap), one row per feature.

    ``max_gap`` is the largest difference, over all numbers x, between the shares of the two populations whose value
    is at most x (the two-sample Kolmogorov-Smirnov statistic). All features go through the same aggregates: rows
    become one count per feature and value, which are accumulated in value order. Null and NaN values are left out.
    """
    values = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                                F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("x")) for i, f in enumerate(features)])
    both = before.select(F.inline(values), F.lit(1).alias("a"), F.lit(0).alias("b")).union(
        after.select(F.inline(values), F.lit(0).alias("a"), F.lit(1).alias("b")))
    counts = both.where(F.col("x").isNotNull()).groupBy("position", "feature", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    groups = ["position", "feature"]
    totals = counts.groupBy(*groups).agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"),
        (F.sum(F.col("a") * F.col("x")) / F.sum("a")).alias("before_mean"),
        (F.sum(F.col("b") * F.col("x")) / F.sum("b")).alias("after_mean"))
    # One row per feature: a bounded broadcast.
    shares = running_totals(counts, groups, "x", ["a", "b"]).join(F.broadcast(totals), groups)
    gap = F.abs(F.col("cum_a") / F.col("n_a") - F.col("cum_b") / F.col("n_b"))
    return shares.groupBy(*groups, "before_mean", "after_mean").agg(F.max(gap).alias("max_gap"))
