"""Running totals in a global order, without sorting a whole table in one task.

A window with no partition key (or only a two-valued one, like a class label)
puts every row into one task. Instead the ordered values are cut into range
buckets at approximate quantiles; each bucket is totalled, the per-bucket
offsets (at most ``groups × buckets`` numbers) are joined back as a small
table, and the running sum runs inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bucket_bounds(df: DataFrame, groups: Sequence[str], order: str,
                   buckets: int) -> DataFrame:
    """Per group, ``buckets - 1`` approximate quantiles of ``order`` as cut points."""
    fracs = [i / buckets for i in range(1, buckets)]
    agg = F.percentile_approx(order, fracs, 10000).alias("_bounds")
    return df.groupBy(*groups).agg(agg) if groups else df.agg(agg)


def running_totals(df: DataFrame, groups: Sequence[str], order: str,
                   counts: Sequence[str], descending: bool = False,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows up to and including this one.

    ``df`` must hold one row per (groups, order) value, for instance the
    output of a ``groupBy(*groups, order)`` count. Rows are ordered by
    ``order`` ascending (or descending) within each group.
    """
    groups = list(groups)
    bounds = _bucket_bounds(df, groups, order, buckets)
    # Bucket index = number of cut points strictly below the value, so equal
    # values always share a bucket and buckets follow the value order.
    if groups:
        # At most one row of cut points per group: a bounded broadcast.
        with_b = df.join(F.broadcast(bounds), groups, "inner")
    else:
        cuts = bounds.first()["_bounds"] or []
        with_b = df.withColumn("_bounds", F.array(*[F.lit(x) for x in cuts]).cast(
            f"array<{dict(df.dtypes)[order]}>"))
    with_b = with_b.withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order)))).drop("_bounds")
    if descending:
        with_b = with_b.withColumn("_bucket", F.lit(buckets) - F.col("_bucket"))
    totals = with_b.groupBy(*groups, "_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in counts])
    # The totals table has at most groups × buckets rows; its prefix sums are
    # computed in one small window and joined back as a broadcast table.
    wt = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(wt), F.lit(0)).alias(f"_o_{c}") for c in counts])
    w = (Window.partitionBy(*groups, "_bucket")
         .orderBy(F.desc(order) if descending else F.asc(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = with_b.join(F.broadcast(offsets), [*groups, "_bucket"], "inner")
    out = out.select(
        *[c for c in with_b.columns if c != "_bucket"],
        *[(F.col(f"_o_{c}") + F.sum(c).over(w)).alias(f"cum_{c}") for c in counts])
    return out
