"""Joins on ranges of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def follow_within(first: DataFrame, second: DataFrame, keys: Sequence[str], end: str, start: str,
                  least: int, most: int) -> DataFrame:
    """Pairs of rows with equal ``keys`` where ``start`` lies ``least`` to ``most`` days after ``end``.

    Rows meet in windows of as many days as the range has, so those of one key that lie further apart are never
    compared. ``first`` has the column ``end`` and ``second`` has ``start``; other names must differ.
    """
    width = most - least + 1
    windows = F.array_distinct(F.array(*[F.floor((F.unix_date(end) + d) / width) for d in (least, most)]))
    left = first.withColumn("_window", F.explode(windows))
    right = second.withColumn("_window", F.floor(F.unix_date(start) / width))
    return left.join(right, [*keys, "_window"]).where(
        F.datediff(start, end).between(least, most)).drop("_window")


def merged_intervals(rows: DataFrame, keys: Sequence[str], start: str, end: str, step: int) -> DataFrame:
    """The days that intervals cover, as (keys, window, first, last), at most one row per covered stretch and window.

    Both ends count. Intervals are cut at windows of ``step`` days before they are merged, so that one with many
    intervals, or a very long one, is no single task's work. ``window`` is the number of days since 1970 div ``step``.
    """
    cut = rows.where(F.col(start) <= F.col(end)).select(
        *keys, F.unix_date(start).alias("_s"), F.unix_date(end).alias("_e")).distinct().withColumn(
        "window", F.explode(F.sequence(F.floor(F.col("_s") / step), F.floor(F.col("_e") / step))))
    parts = cut.select(*keys, "window", F.greatest("_s", F.col("window") * step).alias("_s"),
                       F.least("_e", F.col("window") * step + step - 1).alias("_e")).distinct()
    earlier = Window.partitionBy(*keys, "window").orderBy("_s", "_e")
    reach = F.max("_e").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("_s") > reach + 1, 1).otherwise(F.when(reach.isNull(), 1).otherwise(0))
    numbered = parts.withColumn("_new", fresh).withColumn("_part", F.sum("_new").over(
        earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "window", "_part").agg(
        F.date_from_unix_date(F.min("_s").cast("int")).alias("first"),
        F.date_from_unix_date(F.max("_e").cast("int")).alias("last")).drop("_part")
