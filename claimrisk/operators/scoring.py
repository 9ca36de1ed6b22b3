"""Scoring helpers: conform a matrix to a model, score, round, flag and rank.

All steps are narrow except the final ranking, which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own top ``k`` and only those
rows reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.columns import round_half_up
from claimrisk.schema import KEY


def align_features(df: DataFrame, feature_names: Sequence[str], key: str = KEY) -> DataFrame:
    """Key, then each feature in the given order as double; absent ones are 0.

    Columns outside the list are dropped; nulls already present are kept.
    """
    present = set(df.columns)
    cols = [F.col(key)]
    for name in feature_names:
        c = F.col(name) if name in present else F.lit(0)
        cols.append(c.cast("double").alias(name))
    return df.select(*cols)


def class_one_probability(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """Add ``p``, the class-1 probability read from an MLlib probability vector."""
    return scored.withColumn("p", vector_to_array(F.col(probability)).getItem(1))


def predictions_from_probability(df: DataFrame, p: str = "p", threshold: float = 0.5,
                                 key: str = KEY, keep: Sequence[str] = ()) -> DataFrame:
    """``predictions`` from the unrounded probability, then the rounded ``Fraud_Probability``."""
    return df.select(
        F.col(key), *keep,
        (F.col(p) > F.lit(threshold)).cast("int").alias("predictions"),
        round_half_up(F.col(p), 3).alias("Fraud_Probability"))


def flagged(df: DataFrame) -> DataFrame:
    """Rows predicted as fraud."""
    return df.where(F.col("predictions") == 1)


def top_ranked(df: DataFrame, k: int = 100, key: str = KEY,
               score: str = "Fraud_Probability") -> DataFrame:
    """The ``k`` highest-scoring rows, ties broken by key, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` becomes a per-task top-k; the rank is numbered
    over those at most ``k`` rows only.
    """
    top = df.orderBy(F.desc(score), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(score), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col(key), F.col(score))
