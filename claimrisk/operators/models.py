"""Classifiers on the provider feature matrix.

Logistic regression and random forests are MLlib pipelines of a ``VectorAssembler`` (whose
``inputCols`` record the feature names in matrix order) and one classifier. Boosted trees come
from ``boosting``. Each optimiser step or tree level is a Spark job over the training rows, and
only model parameters reach the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators.boosting import BoostedTrees, Growth
from claimrisk.operators.scoring import class_one_probability

log = logging.getLogger("claimrisk")

FEATURES_COL = "features"
LABEL_COL = "_label"

#: Boosted trees that grow leaf by leaf, for weighted rows.
LEAFWISE = Growth()
#: Boosted trees with a least gain per split and shrunken leaves.
LEAST_GAIN = Growth(least_gain=0.05, l2=1.0, least_hessian=1.0, least_rows=1, most_leaves=32)
SEED = 42


ROWS_PER_PARTITION = 100_000


def _prepare(df: DataFrame, label: str) -> DataFrame:
    """Training rows with a double label, in partitions sized to the data, cached.

    Every optimiser step or tree level is a job over these rows, so a few
    thousand provider rows spread over hundreds of shuffle partitions would
    pay hundreds of tasks per step. Partitions hold about
    ``ROWS_PER_PARTITION`` rows, up to the cluster's default parallelism.
    """
    out = df.withColumn(LABEL_COL, F.col(label).cast("double"))
    rows = out.count()
    parallelism = out.sparkSession.sparkContext.defaultParallelism
    target = max(1, min(parallelism, math.ceil(rows / ROWS_PER_PARTITION)))
    if out.rdd.getNumPartitions() > target:
        out = out.coalesce(target)
    return out.cache()


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL,
                           handleInvalid="keep")


def fit_logistic(train: DataFrame, features: Sequence[str], label: str,
                 max_iter: int = 1000, c: float = 1.0) -> PipelineModel:
    """L2 logistic regression minimising total log-loss + |w|² / (2C); free intercept.

    MLlib minimises mean log-loss + regParam · |w|² / 2 on unstandardised
    features, so regParam = 1 / (C · n) gives the same optimum.
    """
    train = _prepare(train, label)
    n = train.count()
    lr = LogisticRegression(featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxIter=max_iter,
                            regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=1e-12,
                            family="binomial")
    model = Pipeline(stages=[_assembler(features), lr]).fit(train)
    summary = model.stages[-1].summary
    log.info("logistic regression converged after %d iterations", summary.totalIterations)
    train.unpersist()
    return model


def logistic_iterations(model: PipelineModel) -> int:
    return int(model.stages[-1].summary.totalIterations)


def coefficient_ranking(spark: SparkSession, model: PipelineModel,
                        features: Sequence[str]) -> DataFrame:
    """Feature, coefficient and its absolute value, largest first (intercept omitted)."""
    coef = model.stages[-1].coefficients.toArray()
    rows = [(i, f, float(w), abs(float(w))) for i, f in enumerate(features) for w in [coef[i]]]
    df = spark.createDataFrame(rows, "position int, Feature string, Coefficient double, "
                                     "abs_Coefficients double")
    return df.orderBy(F.desc("abs_Coefficients"), "position").drop("position")


def fit_random_forest(train: DataFrame, features: Sequence[str], label: str,
                      trees: int = 100, depth: int = 8, seed: int = SEED) -> PipelineModel:
    train = _prepare(train, label)
    rf = RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, numTrees=trees,
                                maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt",
                                maxBins=64)
    model = Pipeline(stages=[_assembler(features), rf]).fit(train)
    train.unpersist()
    return model


def score(model: PipelineModel | BoostedTrees, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``p`` (class-1 probability) and ``pred`` (1 when p exceeds the threshold)."""
    if isinstance(model, BoostedTrees):
        out = df.withColumn("p", model.probability(df.sparkSession))
    else:
        out = class_one_probability(model.transform(df))
        out = out.drop(FEATURES_COL, "rawPrediction", "probability", "prediction")
    return out.withColumn("pred", (F.col("p") > F.lit(threshold)).cast("int"))
