"""Model jobs: split, train, evaluate, save, score, rank and explain providers.

The split labelled matrix and every fitted model are produced once per
application and dataset: the split is written as a table under the work
folder and models are saved there, so the jobs that share them (metrics,
scoring, explanations, the model comparison) neither refit nor recompute.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators import explain as X
from claimrisk.operators import metrics as M
from claimrisk.operators import models as MD
from claimrisk.operators import outliers as O
from claimrisk.operators import scaling as S
from claimrisk.operators import scoring as SC
from claimrisk.operators import treeshap as TS
from claimrisk.operators.boosting import BoostedTrees, Growth, fit_boosted_trees
from claimrisk.operators.split import class_weights, stratified_split
from claimrisk.plans import preparation as P
from claimrisk.schema import FEATURE_NAMES, KEY, LABEL
from claimrisk.sources import tables as T

log = logging.getLogger("claimrisk")

CLASS_WEIGHTS = {0: 0.1, 1: 0.9}
METRIC_COLUMNS = ("model", "split", "metric", "value")

_MODELS: dict[tuple[str, str, str], object] = {}


def _dir(spark: SparkSession, source_dir: str) -> str:
    return T.dataset_dir(spark, source_dir)


def saved_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline and use the reloaded copy, which carries no training summary.

    A model still holding its training summary references the session that
    produced it and cannot be shipped to tasks; the saved copy can.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _cached(spark: SparkSession, source_dir: str, name: str, build):
    key = (spark.sparkContext.applicationId, _dir(spark, source_dir), name)
    if key not in _MODELS:
        _MODELS[key] = build()
    return _MODELS[key]


def split_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled matrix with a seeded stratified 80/20 ``split`` column, written once."""
    path = f"{_dir(spark, source_dir)}/split_matrix"
    return T.materialize(spark, path, lambda: stratified_split(
        P.labelled_matrix(spark, source_dir), LABEL, KEY, 0.2, 42))


def stratified_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider, label and split of every labelled provider."""
    return split_matrix(spark, source_dir).select(KEY, LABEL, "split")


def _train(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_matrix(spark, source_dir).where(F.col("split") == "train")


def _report(model_name: str, scored: DataFrame) -> DataFrame:
    m = M.binary_metrics(scored, LABEL, "pred", "p", ["split"])
    return m.select(F.lit(model_name).alias("model"), "split", "metric", "value")


# ------------------------------------------------------------ outliers


def _isolation_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider, label and anomaly score per training row, written once."""
    def build() -> DataFrame:
        train = _train(spark, source_dir)
        cols = list(FEATURE_NAMES) + [LABEL]
        forest, psi = O.fit_isolation_forest(train, cols, KEY, trees=100, sample_size=256,
                                             seed=42)
        return O.isolation_scores(train, forest, psi, cols, KEY, keep=[LABEL])
    return T.materialize(spark, f"{_dir(spark, source_dir)}/isolation_scores", build)


def isolation_forest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomaly score of each training row from a forest over features and label."""
    return _isolation_scores(spark, source_dir).select(KEY, "score")


def remove_training_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows left after dropping the 0.5% most anomalous.

    A provider with two labels has a row and a score for each.
    """
    return O.remove_outliers(_isolation_scores(spark, source_dir), 0.005).select(KEY, LABEL)


# ------------------------------------------------------------ logistic


def _logistic(spark: SparkSession, source_dir: str):
    def build() -> DataFrame:
        split = split_matrix(spark, source_dir)
        kept = remove_training_outliers(spark, source_dir)
        train = split.where(F.col("split") == "train").join(kept, [KEY, LABEL], "left_semi")
        bounds = S.minmax_fit(train, FEATURE_NAMES)
        test = split.where(F.col("split") == "test")
        scaled_train = S.minmax_apply(train, bounds)
        fitted = MD.fit_logistic(scaled_train, FEATURE_NAMES, LABEL)
        iterations = MD.logistic_iterations(fitted)
        log.info("logistic model: %d iterations", iterations)
        out = _dir(spark, source_dir)
        model = saved_model(fitted, f"{out}/models/logistic")
        MD.coefficient_ranking(spark, model, FEATURE_NAMES).write.mode("overwrite").parquet(
            f"{out}/logistic_coefficients")
        spark.createDataFrame([(iterations,)], "iterations int").write.mode("overwrite").parquet(
            f"{out}/logistic_fit")
        scored = MD.score(model, scaled_train.unionByName(S.minmax_apply(test, bounds)))
        return scored.select(KEY, LABEL, "split", "p", "pred")
    return T.materialize(spark, f"{_dir(spark, source_dir)}/scores_logistic", build)


def train_logistic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split, drop outliers, scale, fit L2 logistic regression; metrics per split."""
    return _report("logistic", _logistic(spark, source_dir))


# ------------------------------------------------------------ boosted trees


def weighted_model_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{_dir(spark, source_dir)}/models/weighted_boosted"


def _fit_boosted(spark: SparkSession, source_dir: str, how: Growth) -> BoostedTrees:
    train = class_weights(_train(spark, source_dir), LABEL, CLASS_WEIGHTS, "weight")
    return fit_boosted_trees(train, FEATURE_NAMES, LABEL, [how])[0]


def weighted_boosted_model(spark: SparkSession, source_dir: str) -> BoostedTrees:
    """The deployed model: class-weighted boosted trees, saved under the work folder.

    Once saved, any application loads it instead of fitting it again.
    """
    def build():
        path = weighted_model_dir(spark, source_dir)
        if T.is_complete(spark, path):
            return BoostedTrees.load(spark, path)
        model = _fit_boosted(spark, source_dir, replace(MD.LEAFWISE, weight="weight"))
        model.save(spark, path)
        return model
    return _cached(spark, source_dir, "weighted_boosted", build)


def _scores(spark: SparkSession, source_dir: str, name: str, model_fn) -> DataFrame:
    return T.materialize(
        spark, f"{_dir(spark, source_dir)}/scores_{name}",
        lambda: MD.score(model_fn(spark, source_dir), split_matrix(spark, source_dir))
        .select(KEY, LABEL, "split", "p", "pred"))


def train_weighted_boosted_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-weighted boosted trees on unscaled features; metrics per split; model saved."""
    return _report("weighted_boosted",
                   _scores(spark, source_dir, "weighted_boosted", weighted_boosted_model))


def unweighted_boosted_model(spark: SparkSession, source_dir: str) -> BoostedTrees:
    return _cached(spark, source_dir, "unweighted_boosted", lambda: _fit_boosted(
        spark, source_dir, MD.LEAFWISE))


def min_gain_boosted_model(spark: SparkSession, source_dir: str) -> BoostedTrees:
    return _cached(spark, source_dir, "min_gain_boosted", lambda: _fit_boosted(
        spark, source_dir, MD.LEAST_GAIN))


def train_min_gain_boosted_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted boosted trees with a minimum gain per split; metrics per split."""
    return _report("min_gain_boosted",
                   _scores(spark, source_dir, "min_gain_boosted", min_gain_boosted_model))


def random_forest_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    return _cached(spark, source_dir, "random_forest", lambda: saved_model(
        MD.fit_random_forest(_train(spark, source_dir), FEATURE_NAMES, LABEL),
        f"{_dir(spark, source_dir)}/models/random_forest"))


def train_random_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest on unscaled features; metrics per split."""
    return _report("random_forest",
                   _scores(spark, source_dir, "random_forest", random_forest_model))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test metrics and overfit gap of the four classifiers, side by side."""
    reports = [train_logistic_model(spark, source_dir),
               train_weighted_boosted_model(spark, source_dir),
               train_min_gain_boosted_model(spark, source_dir),
               train_random_forest_model(spark, source_dir)]
    long = reports[0]
    for r in reports[1:]:
        long = long.unionByName(r)
    metrics = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]
    wide = long.where(F.col("split") == "test").groupBy("model").pivot("metric", metrics).agg(
        F.first("value"))
    acc = long.where(F.col("metric") == "accuracy").groupBy("model").agg(
        ((F.first(F.when(F.col("split") == "train", F.col("value")), ignorenulls=True)
          - F.first(F.when(F.col("split") == "test", F.col("value")), ignorenulls=True)) * 100)
        .alias("overfit_gap"))
    return wide.join(acc, "model").select("model", *metrics, "overfit_gap")


def _test_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows scored by each of the four classifiers."""
    scored = {"logistic": _logistic(spark, source_dir)}
    for name, fit in (("weighted_boosted", weighted_boosted_model),
                      ("min_gain_boosted", min_gain_boosted_model),
                      ("random_forest", random_forest_model)):
        scored[name] = _scores(spark, source_dir, name, fit)
    parts = [df.where(F.col("split") == "test").select(F.lit(name).alias("model"), LABEL, "p", "pred")
             for name, df in scored.items()]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def model_classification_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classification report and confusion matrix of each fitted classifier on the test split."""
    scored = _test_scores(spark, source_dir)
    predicted = scored.groupBy("model", F.col(LABEL).cast("string").alias("row_label")).agg(
        F.count_if(F.col("pred") == 0).alias("predicted_0"),
        F.count_if(F.col("pred") == 1).alias("predicted_1"))
    out = None
    for name in ("logistic", "weighted_boosted", "min_gain_boosted", "random_forest"):
        report = M.classification_report(scored.where(F.col("model") == name), LABEL, "pred")
        report = report.select(F.lit(name).alias("model"), "*")
        out = report if out is None else out.union(report)
    own = F.col("row_label").isin("0", "1")
    return (out.join(F.broadcast(predicted), ["model", "row_label"], "left")
            .select("model", "row_label",
                    *[F.when(own, F.coalesce(c, F.lit(0))).alias(c)
                      for c in ("predicted_0", "predicted_1")],
                    "precision", "recall", "f1", "support"))


def model_roc_and_pr_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both curves of each fitted classifier on the test split, a row per distinct probability."""
    points = M.roc_curve(_test_scores(spark, source_dir), LABEL, "p", ["model"])
    tp, fp = F.col("tp"), F.col("fp")
    precision = F.when(F.col("threshold").isNull(), F.lit(1.0)).when(tp + fp > 0, tp / (tp + fp))
    return points.select("model", "threshold", "tp", "fp", "fpr", "tpr",
                         precision.alias("precision"))


# ------------------------------------------------------------ scoring


MODEL_DIR_CONF = "claimrisk.model.dir"


def load_deployed_model(spark: SparkSession, source_dir: str) -> tuple[BoostedTrees, str]:
    """The saved deployed model and its path.

    With ``claimrisk.model.dir`` set, that is the model saved there, and no labelled
    data is needed. Otherwise it is the one of this dataset, trained if nobody did so yet.
    """
    path = spark.conf.get(MODEL_DIR_CONF, None)
    if not path:
        weighted_boosted_model(spark, source_dir)
        path = weighted_model_dir(spark, source_dir)
    return BoostedTrees.load(spark, path), path


def _deployed_dir(spark: SparkSession, source_dir: str, model_path: str) -> str:
    """Folder for what a deployed model says about this dataset."""
    return f"{_dir(spark, source_dir)}/by-model-{hashlib.md5(model_path.encode()).hexdigest()[:10]}"


def save_and_reload_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the scoring matrix with the fitted model and with a copy reloaded in a new session."""
    model = weighted_boosted_model(spark, source_dir)
    path = f"{_dir(spark, source_dir)}/models/weighted_boosted_copy"
    model.save(spark, path)
    reloaded = BoostedTrees.load(spark.newSession(), path)
    features = reloaded.features
    if features != list(FEATURE_NAMES):
        raise ValueError("reloaded model lost the feature order")
    aligned = SC.align_features(P.scoring_matrix(spark, source_dir), features)
    first = MD.score(model, aligned).withColumnsRenamed({"p": "Fraud_Probability",
                                                        "pred": "predictions"})
    both = MD.score(reloaded, first).withColumnsRenamed({"p": "Reloaded_Probability",
                                                         "pred": "reloaded_predictions"})
    return both.select(KEY, "Fraud_Probability", "Reloaded_Probability",
                       F.col("predictions").cast("int"),
                       F.col("reloaded_predictions").cast("int"))


def score_new_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and rounded fraud probability of every unlabelled provider; scores written."""
    model, path = load_deployed_model(spark, source_dir)

    def build() -> DataFrame:
        aligned = SC.align_features(P.scoring_matrix(spark, source_dir), model.features)
        return SC.predictions_from_probability(MD.score(model, aligned), "p")
    return T.materialize(
        spark, f"{_deployed_dir(spark, source_dir, path)}/provider_scores", build)


def rank_suspicious_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most suspicious flagged providers by rounded probability, ties by id."""
    flagged = SC.flagged(score_new_providers(spark, source_dir)).select(
        KEY, "Fraud_Probability").distinct()
    return SC.top_ranked(flagged, 100)


def _explained(spark: SparkSession, source_dir: str) -> tuple[DataFrame, float]:
    """The explanations of the test split and the base value, written once per model."""
    model, path = load_deployed_model(spark, source_dir)
    features = model.features
    dest = f"{_deployed_dir(spark, source_dir, path)}/explanations"

    def build() -> DataFrame:
        # The features depend on the provider alone: one with two labels is explained once.
        test = (split_matrix(spark, source_dir).where(F.col("split") == "test")
                .dropDuplicates([KEY]))
        aligned = SC.align_features(test, features)
        scored = MD.score(model, aligned).withColumnRenamed("p", "predicted_fraud_prob")
        shap, base = TS.shap_table(spark, model, scored, KEY, keep=["predicted_fraud_prob"])
        log.info("attribution base value (log-odds): %.6f", base)
        spark.createDataFrame([(float(base),)], "base_value double").write.mode(
            "overwrite").parquet(f"{dest}_base")
        return (shap.withColumn("top_reason", X.top_reason_column(features))
                .select(KEY, *X.attribution_columns(features), "predicted_fraud_prob",
                        "top_reason"))
    table = T.materialize(spark, dest, build)
    return table, float(spark.read.parquet(f"{dest}_base").head()["base_value"])


def explain_test_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact tree attributions of the deployed model on the test split, with the top reason."""
    return _explained(spark, source_dir)[0]


# ------------------------------------------------------ model explanations


def model_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute attribution per feature of the deployed model on test providers; top 15."""
    table, _ = _explained(spark, source_dir)
    return X.importance(table, FEATURE_NAMES, 15)


def model_top_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each feature is the deployed model's top reason across test providers."""
    table, _ = _explained(spark, source_dir)
    return X.reason_counts(table.select(KEY, "top_reason"))


def model_score_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per test provider: the nine largest attributions from the base log-odds, then the rest."""
    table, base = _explained(spark, source_dir)
    return X.waterfall(table, FEATURE_NAMES, base, top=9)


# ------------------------------------------------------------ row counts


def split_class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and share per fraud class within each split."""
    split = split_matrix(spark, source_dir)
    counts = split.groupBy("split", F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("split").agg(F.sum("rows").alias("_all"))
    # Two splits × two classes: small tables on both sides.
    return (counts.join(F.broadcast(totals), "split")
            .select("split", "label", "rows", (F.col("rows") / F.col("_all")).alias("share"))
            .orderBy("split", F.desc("rows")))


def training_set_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each preparation step: master, matrix, distinct, labelled, splits, kept."""
    master = T.read_raw(spark, source_dir, "providers")
    matrix = P.training_matrix(spark, source_dir)
    split = split_matrix(spark, source_dir)
    kept = remove_training_outliers(spark, source_dir)
    steps = [
        ("master", master.agg(F.count(F.lit(1)).alias("rows"))),
        ("matrix", matrix.agg(F.count(F.lit(1)).alias("rows"))),
        ("matrix_distinct", matrix.distinct().agg(F.count(F.lit(1)).alias("rows"))),
        ("labelled", split.agg(F.count(F.lit(1)).alias("rows"))),
        ("train", split.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("rows"))),
        ("test", split.where(F.col("split") == "test").agg(F.count(F.lit(1)).alias("rows"))),
        ("train_after_outliers", kept.agg(F.count(F.lit(1)).alias("rows"))),
    ]
    out = None
    for i, (name, df) in enumerate(steps):
        part = df.select(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), "rows",
                         F.lit(len(FEATURE_NAMES)).alias("features"))
        out = part if out is None else out.unionByName(part)
    return out


def investigation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ranked suspicious providers with the deployed model's top reason and headline features.

    Attributions are computed only for the ranked providers (at most 100 rows),
    so the report costs no more than the ranking itself.
    """
    model, _ = load_deployed_model(spark, source_dir)
    features = model.features
    ranked = rank_suspicious_providers(spark, source_dir)
    matrix = (P.scoring_matrix(spark, source_dir).distinct()
              .join(F.broadcast(ranked.select(KEY)), KEY, "left_semi"))
    shap, _ = TS.shap_table(spark, model, SC.align_features(matrix, features), KEY)
    reasons = shap.select(KEY, X.top_reason_column(features).alias("top_reason"))
    headline = matrix.select(KEY, "IP_Claim_Count", "OP_Claim_Count",
                             "Avg_IP_InscClaimAmtReimbursed", "Total_Beneficiaries")
    return (F.broadcast(ranked).join(reasons, KEY, "left").join(headline, KEY, "left")
            .select("rank", KEY, "Fraud_Probability", "top_reason", "IP_Claim_Count",
                    "OP_Claim_Count", "Avg_IP_InscClaimAmtReimbursed", "Total_Beneficiaries")
            .orderBy("rank"))
