"""Binary classification metrics over any table of labels, predictions and scores.

Counts come from single aggregates; curves come from per-distinct-score counts
accumulated in score order (``functions.ordered.running_totals``), so neither
a confusion matrix nor a curve needs a single-task sort of the scored table.
A curve point's predecessor is its running total minus its own counts, so the
trapezoid areas need no ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.ordered import running_totals
from claimrisk.operators.quality import one_row_join


def _div0(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def _counts(df: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
            F.count_if((y == 0) & (p == 0)).alias("tn")]
    return df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (actual, predicted) over the 2 × 2 class grid, zero counts included."""
    c = _counts(df, label, prediction)
    return c.selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, rows)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
             F.col("rows").cast("bigint"))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    c = _counts(df, label, prediction)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1 = _div0(2 * p1 * r1, p1 + r1)
    f0 = _div0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        _div0(tp + tn, n).alias("acc"), n.alias("n"))
    return wide.selectExpr(
        "stack(5, "
        "'0', p0, r0, f0, s0, "
        "'1', p1, r1, f1, s1, "
        "'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n, "
        "'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, "
        "'weighted avg', "
        "CASE WHEN n = 0 THEN 0D ELSE (p0 * s0 + p1 * s1) / n END, "
        "CASE WHEN n = 0 THEN 0D ELSE (r0 * s0 + r1 * s1) / n END, "
        "CASE WHEN n = 0 THEN 0D ELSE (f0 * s0 + f1 * s1) / n END, n"
        ") AS (row_label, precision, recall, f1, support)"
    ).select("row_label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def accuracy_by_split(df: DataFrame, split: str, label: str, prediction: str) -> DataFrame:
    """Share of correct predictions per split."""
    return df.groupBy(split).agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def overfit_gap(df: DataFrame, split: str, label: str, prediction: str) -> DataFrame:
    """Train and test accuracy and (train − test) × 100, in one row."""
    ok = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(
        F.avg(F.when(F.col(split) == "train", ok)).alias("train_accuracy"),
        F.avg(F.when(F.col(split) == "test", ok)).alias("test_accuracy"),
    ).withColumn("gap", (F.col("train_accuracy") - F.col("test_accuracy")) * 100)


def _score_counts(df: DataFrame, label: str, score: str, groups: Sequence[str]) -> DataFrame:
    """Positives and negatives per distinct score, with running totals by descending score."""
    per_score = df.groupBy(*groups, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))
    cum = running_totals(per_score, groups, "threshold", ["pos", "neg"], descending=True)
    totals = per_score.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if groups:
        # One row per group: a bounded broadcast.
        return cum.join(F.broadcast(totals), list(groups))
    return one_row_join(cum, totals)


def roc_curve(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """False and true positive rates at every distinct threshold, plus the (0, 0) start."""
    groups = list(groups)
    c = _score_counts(df, label, score, groups)
    points = c.select(
        *groups, F.col("threshold").cast("double"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"))
    starts = df.select(*groups).distinct() if groups else df.sparkSession.range(1).select()
    start = starts.select(*groups, F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
                          F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"))
    return start.unionByName(points)


def roc_auc(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve; tied scores count half; null without both classes.

    Each trapezoid is neg_t · (tp_t + tp_prev) / (2 · P · N); the numerators are
    integers, so they are summed exactly and divided once, which makes the area
    independent of summation order.
    """
    groups = list(groups)
    c = _score_counts(df, label, score, groups)
    prev_pos = F.col("cum_pos") - F.col("pos")
    twice = F.col("neg").cast("decimal(38,0)") * (F.col("cum_pos") + prev_pos)
    agg = [F.sum(twice).alias("_num"), F.first("P").alias("_P"), F.first("N").alias("_N")]
    sums = c.groupBy(*groups).agg(*agg) if groups else c.agg(*agg)
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    area = F.when(both, F.col("_num").cast("double")
                  / (F.lit(2.0) * F.col("_P").cast("double") * F.col("_N").cast("double")))
    return sums.select(*groups, area.alias("roc_auc"))


def _pr_points(df: DataFrame, label: str, score: str, groups: Sequence[str]) -> DataFrame:
    c = _score_counts(df, label, score, groups)
    prev_tp = F.col("cum_pos") - F.col("pos")
    prev_fp = F.col("cum_neg") - F.col("neg")
    kept = c.where(prev_tp < F.col("P"))  # stop at the first threshold reaching recall 1
    return kept.select(
        *groups, F.col("threshold").cast("double"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.col("P")).alias("recall"),
        F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(F.lit(1.0))
        .alias("_prev_precision"),
        (prev_tp / F.col("P")).alias("_prev_recall"))


def pr_curve(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at each threshold down to full recall, plus (recall 0, precision 1)."""
    groups = list(groups)
    pts = _pr_points(df, label, score, groups).drop("_prev_precision", "_prev_recall")
    starts = df.select(*groups).distinct() if groups else df.sparkSession.range(1).select()
    end = starts.select(*groups, F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return end.unionByName(pts)


def pr_auc(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the precision-recall curve (not average precision)."""
    groups = list(groups)
    pts = _pr_points(df, label, score, groups)
    area = ((F.col("recall") - F.col("_prev_recall"))
            * (F.col("precision") + F.col("_prev_precision")) / 2)
    agg = [F.sum(area).alias("pr_auc")]
    out = pts.groupBy(*groups).agg(*agg) if groups else pts.agg(*agg)
    return out


def binary_metrics(df: DataFrame, label: str, prediction: str, score: str,
                   groups: Sequence[str]) -> DataFrame:
    """Long table (groups…, metric, value): accuracy, precision, recall, f1, roc_auc, pr_auc."""
    groups = list(groups)
    c = _counts(df, label, prediction, groups)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    basic = c.select(*groups, _div0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                     p1.alias("precision"), r1.alias("recall"),
                     _div0(2 * p1 * r1, p1 + r1).alias("f1"))
    wide = (basic.join(roc_auc(df, label, score, groups), groups, "left")
            .join(pr_auc(df, label, score, groups), groups, "left"))
    names = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in names)
    return wide.selectExpr(*groups, f"stack({len(names)}, {stack}) AS (metric, value)")
