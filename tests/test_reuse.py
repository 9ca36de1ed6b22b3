"""Written results follow the inputs: reused while these stay the same, never stale or deleted."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimrisk.plans import preparation as P
from claimrisk.plans import training as TR
from claimrisk.sources.tables import EmptyInputError


@pytest.fixture
def own_copy(sf001):
    dst = tempfile.mkdtemp(prefix="reuse-src-")
    for name in ("providers", "scoring_providers", "beneficiaries", "inpatient_claims",
                 "outpatient_claims"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst


def _cut(folder: str, name: str, rows: int) -> None:
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pq.read_table(path).slice(0, rows), path)


def test_changed_inputs_change_the_matrix(spark, own_copy):
    first = P.build_training_matrix(spark, own_copy)
    total = first.agg(F.sum("OP_Claim_Count")).first()[0]
    _cut(own_copy, "outpatient_claims", 500)
    second = P.build_training_matrix(spark, own_copy)
    assert 0 < second.agg(F.sum("OP_Claim_Count")).first()[0] <= 500
    assert first.agg(F.sum("OP_Claim_Count")).first()[0] == total > 500


def test_emptied_input_is_refused(spark, own_copy):
    assert P.load_providers(spark, own_copy).count()
    _cut(own_copy, "providers", 0)
    with pytest.raises(EmptyInputError):
        P.load_providers(spark, own_copy)


def test_prediction_input_goes_where_the_caller_says(spark, own_copy):
    paths = [os.path.join(own_copy, "out", name, "input.csv") for name in "ab"]
    expected = P.build_scoring_matrix(spark, own_copy)
    for path in paths:
        got = P.write_prediction_input(spark, own_copy, path)
        assert os.listdir(path) and got.columns == expected.columns
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_saved_model_scores_without_labels(spark, own_copy):
    first = {r["Provider"]: r["Fraud_Probability"] for r in TR.score_new_providers(spark, own_copy).collect()}
    model = TR.weighted_model_dir(spark, own_copy)
    os.rename(os.path.join(own_copy, "providers.parquet"), os.path.join(own_copy, "labels-gone"))
    spark.conf.set(TR.MODEL_DIR_CONF, model)
    try:
        again = TR.score_new_providers(spark, own_copy).collect()
    finally:
        spark.conf.unset(TR.MODEL_DIR_CONF)
    assert {r["Provider"]: r["Fraud_Probability"] for r in again} == first


def test_provider_with_two_labels_is_explained_once(spark, own_copy):
    test = TR.split_matrix(spark, own_copy).where("split = 'test'").select("Provider").first()[0]
    path = os.path.join(own_copy, "providers.parquet")
    master = pq.read_table(path)
    flipped = ["No" if x == "Yes" else "Yes" for x in
               master.filter(pc.equal(master["Provider"], test))["PotentialFraud"].to_pylist()]
    twin = master.filter(pc.equal(master["Provider"], test)).set_column(
        master.schema.get_field_index("PotentialFraud"), "PotentialFraud", [flipped])
    import pyarrow as pa
    pq.write_table(pa.concat_tables([master, twin.cast(master.schema)]), path)
    split = TR.split_matrix(spark, own_copy).where("split = 'test'")
    explained = TR.explain_test_scores(spark, own_copy)
    assert explained.count() == split.select("Provider").distinct().count()
    train = TR.split_matrix(spark, own_copy).where("split = 'train'").count()
    assert 0 < train - TR.remove_training_outliers(spark, own_copy).count() <= max(1, train // 100)


def test_reports_and_curves_agree_with_the_comparison(spark, own_copy):
    best = {r["model"]: r for r in TR.compare_models(spark, own_copy).collect()}
    rows = TR.split_matrix(spark, own_copy).where("split = 'test'").count()
    reports = {(r["model"], r["row_label"]): r
               for r in TR.model_classification_reports(spark, own_copy).collect()}
    curves = TR.model_roc_and_pr_curves(spark, own_copy).collect()
    assert len(reports) == 5 * len(best)
    for name, row in best.items():
        classes = [reports[name, k] for k in "01"]
        assert sum(r["support"] for r in classes) == rows
        assert all(r["predicted_0"] + r["predicted_1"] == r["support"] for r in classes)
        assert reports[name, "accuracy"]["f1"] == pytest.approx(row["accuracy"])
        points = sorted((r for r in curves if r["model"] == name), key=lambda r: (r["tp"], r["fp"]))
        area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(points, points[1:]))
        assert area == pytest.approx(row["roc_auc"])
