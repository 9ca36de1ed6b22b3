"""Reports on the deployed model and the split, recomputed in pandas from the tables they summarise."""

import pytest

from claimrisk.plans import audits
from claimrisk.plans import preparation as P
from claimrisk.plans import training as TR
from claimrisk.schema import FEATURE_NAMES


def test_reloaded_model_scores_exactly_alike(spark, sf001):
    rows = TR.save_and_reload_model(spark, sf001).collect()
    assert len(rows) == P.scoring_matrix(spark, sf001).count() > 0
    rounded = {r["Provider"]: r["Fraud_Probability"] for r in TR.score_new_providers(spark, sf001).collect()}
    for r in rows:
        assert r["Fraud_Probability"] == r["Reloaded_Probability"]
        assert r["predictions"] == r["reloaded_predictions"] == int(r["Fraud_Probability"] > 0.5)
        assert rounded[r["Provider"]] == pytest.approx(r["Fraud_Probability"], abs=0.00051)


def test_class_balance_counts_the_split(spark, sf001):
    split = TR.split_matrix(spark, sf001).toPandas()
    expected = split.groupby(["split", "PotentialFraud"]).size()
    got = TR.split_class_balance(spark, sf001).collect()
    assert {(r["split"], r["label"]): r["rows"] for r in got} == expected.to_dict()
    for r in got:
        assert r["share"] == pytest.approx(r["rows"] / expected[r["split"]].sum())


def test_both_matrices_have_the_same_features_in_order(spark, sf001):
    rows = audits.feature_parity_check(spark, sf001).orderBy("position").collect()
    assert [r["training_column"] for r in rows] == [r["scoring_column"] for r in rows] == list(FEATURE_NAMES)
    assert all(r["same"] for r in rows)


def test_feature_table_holds_every_provider_on_a_claim(spark, odd):
    seen = P.provider_patient_pairs(spark, odd).select("Provider").distinct()
    table = P.provider_feature_table(spark, odd)
    assert table.count() == seen.count() == table.join(seen, "Provider").count()
    listed = P.build_training_matrix(spark, odd).select("Provider", *FEATURE_NAMES).join(seen, "Provider", "left_semi")
    assert listed.exceptAll(listed.join(table, ["Provider"], "left_semi")).count() == 0
    assert listed.distinct().exceptAll(table.select("Provider", *FEATURE_NAMES)).count() == 0
