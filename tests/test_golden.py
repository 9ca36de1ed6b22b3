"""A hand-worked feature matrix and the edge cases of cleaning and aggregation.

All rows here are made up for the test: three providers, six claims and
two patients whose expected features were worked out by hand.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimrisk.operators import clean as C
from claimrisk.operators import metrics as M
from claimrisk.operators import scoring as SC
from claimrisk.plans import preparation as P
from claimrisk.schema import (
    BENEFICIARY_COLUMNS,
    CHRONIC_FLAGS,
    FEATURE_NAMES,
    INPATIENT_COLUMNS,
    OUTPATIENT_COLUMNS,
)
from claimrisk.sources import tables as T


def _frame(spark, columns, rows):
    names = [c for c, _ in columns]
    full = [tuple(r.get(c) for c in names) for r in rows]
    schema = ", ".join(f"{c} {t}" for c, t in columns)
    return spark.createDataFrame(full, schema)


def _claim(claim, provider, bene, paid, deductible, start, end, diagnoses, procedures,
           admit=None, discharge=None):
    row = {"ClaimID": claim, "Provider": provider, "BeneID": bene,
           "InscClaimAmtReimbursed": paid, "DeductibleAmtPaid": deductible,
           "ClaimStartDt": start, "ClaimEndDt": end,
           "AdmissionDt": admit, "DischargeDt": discharge}
    for i, d in enumerate(diagnoses, 1):
        row[f"ClmDiagnosisCode_{i}"] = d
    for i, p in enumerate(procedures, 1):
        row[f"ClmProcedureCode_{i}"] = p
    return row


@pytest.fixture(scope="module")
def golden_dir(spark):
    d = tempfile.mkdtemp(prefix="golden-")
    providers = spark.createDataFrame(
        [("PRV1", "Yes"), ("PRV2", "No"), ("PRV3", "No")], "Provider string, PotentialFraud string")
    ip = _frame(spark, INPATIENT_COLUMNS, [
        _claim("C1", "PRV1", "B1", 100.0, 10.0, "2009-01-01", "2009-01-06", ["A", "A"], ["X"],
               "2009-01-01", "2009-01-06"),
        _claim("C2", "PRV1", "B1", 300.0, None, "2009-02-01", "bad", ["B"], [],
               "2009-02-01", "2009-02-03"),
        _claim("C3", "PRV9", "B2", 999.0, 1.0, "2009-02-01", "2009-02-02", ["A"], [],
               "2009-02-01", "2009-02-02"),
    ])
    op = _frame(spark, OUTPATIENT_COLUMNS, [
        _claim("C4", "PRV1", "B2", 40.0, 0.0, "2009-03-01", "2009-03-01", ["A"], []),
        _claim("C5", "PRV1", "B1", 60.0, 20.0, "2009-03-05", "2009-03-07", ["B"], []),
        _claim("C6", "PRV2", "B7", 10.0, 0.0, "2009-04-02", "2009-04-01", [], []),
    ])

    def bene(bid, renal, alz, a, b, amounts):
        row = {"BeneID": bid, "RenalDiseaseIndicator": renal, "NoOfMonths_PartACov": a,
               "NoOfMonths_PartBCov": b}
        for c in CHRONIC_FLAGS:
            row[c] = 1
        row["ChronicCond_Alzheimer"] = alz
        for c, v in zip(("IPAnnualReimbursementAmt", "IPAnnualDeductibleAmt",
                         "OPAnnualReimbursementAmt", "OPAnnualDeductibleAmt"), amounts):
            row[c] = v
        return row

    benf = _frame(spark, BENEFICIARY_COLUMNS, [
        bene("B1", "Y", 2, 12, 12, (1000.0, 100.0, 200.0, 20.0)),
        bene("B2", "0", 2, 6, 12, (0.0, 0.0, 400.0, 40.0)),
    ])
    for name, df in (("providers", providers), ("inpatient_claims", ip),
                     ("outpatient_claims", op), ("beneficiaries", benf),
                     ("scoring_providers", providers.select("Provider"))):
        df.coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


EXPECTED = {
    "PRV1": [2, 1, 200, 10, 2, 5, 1, 0] + [2, 2, 50, 10, 0, 1, 0] + [2, 1, 2] + [0] * 10
    + [6, 12, 500, 50, 300, 30],
    "PRV2": [0] * 8 + [1, 1, 10, 0, -1, 0, 0] + [1, 0, 0] + [0] * 10 + [0] * 6,
    "PRV3": [0] * 34,
}


def test_golden_matrix(spark, golden_dir):
    rows = {r["Provider"]: r for r in P.build_training_matrix(spark, golden_dir).collect()}
    assert set(rows) == set(EXPECTED)
    for provider, expected in EXPECTED.items():
        got = [rows[provider][f] for f in FEATURE_NAMES]
        assert got == pytest.approx(expected), provider
    assert rows["PRV1"]["PotentialFraud"] == 1 and rows["PRV2"]["PotentialFraud"] == 0


def test_matrix_checks_are_clean(spark, golden_dir):
    r = P.feature_matrix_checks(spark, golden_dir).head()
    assert (r.master_rows, r.matrix_rows, r.null_feature_cells, r.benf_violations) == (3, 3, 0, 0)


def test_empty_input_is_refused(spark, tmp_path):
    empty = spark.createDataFrame([], "Provider string, PotentialFraud string")
    empty.write.parquet(str(tmp_path / "providers.parquet"))
    with pytest.raises(ValueError, match="providers"):
        P.load_providers(spark, str(tmp_path))


def test_na_slot_is_not_counted(spark):
    df = _frame(spark, OUTPATIENT_COLUMNS, [
        _claim("C1", "P", "B", 1.0, 0.0, "2009-01-01", "2009-01-02", ["A", "NA", "", "x"], [])])
    r = C.clean_outpatient(df).head()
    assert r.OP_Unique_Disease_Count == 2


def test_chronic_flag_three_kept_or_nulled(spark):
    df = _frame(spark, BENEFICIARY_COLUMNS, [{"BeneID": "B", "ChronicCond_Cancer": 3,
                                              "RenalDiseaseIndicator": " Y"}])
    keep = C.clean_beneficiaries(df, "keep").head()
    strict = C.clean_beneficiaries(df, "null").head()
    assert keep.ChronicCond_Cancer == 3 and strict.ChronicCond_Cancer is None
    assert keep.RenalDiseaseIndicator is None


def test_invalid_calendar_dates_are_null(spark):
    df = _frame(spark, OUTPATIENT_COLUMNS, [
        _claim(f"C{i}", "P", "B", 1.0, 0.0, "2009-01-01", end, [], [])
        for i, end in enumerate(["2009-02-30", "20090615", "31/12/2009", "0000-00-00", "2009-1-5",
                                 "2009-03-01"])])
    days = [r.OP_Claim_Days for r in C.clean_outpatient(df).orderBy("OP_ClaimID").collect()]
    assert days == [None, None, None, None, None, 59]


def test_nan_amount_is_skipped_in_mean(spark, golden_dir):
    df = _frame(spark, OUTPATIENT_COLUMNS, [
        _claim("C1", "P", "B", 1.0, 0.0, None, None, [], []),
        _claim("C2", "P", "B", float("nan"), 0.0, None, None, [], [])])
    master = spark.createDataFrame([("P",)], "Provider string")
    from claimrisk.operators.features import outpatient_features
    r = outpatient_features(master, C.clean_outpatient(df)).head()
    assert r.Avg_OP_InscClaimAmtReimbursed == 1.0


def test_repeated_beneficiary_counts_twice(spark):
    from claimrisk.operators.features import beneficiary_features
    pairs = spark.createDataFrame([("P", "B")], "Provider string, BeneID string")
    benf = _frame(spark, BENEFICIARY_COLUMNS, [{"BeneID": "B", "ChronicCond_Cancer": 2},
                                               {"BeneID": "B", "ChronicCond_Cancer": 2}])
    r = beneficiary_features(pairs, C.clean_beneficiaries(benf)).head()
    assert r.Total_Beneficiaries == 2 and r.Cancer_Count == 2


def test_align_supplies_missing_and_drops_extra(spark):
    df = spark.createDataFrame([("P", 1, 5)], "Provider string, a int, extra int")
    out = SC.align_features(df, ["b", "a"])
    assert out.columns == ["Provider", "b", "a"]
    assert tuple(out.head()) == ("P", 0.0, 1.0)


def test_curve_areas_on_small_example(spark):
    df = spark.createDataFrame([(0.9, 1), (0.9, 0), (0.6, 1), (0.3, 0)], "p double, y int")
    assert M.roc_auc(df, "y", "p").head()[0] == pytest.approx(0.625)
    assert M.pr_auc(df, "y", "p").head()[0] == pytest.approx(2 / 3)


def test_csv_round_trip_binds_by_name(spark, tmp_path):
    df = spark.createDataFrame([("a,\"b\"\nc", 1, 0.1 + 0.2), (None, None, None)],
                               "Provider string, PotentialFraud int, x double")
    path = str(tmp_path / "out")
    T.write_csv(df.select("x", "PotentialFraud", "Provider"), path)
    back = T.read_csv(spark, path, [("Provider", "string"), ("PotentialFraud", "int"),
                                    ("x", "double")])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_date_failures_are_observed(spark, golden_dir):
    from pyspark.sql import Observation
    obs = Observation("dates")
    C.clean_inpatient(T.read_raw(spark, golden_dir, "inpatient_claims"), obs).count()
    assert obs.get["ClaimEndDt_failed"] == 1
    assert F is not None
