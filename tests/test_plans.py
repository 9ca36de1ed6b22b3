"""Physical plans: the matrix stays on the JVM, scans are pruned, nothing sorts globally."""

from claimrisk.operators import clean as C
from claimrisk.operators import features as FT
from claimrisk.plans import preparation as P
from claimrisk.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_plan_has_no_python_and_prunes_scans(spark, sf01):
    master = C.encode_fraud_label(P.load_providers(spark, sf01))
    plan = _plan(P._matrix_plan(spark, sf01, master))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    # Physician and admitting-code columns are never read.
    assert "AttendingPhysician" not in plan
    assert "ClmAdmitDiagnosisCode" not in plan


def test_claims_aggregate_before_the_master_join(spark, sf01):
    master = P.load_providers(spark, sf01)
    ip = C.clean_inpatient(T.read_raw(spark, sf01, "inpatient_claims"))
    plan = FT.inpatient_features(master, ip)._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate sits below the join, so only per-provider rows meet the master.
    assert plan.index("Join") < plan.index("Aggregate")


def test_patients_are_summed_in_hash_aggregates(spark, sf01):
    pairs = P.provider_patient_pairs(spark, sf01)
    benf = C.clean_beneficiaries(T.read_raw(spark, sf01, "beneficiaries"))
    plan = _plan(FT.beneficiary_features(pairs, benf))
    # Aggregates that keep objects fall back to sorting and spilling all patients.
    assert "ObjectHashAggregate" not in plan and "mode(" not in plan


def test_no_single_partition_window_in_metrics(spark, sf01):
    from claimrisk.operators import metrics as M
    df = spark.range(1000).selectExpr("cast(id % 97 as double) / 97 AS p",
                                      "cast(id % 3 = 0 as int) AS y")
    plan = _plan(M.roc_curve(df, "y", "p"))
    # The per-score running sums are partitioned by score bucket; only
    # partial aggregates and the bucket totals (at most 64 rows) are gathered
    # in one place.
    assert "hashpartitioning(_bucket" in plan
    for line in plan.splitlines():
        if "Exchange SinglePartition" in line:
            child = plan[plan.index(line):].splitlines()[1]
            assert "_bucket" in child or "partial_" in child, child
