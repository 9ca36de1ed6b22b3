"""Input and matrix audits as jobs over a folder of input tables.

Each function takes ``(spark, source_dir)`` and returns a small report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import quality as Q
from claimrisk.plans import preparation as P
from claimrisk.schema import INPUT_TABLES, KEY, LABEL
from claimrisk.sources import tables as T


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: T.read_raw(spark, source_dir, name) for name in INPUT_TABLES}


def input_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected raw columns that an input lacks; no rows when all are complete."""
    return Q.schema_report(spark, _raw_tables(spark, source_dir))


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per claims date column: present-but-invalid and missing value counts."""
    return Q.date_parse_audit({
        "inpatient_claims": (T.read_raw(spark, source_dir, "inpatient_claims"),
                             ("ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt")),
        "outpatient_claims": (T.read_raw(spark, source_dir, "outpatient_claims"),
                              ("ClaimStartDt", "ClaimEndDt")),
    })


def input_table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and distinct rows of every input."""
    return Q.table_shapes(_raw_tables(spark, source_dir))


def distinct_provider_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows and distinct provider ids of each provider master."""
    return Q.distinct_provider_count({
        name: T.read_raw(spark, source_dir, name)
        for name in ("providers", "scoring_providers")})


def input_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of every input, plus a total per table."""
    return Q.null_profile(_raw_tables(spark, source_dir))


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per known fraud class in the labelled master, most frequent first."""
    return Q.class_balance(P.encode_fraud_label(spark, source_dir), LABEL)


def feature_parity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training and scoring feature columns compared by position."""
    train = [c for c in P.training_matrix(spark, source_dir).columns if c not in (KEY, LABEL)]
    score = [c for c in P.scoring_matrix(spark, source_dir).columns if c not in (KEY, LABEL)]
    return Q.feature_parity(spark, train, score)


def duplicate_claim_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated claim rows and claim ids with conflicting versions, per table."""
    return Q.duplicate_claims({
        name: T.read_raw(spark, source_dir, name)
        for name in ("inpatient_claims", "outpatient_claims")})


def unknown_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose provider or patient is null or in no master, per table."""
    providers = (T.read_raw(spark, source_dir, "providers").select(KEY)
                 .unionByName(T.read_raw(spark, source_dir, "scoring_providers").select(KEY)))
    return Q.unknown_references(
        {name: T.read_raw(spark, source_dir, name)
         for name in ("inpatient_claims", "outpatient_claims")},
        providers, T.read_raw(spark, source_dir, "beneficiaries").select("BeneID"))
