"""Cleaning of the raw inputs into typed, per-row tables.

* Claims become one row per claim row with stay days, claim days and the
  number of filled diagnosis and procedure slots; dates, physicians and codes
  are dropped and the claim columns get an ``IP_`` or ``OP_`` prefix.
* Beneficiaries lose their demographic columns and get 0/1 condition flags.
* The provider master keeps its label as text; encoding is a separate step.

All steps are narrow projections: no shuffle, and the column pruning reaches
the Parquet scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimrisk.functions.columns import (
    day_span,
    encode_text,
    filled_slots,
    iso_date,
    nan_to_null,
    null_tokens,
    recode_int,
    recode_text_flag,
)
from claimrisk.schema import (
    ANNUAL_AMOUNTS,
    CHRONIC_CODES,
    CHRONIC_FLAGS,
    COVER_MONTHS,
    DEMOGRAPHIC_COLUMNS,
    DIAGNOSIS_SLOTS,
    LABEL,
    LABEL_CODES,
    PROCEDURE_SLOTS,
    RENAL_CODES,
)

log = logging.getLogger("claimrisk")


def clean_text(df: DataFrame) -> DataFrame:
    """Missing-value tokens in every text column become null; NaN doubles too."""
    casts = {}
    for name, typ in df.dtypes:
        if typ == "string":
            casts[name] = null_tokens(name)
        elif typ in ("double", "float"):
            casts[name] = nan_to_null(name)
    return df.withColumns(casts) if casts else df


def load_providers(df: DataFrame) -> DataFrame:
    """The provider master as given: Provider and the text label, tokens nulled."""
    cols = [c for c in ("Provider", LABEL) if c in df.columns]
    return clean_text(df.select(*cols))


def encode_fraud_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``Yes`` → 1, ``No`` → 0, anything else (any case or spacing) → null."""
    return df.withColumn(label, encode_text(label, LABEL_CODES))


def _date_or_null(df: DataFrame, name: str) -> Column:
    return iso_date(name) if name in df.columns else F.lit(None).cast("date")


def date_parse_counts(df: DataFrame, columns: tuple[str, ...]) -> list[Column]:
    """Aggregates counting, per date column, present values that are not dates."""
    out = []
    for c in columns:
        if c in df.columns:
            raw = null_tokens(c)
            out.append(F.count_if(raw.isNotNull() & iso_date(raw).isNull()).alias(f"{c}_failed"))
    return out


def clean_claims(df: DataFrame, kind: str, observation: Observation | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-claim derived columns for ``kind`` ``inpatient`` or ``outpatient``.

    Stay and claim days are end minus start in whole days (may be negative,
    null when either date is missing or invalid). Slot counts count filled
    slots, so a repeated code counts each time; the admitting code is not a
    slot. When ``observation`` is given, the number of unparseable date values
    per column is recorded on it as the rows flow through. Columns of ``keep``
    are handed on in front.
    """
    if kind not in ("inpatient", "outpatient"):
        raise ValueError(f"unknown claim kind: {kind}")
    prefix = "IP" if kind == "inpatient" else "OP"
    date_cols = ("ClaimStartDt", "ClaimEndDt") + (
        ("AdmissionDt", "DischargeDt") if kind == "inpatient" else ())
    df = clean_text(df)
    if observation is not None:
        counts = date_parse_counts(df, date_cols)
        if counts:
            df = df.observe(observation, *counts)

    def amount(name: str) -> Column:
        return F.col(name).cast("double") if name in df.columns else F.lit(None).cast("double")

    def text(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast("string")

    cols = [
        *keep,
        text("Provider").alias("Provider"),
        text("BeneID").alias("BeneID"),
        text("ClaimID").alias(f"{prefix}_ClaimID"),
        amount("InscClaimAmtReimbursed").alias(f"{prefix}_InscClaimAmtReimbursed"),
        amount("DeductibleAmtPaid").alias(f"{prefix}_DeductibleAmtPaid"),
    ]
    if kind == "inpatient":
        cols.append(day_span(_date_or_null(df, "AdmissionDt"), _date_or_null(df, "DischargeDt"))
                    .alias("IP_Number_of_Days_in_Hospital"))
    cols += [
        day_span(_date_or_null(df, "ClaimStartDt"), _date_or_null(df, "ClaimEndDt"))
        .alias(f"{prefix}_Claim_Days"),
        filled_slots([c for c in DIAGNOSIS_SLOTS if c in df.columns])
        .alias(f"{prefix}_Unique_Disease_Count"),
        filled_slots([c for c in PROCEDURE_SLOTS if c in df.columns])
        .alias(f"{prefix}_Unique_Treatment_Count"),
    ]
    return df.select(*cols)


def clean_inpatient(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    return clean_claims(df, "inpatient", observation)


def clean_outpatient(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    return clean_claims(df, "outpatient", observation)


def clean_beneficiaries(df: DataFrame, unmapped: str = "keep") -> DataFrame:
    """Drop demographics and recode the renal and chronic flags to 0/1.

    ``unmapped='keep'`` keeps other whole-number values (a chronic flag of 3
    stays 3, renal text ``'2'`` becomes 2); ``'null'`` nulls every value
    outside the mapping, as the training preparation does.
    """
    if unmapped not in ("keep", "null"):
        raise ValueError("unmapped must be 'keep' or 'null'")
    keep = unmapped == "keep"
    df = clean_text(df.drop(*DEMOGRAPHIC_COLUMNS))
    out = [F.col("BeneID")]
    out.append(recode_text_flag("RenalDiseaseIndicator", RENAL_CODES, keep)
               .alias("RenalDiseaseIndicator")
               if "RenalDiseaseIndicator" in df.columns
               else F.lit(None).cast("int").alias("RenalDiseaseIndicator"))
    for c in COVER_MONTHS:
        out.append((F.col(c) if c in df.columns else F.lit(None)).cast("int").alias(c))
    for c in CHRONIC_FLAGS:
        out.append(recode_int(c, CHRONIC_CODES, keep).alias(c) if c in df.columns
                   else F.lit(None).cast("int").alias(c))
    for c in ANNUAL_AMOUNTS:
        out.append((F.col(c) if c in df.columns else F.lit(None)).cast("double").alias(c))
    return df.select(*out)


def _log_counts(counts: dict[str, int], table: str) -> dict[str, int]:
    for k, v in counts.items():
        if v:
            log.warning("%s: %d values of %s are not valid dates", table, v,
                        k.removesuffix("_failed"))
    return counts


def log_date_failures(observation: Observation, table: str) -> dict[str, int]:
    """Log the unparseable-date counts an observation gathered during a write."""
    return _log_counts({k: int(v) for k, v in observation.get.items()}, table)


def count_date_failures(claims: DataFrame, table: str) -> dict[str, int]:
    """Count and log the unparseable values of each date column, reading only those."""
    counts = date_parse_counts(
        claims, ("ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"))
    return _log_counts(claims.agg(*counts).first().asDict() if counts else {}, table)
