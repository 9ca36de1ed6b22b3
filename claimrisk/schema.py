"""Declared layout of the raw inputs and of the provider feature matrix.

Column lists, code mappings and the 34 provider features are declared here once
as data; every cleaning, aggregation and reporting step reads them from here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text values that the loaders treat as missing, compared exactly (no trimming,
# case matters). These are the tokens a CSV writer or a spreadsheet leaves in
# place of an empty cell.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A",
)

DIAGNOSIS_SLOTS: tuple[str, ...] = tuple(f"ClmDiagnosisCode_{i}" for i in range(1, 11))
PROCEDURE_SLOTS: tuple[str, ...] = tuple(f"ClmProcedureCode_{i}" for i in range(1, 7))

CLAIM_DATE_COLUMNS: tuple[str, ...] = ("ClaimStartDt", "ClaimEndDt")
STAY_DATE_COLUMNS: tuple[str, ...] = ("AdmissionDt", "DischargeDt")

# Raw columns of each input, by name and Spark type. Ids, codes and dates are
# text; amounts are double; flags and months are int.
_CLAIM_HEAD = (
    ("BeneID", "string"), ("ClaimID", "string"), ("ClaimStartDt", "string"),
    ("ClaimEndDt", "string"), ("Provider", "string"), ("InscClaimAmtReimbursed", "double"),
    ("AttendingPhysician", "string"), ("OperatingPhysician", "string"),
    ("OtherPhysician", "string"),
)

INPATIENT_COLUMNS: tuple[tuple[str, str], ...] = (
    _CLAIM_HEAD
    + (("AdmissionDt", "string"), ("ClmAdmitDiagnosisCode", "string"),
       ("DeductibleAmtPaid", "double"), ("DischargeDt", "string"),
       ("DiagnosisGroupCode", "string"))
    + tuple((c, "string") for c in DIAGNOSIS_SLOTS)
    + tuple((c, "string") for c in PROCEDURE_SLOTS)
)

OUTPATIENT_COLUMNS: tuple[tuple[str, str], ...] = (
    _CLAIM_HEAD
    + (("ClmAdmitDiagnosisCode", "string"), ("DeductibleAmtPaid", "double"))
    + tuple((c, "string") for c in DIAGNOSIS_SLOTS)
    + tuple((c, "string") for c in PROCEDURE_SLOTS)
)

# The eleven chronic-condition flags, spelled as in the source data.
CHRONIC_FLAGS: tuple[str, ...] = (
    "ChronicCond_Alzheimer", "ChronicCond_Heartfailure", "ChronicCond_KidneyDisease",
    "ChronicCond_Cancer", "ChronicCond_ObstrPulmonary", "ChronicCond_Depression",
    "ChronicCond_Diabetes", "ChronicCond_IschemicHeart", "ChronicCond_Osteoporasis",
    "ChronicCond_rheumatoidarthritis", "ChronicCond_stroke",
)
DEMOGRAPHIC_COLUMNS: tuple[str, ...] = ("DOB", "DOD", "Gender", "Race", "State", "County")
COVER_MONTHS: tuple[str, ...] = ("NoOfMonths_PartACov", "NoOfMonths_PartBCov")
ANNUAL_AMOUNTS: tuple[str, ...] = (
    "IPAnnualReimbursementAmt", "IPAnnualDeductibleAmt",
    "OPAnnualReimbursementAmt", "OPAnnualDeductibleAmt",
)

BENEFICIARY_COLUMNS: tuple[tuple[str, str], ...] = (
    (("BeneID", "string"), ("DOB", "string"), ("DOD", "string"), ("Gender", "string"),
     ("Race", "string"), ("RenalDiseaseIndicator", "string"), ("State", "string"),
     ("County", "string"))
    + tuple((c, "int") for c in COVER_MONTHS)
    + tuple((c, "int") for c in CHRONIC_FLAGS)
    + tuple((c, "double") for c in ANNUAL_AMOUNTS)
)

PROVIDER_COLUMNS: tuple[tuple[str, str], ...] = (("Provider", "string"), ("PotentialFraud", "string"))
SCORING_PROVIDER_COLUMNS: tuple[tuple[str, str], ...] = (("Provider", "string"),)

# Expected raw columns per input table, used by the schema report.
EXPECTED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "providers": PROVIDER_COLUMNS,
    "scoring_providers": SCORING_PROVIDER_COLUMNS,
    "beneficiaries": BENEFICIARY_COLUMNS,
    "inpatient_claims": INPATIENT_COLUMNS,
    "outpatient_claims": OUTPATIENT_COLUMNS,
}
INPUT_TABLES: tuple[str, ...] = tuple(EXPECTED_COLUMNS)

# Renal indicator codes and chronic flag codes mapped to 0/1.
RENAL_CODES: dict[str, int] = {"0": 0, "Y": 1}
CHRONIC_CODES: dict[int, int] = {1: 0, 2: 1}

# Fraud label text mapped to 0/1; anything else is unknown.
LABEL_CODES: dict[str, int] = {"No": 0, "Yes": 1}


@dataclass(frozen=True)
class Feature:
    """One provider feature: output name, aggregate, input column and block."""

    name: str
    agg: str  # count_distinct, mean, mode, count, sum
    source: str
    block: str  # inpatient, outpatient, beneficiary


# The 34 provider features in matrix order. Several names say "Avg" or
# "Unique" but hold modes and filled-slot counts; the names are kept because
# downstream models and reports refer to them.
FEATURES: tuple[Feature, ...] = (
    Feature("IP_Claim_Count", "count_distinct", "IP_ClaimID", "inpatient"),
    Feature("IP_Benf_Count", "count_distinct", "BeneID", "inpatient"),
    Feature("Avg_IP_InscClaimAmtReimbursed", "mean", "IP_InscClaimAmtReimbursed", "inpatient"),
    Feature("Avg_IP_DeductibleAmtPaid", "mean", "IP_DeductibleAmtPaid", "inpatient"),
    Feature("Avg_IP_Number_of_Days_in_Hospital", "mode", "IP_Number_of_Days_in_Hospital", "inpatient"),
    Feature("Avg_IP_Claim_Days", "mode", "IP_Claim_Days", "inpatient"),
    Feature("Avg_IP_Unique_Disease_Count", "mode", "IP_Unique_Disease_Count", "inpatient"),
    Feature("Avg_IP_Unique_Treatment_Count", "mode", "IP_Unique_Treatment_Count", "inpatient"),
    Feature("OP_Claim_Count", "count_distinct", "OP_ClaimID", "outpatient"),
    Feature("OP_Benf_Count", "count_distinct", "BeneID", "outpatient"),
    Feature("Avg_OP_InscClaimAmtReimbursed", "mean", "OP_InscClaimAmtReimbursed", "outpatient"),
    Feature("Avg_OP_DeductibleAmtPaid", "mean", "OP_DeductibleAmtPaid", "outpatient"),
    Feature("Avg_OP_Claim_Days", "mode", "OP_Claim_Days", "outpatient"),
    Feature("Avg_OP_Unique_Disease_Count", "mode", "OP_Unique_Disease_Count", "outpatient"),
    Feature("Avg_OP_Unique_Treatment_Count", "mode", "OP_Unique_Treatment_Count", "outpatient"),
    Feature("Total_Beneficiaries", "count", "BeneID", "beneficiary"),
    Feature("RenalDisease_Count", "sum", "RenalDiseaseIndicator", "beneficiary"),
    Feature("Alzheimer_Count", "sum", "ChronicCond_Alzheimer", "beneficiary"),
    Feature("HeartFailure_Count", "sum", "ChronicCond_Heartfailure", "beneficiary"),
    Feature("KidneyDisease_Count", "sum", "ChronicCond_KidneyDisease", "beneficiary"),
    Feature("Cancer_Count", "sum", "ChronicCond_Cancer", "beneficiary"),
    Feature("Pulmonary_Count", "sum", "ChronicCond_ObstrPulmonary", "beneficiary"),
    Feature("Depression_Count", "sum", "ChronicCond_Depression", "beneficiary"),
    Feature("Diabetes_Count", "sum", "ChronicCond_Diabetes", "beneficiary"),
    Feature("IschemicHeart_Count", "sum", "ChronicCond_IschemicHeart", "beneficiary"),
    Feature("Osteoporosis_Count", "sum", "ChronicCond_Osteoporasis", "beneficiary"),
    Feature("RheumatoidArthritis_Count", "sum", "ChronicCond_rheumatoidarthritis", "beneficiary"),
    Feature("Stroke_Count", "sum", "ChronicCond_stroke", "beneficiary"),
    Feature("Avg_PartA_Months", "mode", "NoOfMonths_PartACov", "beneficiary"),
    Feature("Avg_PartB_Months_Mode", "mode", "NoOfMonths_PartBCov", "beneficiary"),
    Feature("Avg_IP_Reimbursement", "mean", "IPAnnualReimbursementAmt", "beneficiary"),
    Feature("Avg_IP_Deductible", "mean", "IPAnnualDeductibleAmt", "beneficiary"),
    Feature("Avg_OP_Reimbursement", "mean", "OPAnnualReimbursementAmt", "beneficiary"),
    Feature("Avg_OP_Deductible", "mean", "OPAnnualDeductibleAmt", "beneficiary"),
)

FEATURE_NAMES: tuple[str, ...] = tuple(f.name for f in FEATURES)
LABEL = "PotentialFraud"
KEY = "Provider"


def feature_type(feature: Feature) -> str:
    """Spark type of a feature column: means are double, everything else bigint."""
    return "double" if feature.agg == "mean" else "bigint"


def block_features(block: str) -> tuple[Feature, ...]:
    return tuple(f for f in FEATURES if f.block == block)
