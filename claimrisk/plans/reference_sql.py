"""Reference SQL (DuckDB dialect) for the preparation, audit and exploration jobs.

Each constant is one statement over the raw input tables, registered as views
under their table names, that states what the Spark job of the same name
returns. The tests run both and compare. The statements are assembled from the
same column lists as the Spark code, so a renamed column changes both.
"""

from __future__ import annotations

from claimrisk.schema import (
    ANNUAL_AMOUNTS,
    CHRONIC_FLAGS,
    COVER_MONTHS,
    DIAGNOSIS_SLOTS,
    EXPECTED_COLUMNS,
    FEATURES,
    NULL_TOKENS,
    PROCEDURE_SLOTS,
)

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def _nt(x: str) -> str:
    return f"(CASE WHEN {x} IN {_TOKENS} THEN NULL ELSE {x} END)"


def _date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({_nt(x)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def _nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _filled(cols) -> str:
    return "CAST(" + " + ".join(f"(CASE WHEN {_nt(c)} IS NOT NULL THEN 1 ELSE 0 END)"
                                for c in cols) + " AS BIGINT)"


def _clean_claims(table: str, prefix: str) -> str:
    stay = (f"date_diff('day', {_date('AdmissionDt')}, {_date('DischargeDt')}) "
            f"AS IP_Number_of_Days_in_Hospital, " if prefix == "IP" else "")
    return (
        f"SELECT {_nt('Provider')} AS Provider, {_nt('BeneID')} AS BeneID, "
        f"{_nt('ClaimID')} AS {prefix}_ClaimID, "
        f"{_nan('InscClaimAmtReimbursed')} AS {prefix}_InscClaimAmtReimbursed, "
        f"{_nan('DeductibleAmtPaid')} AS {prefix}_DeductibleAmtPaid, {stay}"
        f"date_diff('day', {_date('ClaimStartDt')}, {_date('ClaimEndDt')}) AS {prefix}_Claim_Days, "
        f"{_filled(DIAGNOSIS_SLOTS)} AS {prefix}_Unique_Disease_Count, "
        f"{_filled(PROCEDURE_SLOTS)} AS {prefix}_Unique_Treatment_Count "
        f"FROM {table}")


def _clean_benf(keep: bool) -> str:
    r = _nt("RenalDiseaseIndicator")
    renal_rest = (f"WHEN regexp_full_match({r}, '[+-]?[0-9]+') THEN TRY_CAST({r} AS INTEGER) "
                  if keep else "")
    renal = (f"CAST(CASE WHEN {r} = '0' THEN 0 WHEN {r} = 'Y' THEN 1 {renal_rest}"
             f"ELSE NULL END AS INTEGER) AS RenalDiseaseIndicator")
    flags = ", ".join(
        f"CAST(CASE WHEN {c} = 1 THEN 0 WHEN {c} = 2 THEN 1 ELSE {c if keep else 'NULL'} END "
        f"AS INTEGER) AS {c}" for c in CHRONIC_FLAGS)
    months = ", ".join(f"CAST({c} AS INTEGER) AS {c}" for c in COVER_MONTHS)
    amounts = ", ".join(f"{_nan(c)} AS {c}" for c in ANNUAL_AMOUNTS)
    return (f"SELECT {_nt('BeneID')} AS BeneID, {renal}, {months}, {flags}, {amounts} "
            f"FROM beneficiaries")


CLEAN_INPATIENT_CLAIMS_SQL = _clean_claims("inpatient_claims", "IP")
CLEAN_OUTPATIENT_CLAIMS_SQL = _clean_claims("outpatient_claims", "OP")
CLEAN_BENEFICIARIES_SQL = _clean_benf(True)
CLEAN_BENEFICIARIES_STRICT_SQL = _clean_benf(False)
LOAD_PROVIDERS_SQL = (f"SELECT {_nt('Provider')} AS Provider, "
                      f"{_nt('PotentialFraud')} AS PotentialFraud FROM providers")
ENCODE_FRAUD_LABEL_SQL = (
    f"SELECT {_nt('Provider')} AS Provider, CAST(CASE WHEN PotentialFraud = 'Yes' THEN 1 "
    f"WHEN PotentialFraud = 'No' THEN 0 END AS INTEGER) AS PotentialFraud FROM providers")


def _agg(f) -> str:
    if f.agg == "count_distinct":
        return f"count(DISTINCT {f.source})"
    if f.agg == "mean":
        return f"avg({f.source})"
    if f.agg == "mode":
        return f"CAST(mode({f.source} ORDER BY {f.source}) AS BIGINT)"
    if f.agg == "count":
        return f"count({f.source})"
    return f"CAST(COALESCE(sum({f.source}), 0) AS BIGINT)"


def _block(block: str) -> list:
    return [f for f in FEATURES if f.block == block]


def _claim_block_sql(block: str, clean_sql: str, master_sql: str) -> str:
    feats = _block(block)
    aggs = ", ".join(f"{_agg(f)} AS {f.name}" for f in feats)
    outs = ", ".join(
        (f"COALESCE(a.{f.name}, 0) AS {f.name}" if f.agg == "count_distinct" else f"a.{f.name}")
        for f in feats)
    return (f"SELECT m.Provider, {outs} FROM "
            f"(SELECT DISTINCT Provider FROM ({master_sql}) WHERE Provider IS NOT NULL) m "
            f"LEFT JOIN (SELECT Provider, {aggs} FROM ({clean_sql}) WHERE Provider IS NOT NULL "
            f"GROUP BY Provider) a ON m.Provider = a.Provider")


PROVIDER_PATIENT_PAIRS_SQL = (
    f"SELECT DISTINCT Provider, BeneID FROM (SELECT Provider, BeneID FROM "
    f"({CLEAN_INPATIENT_CLAIMS_SQL}) UNION ALL SELECT Provider, BeneID FROM "
    f"({CLEAN_OUTPATIENT_CLAIMS_SQL})) WHERE Provider IS NOT NULL")

INPATIENT_PROVIDER_FEATURES_SQL = _claim_block_sql(
    "inpatient", CLEAN_INPATIENT_CLAIMS_SQL, LOAD_PROVIDERS_SQL)
OUTPATIENT_PROVIDER_FEATURES_SQL = _claim_block_sql(
    "outpatient", CLEAN_OUTPATIENT_CLAIMS_SQL, LOAD_PROVIDERS_SQL)


def _benf_block_sql() -> str:
    feats = _block("beneficiary")
    aggs = ", ".join(
        (f"count(p.BeneID) AS {f.name}" if f.agg == "count" else f"{_agg(f)} AS {f.name}")
        for f in feats)
    return (f"SELECT p.Provider, {aggs} FROM ({PROVIDER_PATIENT_PAIRS_SQL}) p "
            f"LEFT JOIN ({CLEAN_BENEFICIARIES_SQL}) b ON p.BeneID = b.BeneID GROUP BY p.Provider")


BENEFICIARY_PROVIDER_FEATURES_SQL = _benf_block_sql()


def _matrix_sql(master_sql: str, label: bool) -> str:
    fill = ", ".join(
        f"COALESCE({f.name}, {'0.0' if f.agg == 'mean' else '0'}) AS {f.name}" for f in FEATURES)
    head = "m.Provider, m.PotentialFraud" if label else "m.Provider"
    ip = _claim_block_sql("inpatient", CLEAN_INPATIENT_CLAIMS_SQL, master_sql)
    op = _claim_block_sql("outpatient", CLEAN_OUTPATIENT_CLAIMS_SQL, master_sql)
    return (f"SELECT {head.replace('m.', '')}, {fill} FROM (SELECT {head}, "
            f"{', '.join('ip.' + f.name for f in _block('inpatient'))}, "
            f"{', '.join('op.' + f.name for f in _block('outpatient'))}, "
            f"{', '.join('bf.' + f.name for f in _block('beneficiary'))} "
            f"FROM ({master_sql}) m "
            f"LEFT JOIN ({ip}) ip ON m.Provider = ip.Provider "
            f"LEFT JOIN ({op}) op ON m.Provider = op.Provider "
            f"LEFT JOIN ({BENEFICIARY_PROVIDER_FEATURES_SQL}) bf ON m.Provider = bf.Provider) t")


BUILD_TRAINING_MATRIX_SQL = _matrix_sql(ENCODE_FRAUD_LABEL_SQL, True)
BUILD_SCORING_MATRIX_SQL = _matrix_sql(
    f"SELECT {_nt('Provider')} AS Provider FROM scoring_providers", False)
EXPORT_FEATURE_MATRIX_CSV_SQL = BUILD_TRAINING_MATRIX_SQL
PREVIEW_FEATURE_MATRIX_SQL = (f"SELECT * FROM ({BUILD_TRAINING_MATRIX_SQL}) "
                              f"ORDER BY Provider LIMIT 5")
ALIGN_SCORING_FEATURES_SQL = (
    "SELECT Provider, " + ", ".join(f"CAST({f.name} AS DOUBLE) AS {f.name}" for f in FEATURES)
    + f" FROM ({BUILD_SCORING_MATRIX_SQL})")

_null_cells = " + ".join(f"(CASE WHEN {f.name} IS NULL THEN 1 ELSE 0 END)" for f in FEATURES)
FEATURE_MATRIX_CHECKS_SQL = (
    f"SELECT (SELECT count(*) FROM providers) AS master_rows, count(*) AS matrix_rows, "
    f"count(DISTINCT Provider) AS distinct_providers, "
    f"CAST(COALESCE(sum({_null_cells}), 0) AS BIGINT) AS null_feature_cells, "
    f"count(*) FILTER (WHERE IP_Benf_Count > Total_Beneficiaries "
    f"OR OP_Benf_Count > Total_Beneficiaries) AS benf_violations, "
    f"count(*) FILTER (WHERE PotentialFraud IS NULL) AS null_labels "
    f"FROM ({BUILD_TRAINING_MATRIX_SQL})")

# ------------------------------------------------------------------- audits

CLASS_BALANCE_SQL = (
    f"SELECT PotentialFraud AS label, count(*) AS rows, "
    f"count(*) / sum(count(*)) OVER () AS share FROM ({ENCODE_FRAUD_LABEL_SQL}) "
    f"WHERE PotentialFraud IS NOT NULL GROUP BY PotentialFraud ORDER BY rows DESC, label")

DISTINCT_PROVIDER_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT Provider) "
    f"AS distinct_providers FROM {t}" for t in ("providers", "scoring_providers"))

_DATE_COLUMNS = (("inpatient_claims", ("ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt")),
                 ("outpatient_claims", ("ClaimStartDt", "ClaimEndDt")))
DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_nt(c)} IS NOT NULL AND {_date(c)} IS NULL) AS failed, "
    f"count(*) FILTER (WHERE {_nt(c)} IS NULL) AS missing FROM {t}"
    for t, cols in _DATE_COLUMNS for c in cols)

INPUT_TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = '{t}') AS INTEGER) AS columns, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in EXPECTED_COLUMNS)

DUPLICATE_CLAIM_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT ClaimID) AS distinct_claims, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats, "
    f"(SELECT count(*) FROM (SELECT ClaimID FROM (SELECT DISTINCT * FROM {t}) "
    f"GROUP BY ClaimID HAVING count(*) >= 2)) AS conflicting_claims FROM {t}"
    for t in ("inpatient_claims", "outpatient_claims"))

UNKNOWN_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE p IS NULL) AS null_provider, "
    f"count(*) FILTER (WHERE p IS NOT NULL AND p NOT IN "
    f"(SELECT Provider FROM providers WHERE Provider IS NOT NULL UNION "
    f"SELECT Provider FROM scoring_providers WHERE Provider IS NOT NULL)) AS unknown_provider, "
    f"count(*) FILTER (WHERE b IS NULL) AS null_bene, "
    f"count(*) FILTER (WHERE b IS NOT NULL AND b NOT IN "
    f"(SELECT BeneID FROM beneficiaries WHERE BeneID IS NOT NULL)) AS unknown_bene "
    f"FROM (SELECT {_nt('Provider')} AS p, {_nt('BeneID')} AS b FROM {t})"
    for t in ("inpatient_claims", "outpatient_claims"))


def _missing_expr(c: str, typ: str) -> str:
    if typ == "string":
        return f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS})"
    if typ == "double":
        return f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))"
    return f"count(*) FILTER (WHERE {c} IS NULL)"


def _null_profile_sql() -> str:
    parts = []
    for t, cols in EXPECTED_COLUMNS.items():
        for c, typ in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"{_missing_expr(c, typ)} AS missing FROM {t}")
        total = " + ".join(_missing_expr(c, typ) for c, typ in cols)
        parts.append(f"SELECT '{t}' AS table_name, '*' AS column_name, "
                     f"CAST({total} AS BIGINT) AS missing FROM {t}")
    return " UNION ALL ".join(parts)


INPUT_NULL_PROFILE_SQL = _null_profile_sql()

_schema_rows = []
for _t, _cols in EXPECTED_COLUMNS.items():
    for _c, _ in _cols:
        _schema_rows.append(
            f"SELECT '{_t}' AS table_name, '{_c}' AS column_name WHERE NOT EXISTS "
            f"(SELECT 1 FROM duckdb_columns() WHERE table_name = '{_t}' AND column_name = '{_c}')")
INPUT_SCHEMA_REPORT_SQL = " UNION ALL ".join(_schema_rows)

# -------------------------------------------------------------- exploration

_CLAIM_AMOUNTS = (
    f"SELECT 'inpatient' AS claim_type, IP_InscClaimAmtReimbursed AS a "
    f"FROM ({CLEAN_INPATIENT_CLAIMS_SQL}) UNION ALL "
    f"SELECT 'outpatient', OP_InscClaimAmtReimbursed FROM ({CLEAN_OUTPATIENT_CLAIMS_SQL})")

CLAIM_AMOUNT_HISTOGRAM_SQL = (
    f"SELECT claim_type, bucket, count(*) AS claims, sum(a) AS total_amount, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY claim_type) AS share FROM ("
    f"SELECT claim_type, a, CAST(CASE WHEN a < 0 THEN -1 WHEN a < 1 THEN 0 "
    f"ELSE length(CAST(CAST(floor(a) AS BIGINT) AS VARCHAR)) END AS INTEGER) AS bucket "
    f"FROM ({_CLAIM_AMOUNTS}) WHERE a IS NOT NULL) GROUP BY claim_type, bucket")

PERCENTILE_LEVELS = (0.0, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)
CLAIM_AMOUNT_PERCENTILES_SQL = " UNION ALL ".join(
    f"SELECT claim_type, CAST({q} AS DOUBLE) AS q, quantile_cont(a, {q}) AS value, "
    f"count(*) AS n FROM ({_CLAIM_AMOUNTS}) WHERE a IS NOT NULL GROUP BY claim_type"
    for q in PERCENTILE_LEVELS)

HOSPITAL_STAY_DISTRIBUTION_SQL = (
    f"SELECT l.PotentialFraud AS label, c.IP_Number_of_Days_in_Hospital AS stay_days, "
    f"count(*) AS claims, avg(c.IP_InscClaimAmtReimbursed) AS mean_reimbursed "
    f"FROM ({CLEAN_INPATIENT_CLAIMS_SQL}) c LEFT JOIN "
    f"(SELECT DISTINCT Provider, PotentialFraud FROM ({ENCODE_FRAUD_LABEL_SQL}) "
    f"WHERE Provider IS NOT NULL) l ON c.Provider = l.Provider "
    f"WHERE c.IP_Number_of_Days_in_Hospital IS NOT NULL GROUP BY 1, 2")

CLAIM_COUNT_DISTRIBUTION_SQL = (
    f"SELECT PotentialFraud AS label, CAST(CASE WHEN claims = 0 THEN 0 "
    f"ELSE floor(log2(claims)) + 1 END AS INTEGER) AS bucket, count(*) AS providers, "
    f"avg(claims) AS mean_claims FROM (SELECT PotentialFraud, IP_Claim_Count + OP_Claim_Count "
    f"AS claims FROM (SELECT DISTINCT * FROM ({BUILD_TRAINING_MATRIX_SQL}))) GROUP BY 1, 2")

# ---------------------------------------------------------------- streaming

_BOTH_CLAIMS = " UNION ALL ".join(
    f"SELECT '{kind}' AS claim_type, {_nt('Provider')} AS Provider, {_nt('ClaimID')} AS ClaimID, "
    f"{_nan('InscClaimAmtReimbursed')} AS amount, {_date('ClaimStartDt')} AS day FROM {t}"
    for kind, t in (("inpatient", "inpatient_claims"), ("outpatient", "outpatient_claims")))

PROVIDER_CLAIM_TOTALS_SQL = (
    f"SELECT Provider, count(*) AS claim_rows, count(DISTINCT ClaimID) AS distinct_claims, "
    f"count(*) FILTER (WHERE claim_type = 'inpatient') AS inpatient_rows, "
    f"COALESCE(sum(amount), 0.0) AS total_reimbursed FROM ({_BOTH_CLAIMS}) "
    f"WHERE Provider IS NOT NULL GROUP BY Provider")

DAILY_CLAIM_VOLUME_SQL = (
    f"SELECT claim_type, day, count(*) AS claims, COALESCE(sum(amount), 0.0) AS total_reimbursed "
    f"FROM ({_BOTH_CLAIMS}) WHERE day IS NOT NULL GROUP BY claim_type, day")

_STAYS = (
    f"SELECT DISTINCT {_nt('BeneID')} AS BeneID, {_nt('Provider')} AS Provider, {_date('AdmissionDt')} AS a, "
    f"{_date('DischargeDt')} AS d FROM inpatient_claims")

READMISSIONS_SQL = (
    f"SELECT f.BeneID, f.Provider, f.a AS AdmissionDt, f.d AS DischargeDt, n.Provider AS next_Provider, "
    f"n.a AS next_AdmissionDt, n.d AS next_DischargeDt, CAST(n.a - f.d AS INTEGER) AS days_between "
    f"FROM ({_STAYS}) f JOIN ({_STAYS}) n ON f.BeneID = n.BeneID AND n.a - f.d BETWEEN 1 AND 30 "
    f"WHERE f.a <= f.d AND n.a <= n.d")

_CLAIM_ROWS = " UNION ALL ".join(
    f"SELECT '{kind}' AS claim_type, {_nt('ClaimID')} AS ClaimID, {_nt('Provider')} AS Provider, {_nt('BeneID')} AS BeneID, "
    f"{_date('ClaimStartDt')} AS ClaimStartDt, {_nan('InscClaimAmtReimbursed')} AS InscClaimAmtReimbursed FROM {kind}_claims"
    for kind in ("inpatient", "outpatient"))

IMPOSSIBLE_CLAIMS_SQL = (
    f"SELECT * FROM (SELECT c.*, COALESCE(c.ClaimStartDt > (SELECT max({_date('DOD')}) FROM beneficiaries b "
    f"WHERE {_nt('b.BeneID')} = c.BeneID), FALSE) AS after_death, c.claim_type = 'outpatient' AND EXISTS (SELECT 1 FROM "
    f"({_STAYS}) s WHERE s.BeneID = c.BeneID AND c.ClaimStartDt > s.a AND c.ClaimStartDt < s.d) AS during_stay "
    f"FROM ({_CLAIM_ROWS}) c) WHERE after_death OR during_stay")

_LEVEL = "concat_ws(',', " + ", ".join(
    f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in ("claim_type", "month", "label")) + ")"
CLAIM_TOTALS_SQL = (
    f"SELECT CASE WHEN {_LEVEL} = '' THEN 'total' ELSE {_LEVEL} END AS level, claim_type, month, label, count(*) AS claims, "
    f"count(DISTINCT BeneID) AS patients, COALESCE(sum(InscClaimAmtReimbursed), 0.0) AS total_reimbursed FROM ("
    f"SELECT c.*, CAST(date_trunc('month', ClaimStartDt) AS DATE) AS month, label FROM ({_CLAIM_ROWS}) c LEFT JOIN ("
    f"SELECT Provider, CAST(max(CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS INTEGER) AS label "
    f"FROM providers GROUP BY Provider) USING (Provider)) GROUP BY CUBE (claim_type, month, label)")

CLAIM_BURSTS_SQL = (
    f"SELECT Provider, min(day) AS first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS claims, "
    f"COALESCE(sum(amount), 0.0) AS total_reimbursed FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY Provider "
    f"ORDER BY day) AS INTEGER) AS run FROM (SELECT Provider, ClaimStartDt AS day, count(*) AS n, sum(InscClaimAmtReimbursed) "
    f"AS amount FROM ({_CLAIM_ROWS}) WHERE Provider IS NOT NULL AND ClaimStartDt IS NOT NULL GROUP BY ALL)) GROUP BY Provider, run")
