"""Validation and profiling of the inputs and of the feature matrix.

Every check is one aggregate per table (several counts in a single pass), not
one action per figure. Lookups of claims against the masters aggregate the
claims per key first and join only the per-key counts, so a provider that
holds a tenth of all claims does not become one oversized join partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.functions.columns import iso_date, null_tokens, row_identity
from claimrisk.schema import EXPECTED_COLUMNS, KEY, LABEL, NULL_TOKENS


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name) for every expected raw column a table lacks."""
    rows = []
    for name, df in tables.items():
        present = set(df.columns)
        rows += [(name, c) for c, _ in EXPECTED_COLUMNS[name] if c not in present]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def date_parse_audit(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per date column: values present but not valid dates, and missing values."""
    parts = []
    for name, (df, columns) in tables.items():
        aggs = []
        for c in columns:
            raw = null_tokens(c) if c in df.columns else F.lit(None).cast("string")
            aggs += [F.count_if(raw.isNotNull() & iso_date(raw).isNull()).alias(f"f_{c}"),
                     F.count_if(raw.isNull()).alias(f"m_{c}")]
        counts = df.agg(*aggs)
        stack = ", ".join(f"'{c}', f_{c}, m_{c}" for c in columns)
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(columns)}, {stack}) AS (column_name, failed, missing)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("failed").cast("bigint"),
                      F.col("missing").cast("bigint"))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns and rows left after collapsing exact repeats, per table.

    One grouping by the rows' hashes gives both figures in a single pass: the
    number of groups and the sum of their sizes.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*row_identity(df)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put the one row of ``right`` beside every row of ``left``, wherever these are."""
    return (left.withColumn("_one", F.lit(1))
            .join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def distinct_provider_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored rows and distinct non-null Provider text per provider master."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(KEY).alias("distinct_providers"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(df: DataFrame, name: str):
    typ = dict(df.dtypes)[name]
    c = F.col(name)
    if typ == "string":
        return c.isNull() | c.isin(list(NULL_TOKENS))
    if typ in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column of each table, plus a ``*`` total per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count_if(_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)]
        counts = df.agg(*aggs)
        total = " + ".join(f"c{i}" for i in range(len(cols))) or "0"
        pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(cols) + 1}, {pairs}, '*', {total}) AS (column_name, missing)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("missing").cast("bigint"))


def class_balance(encoded_master: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per known label value, most frequent first, with their share."""
    known = encoded_master.where(F.col(label).isNotNull())
    counts = known.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class after the aggregate, so a single window gives the total.
    total = F.sum("rows").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("rows") / total)
            .orderBy(F.desc("rows"), "label"))


def feature_parity(spark: SparkSession, training_columns: Sequence[str],
                   scoring_columns: Sequence[str]) -> DataFrame:
    """Training and scoring feature names compared position by position."""
    n = max(len(training_columns), len(scoring_columns))
    rows = []
    for i in range(n):
        t = training_columns[i] if i < len(training_columns) else None
        s = scoring_columns[i] if i < len(scoring_columns) else None
        rows.append((i + 1, t, s, t is not None and s is not None and t == s))
    return spark.createDataFrame(
        rows, "position int, training_column string, scoring_column string, same boolean")


def duplicate_claims(tables: Mapping[str, DataFrame], claim_id: str = "ClaimID") -> DataFrame:
    """Exact repeated rows and claim ids carrying conflicting versions, per table.

    Rows are grouped by every column (one group per distinct version), then by
    claim id; both steps aggregate map-side before shuffling.
    """
    parts = []
    for name, df in tables.items():
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_claim = versions.groupBy(claim_id).agg(F.sum("_n").alias("_rows"),
                                                   F.count(F.lit(1)).alias("_versions"))
        parts.append(per_claim.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(claim_id).alias("distinct_claims"),
            F.coalesce(F.sum(F.col("_rows") - F.col("_versions")), F.lit(0))
            .cast("bigint").alias("exact_repeats"),
            F.count_if(F.col("_versions") >= 2).alias("conflicting_claims")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reference_counts(ids: DataFrame, key: str, known: DataFrame, label: str) -> DataFrame:
    """Rows, rows with a null ``key`` and rows whose ``key`` is in no row of ``known``.

    Claims are counted per key first; only the per-key counts meet the known
    keys, so the join is as large as the number of distinct keys, not claims.
    """
    per_key = ids.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    known_keys = (known.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
                  .distinct().withColumn("_known", F.lit(True)))
    tagged = per_key.join(known_keys, per_key[key] == known_keys["_k"], "left")
    return tagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias(f"null_{label}"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("_known").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias(f"unknown_{label}"))


def unknown_references(claims: Mapping[str, DataFrame], providers: DataFrame,
                       beneficiaries: DataFrame) -> DataFrame:
    """Per claims table: claims with a null or unknown provider or patient."""
    parts = []
    for name, df in claims.items():
        ids = df.select(null_tokens(KEY).alias(KEY), null_tokens("BeneID").alias("BeneID"))
        prov = _reference_counts(ids, KEY, providers, "provider")
        bene = _reference_counts(ids, "BeneID", beneficiaries, "bene").drop("rows")
        parts.append(one_row_join(prov, bene).select(
            F.lit(name).alias("table_name"), "rows", "null_provider", "unknown_provider",
            "null_bene", "unknown_bene"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def matrix_checks(master: DataFrame, matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row of consistency figures for a feature matrix against its master."""
    null_cells = sum((F.col(f).isNull().cast("bigint") for f in features), F.lit(0).cast("bigint"))
    violations = ((F.col("IP_Benf_Count") > F.col("Total_Beneficiaries"))
                  | (F.col("OP_Benf_Count") > F.col("Total_Beneficiaries")))
    m = master.agg(F.count(F.lit(1)).alias("master_rows"))
    label_nulls = (F.count_if(F.col(LABEL).isNull()) if LABEL in matrix.columns
                   else F.lit(None).cast("bigint"))
    x = matrix.agg(F.count(F.lit(1)).alias("matrix_rows"),
                   F.count_distinct(KEY).alias("distinct_providers"),
                   F.sum(null_cells).cast("bigint").alias("null_feature_cells"),
                   F.count_if(violations).alias("benf_violations"),
                   label_nulls.alias("null_labels"))
    return one_row_join(m, x).select(
        "master_rows", "matrix_rows", "distinct_providers",
        F.coalesce("null_feature_cells", F.lit(0).cast("bigint")).alias("null_feature_cells"),
        "benf_violations", F.col("null_labels").cast("bigint"))
