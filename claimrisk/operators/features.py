"""Per-provider feature blocks and the assembled feature matrix.

Aggregation happens **before** any join with the provider master: each claims
table is grouped by ``Provider`` once (with map-side partial aggregation, so a
provider holding a tenth of all claims does not land in one task as raw rows),
and only the per-provider results are joined. Beneficiaries are never
broadcast; they join the deduplicated provider–patient pairs by ``BeneID``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.schema import FEATURES, KEY, LABEL, Feature, block_features, feature_type


def _aggregate(feature: Feature) -> Column:
    src = F.col(feature.source)
    if feature.agg == "count_distinct":
        expr = F.count_distinct(src)
    elif feature.agg == "mean":
        expr = F.avg(src.cast("double"))
    elif feature.agg == "count":
        expr = F.count(src)
    elif feature.agg == "sum":
        expr = F.coalesce(F.sum(src.cast("bigint")), F.lit(0))
    else:
        raise ValueError(feature.agg)
    return expr.cast(feature_type(feature)).alias(feature.name)


def _modes(rows: DataFrame, feats: list[Feature]) -> DataFrame:
    """Most frequent non-null value per provider, the smallest on ties.

    Claims are first counted per provider and combination of values, in plain
    hash aggregates. Days and code counts take few values, so only those counts
    are sorted, never the claims. Providers without any value are absent.
    """
    counts = rows.groupBy(KEY, *sorted({f.source for f in feats})).agg(F.count("*").alias("_rows"))
    values = F.array(*[F.struct(F.lit(f.name).alias("name"), F.col(f.source).cast("bigint").alias("value"))
                       for f in feats])
    per_value = (counts.select(KEY, "_rows", F.inline(values)).where(F.col("value").isNotNull())
                 .groupBy(KEY, "name", "value").agg(F.sum("_rows").alias("_rows")))
    frequent = F.struct("_rows", (-F.col("value")).alias("low"))
    return per_value.groupBy(KEY).agg(*[
        (-F.max(F.when(F.col("name") == f.name, frequent))["low"]).cast(feature_type(f)).alias(f.name)
        for f in feats])


def _sums_and_modes(rows: DataFrame, feats: tuple[Feature, ...]) -> DataFrame:
    """Counts, sums, means and modes per provider in one pass over ``rows``.

    Rows are first summed per provider and combination of the values whose modes are wanted. As in ``_modes``,
    only these sums are sorted, never the rows.
    """
    modes = [f for f in feats if f.agg == "mode"]
    others = [f for f in feats if f.agg != "mode"]
    typed = {f.name: F.col(f.source).cast(feature_type(f)) for f in others if f.agg != "count"}
    sums = rows.groupBy(KEY, *[F.col(f.source).cast("bigint").alias(f.name) for f in modes]).agg(
        F.count("*").alias("_rows"), *[F.count(f.source).alias(f"{f.name}_n") for f in others],
        *[F.sum(c).alias(f"{f}_sum") for f, c in typed.items()])
    added = [c for c in sums.columns if c.endswith(("_n", "_sum"))]
    values = F.array(*[F.struct(F.lit(f.name).alias("name"), F.col(f.name).alias("value")) for f in modes])
    # Every sum stands beside each mode's value, and counts with the first mode only.
    once = F.col("name") == modes[0].name
    per_value = sums.select(KEY, "_rows", *added, F.inline(values)).groupBy(KEY, "name", "value").agg(
        F.sum("_rows").alias("_rows"), *[F.sum(F.when(once, F.col(c))).alias(c) for c in added])
    frequent = F.struct("_rows", (-F.col("value")).alias("low"))

    def result(f: Feature) -> Column:
        if f.agg == "mode":
            found = -F.max(F.when((F.col("name") == f.name) & F.col("value").isNotNull(), frequent))["low"]
        elif f.agg == "mean":
            found = F.try_divide(F.sum(f"{f.name}_sum"), F.sum(f"{f.name}_n"))
        else:
            found = F.coalesce(F.sum(f"{f.name}_{'n' if f.agg == 'count' else 'sum'}"), F.lit(0))
        return found.cast(feature_type(f)).alias(f.name)

    return per_value.groupBy(KEY).agg(*[result(f) for f in feats])


def _claim_aggregates(rows: DataFrame, feats: tuple[Feature, ...]) -> DataFrame:
    """Distinct claims and means in one aggregate, modes from value counts, joined on Provider.

    With a single distinct count Spark needs no row expansion.
    """
    plain = [f for f in feats if f.agg in ("count_distinct", "mean") and f.source != "BeneID"]
    modes = [f for f in feats if f.agg == "mode"]
    out = rows.groupBy(KEY).agg(*[_aggregate(f) for f in plain])
    if modes:
        out = out.join(_modes(rows, modes), KEY, "left")
    return out


def _patients_by_type(triples: DataFrame) -> DataFrame:
    """IP_Benf_Count and OP_Benf_Count from distinct (type, Provider, BeneID) triples."""
    return triples.groupBy(KEY).agg(
        F.count(F.when(F.col("_type") == "IP", F.col("BeneID"))).alias("IP_Benf_Count"),
        F.count(F.when(F.col("_type") == "OP", F.col("BeneID"))).alias("OP_Benf_Count"))


def _typed_triples(clean_ip: DataFrame, clean_op: DataFrame) -> DataFrame:
    """Distinct (type, Provider, BeneID) over both claims tables, non-null Provider."""
    ip = clean_ip.select(F.lit("IP").alias("_type"), KEY, "BeneID")
    op = clean_op.select(F.lit("OP").alias("_type"), KEY, "BeneID")
    return ip.unionByName(op).where(F.col(KEY).isNotNull()).distinct()


def claims_by_provider(clean: DataFrame, block: str) -> DataFrame:
    """Claim features of every non-null provider in a cleaned claims table."""
    feats = block_features(block)
    prefix = "IP" if block == "inpatient" else "OP"
    rows = clean.where(F.col(KEY).isNotNull())
    patients = (rows.select(KEY, "BeneID").distinct()
                .groupBy(KEY).agg(F.count("BeneID").alias(f"{prefix}_Benf_Count")))
    out = _claim_aggregates(rows, feats).join(patients, KEY, "inner")
    return out.select(KEY, *[f.name for f in feats])


def _distinct_master(master: DataFrame) -> DataFrame:
    return master.select(KEY).where(F.col(KEY).isNotNull()).distinct()


def _attach_to_master(master: DataFrame, block: DataFrame, feats: tuple[Feature, ...]) -> DataFrame:
    """One row per distinct master provider; counts of a provider without claims are 0."""
    joined = _distinct_master(master).join(block, KEY, "left")
    fills = {f.name: F.coalesce(F.col(f.name), F.lit(0).cast("bigint"))
             for f in feats if f.agg in ("count_distinct", "count", "sum")}
    return joined.withColumns(fills).select(KEY, *[f.name for f in feats])


def inpatient_features(master: DataFrame, clean_ip: DataFrame) -> DataFrame:
    """Eight inpatient features per distinct master provider."""
    feats = block_features("inpatient")
    return _attach_to_master(master, claims_by_provider(clean_ip, "inpatient"), feats)


def outpatient_features(master: DataFrame, clean_op: DataFrame) -> DataFrame:
    """Seven outpatient features per distinct master provider."""
    feats = block_features("outpatient")
    return _attach_to_master(master, claims_by_provider(clean_op, "outpatient"), feats)


def provider_patient_pairs(clean_ip: DataFrame, clean_op: DataFrame) -> DataFrame:
    """Distinct (Provider, BeneID) pairs over both claims tables; null Provider dropped.

    ``distinct`` plans as a partial aggregate per task before the shuffle, so a
    patient seen on many claims crosses the network once per task at most.
    """
    ip = clean_ip.select(KEY, "BeneID")
    op = clean_op.select(KEY, "BeneID")
    return ip.unionByName(op).where(F.col(KEY).isNotNull()).distinct()


def beneficiary_features(pairs: DataFrame, clean_benf: DataFrame) -> DataFrame:
    """Nineteen patient features per provider of the pairs (master or not).

    Each pair joins every beneficiary row with its BeneID, so a BeneID listed
    twice counts twice; a null BeneID never matches and unmatched pairs keep
    null attributes. The merge join keeps Spark from sending all patients through the
    driver where their compressed file looks small.
    """
    feats = block_features("beneficiary")
    benf_cols = sorted({f.source for f in feats} - {"BeneID"})
    benf = clean_benf.select(F.col("BeneID").alias("_bene"), *benf_cols)
    joined = pairs.join(benf.hint("merge"), pairs["BeneID"] == benf["_bene"], "left").drop("_bene")
    return _sums_and_modes(joined, feats)


def feature_matrix(master: DataFrame, clean_ip: DataFrame, clean_op: DataFrame,
                   clean_benf: DataFrame) -> DataFrame:
    """The whole preparation as one lazy plan from four cleaned inputs."""
    return matrix_from_provider_features(
        master, provider_features(clean_ip, clean_op, clean_benf))


def provider_features(clean_ip: DataFrame, clean_op: DataFrame,
                      clean_benf: DataFrame) -> DataFrame:
    """All 34 features of every provider seen on any claim, master or not.

    This is the expensive part of the preparation and does not depend on
    which master is scored, so training and scoring matrices share it. Each
    claims table is read by column-pruned scans: ids and amounts for distinct
    claims and means, dates and code slots for the modes, and the
    (type, Provider, BeneID) triples that give both the per-type patient
    counts and the provider–patient pairs. Counts of a provider without
    claims of one type stay null here and become 0 when a matrix is assembled.
    """
    triples = _typed_triples(clean_ip, clean_op)
    patients = _patients_by_type(triples)
    pairs = triples.select(KEY, "BeneID").distinct()
    ip = _claim_aggregates(clean_ip.where(F.col(KEY).isNotNull()), block_features("inpatient"))
    op = _claim_aggregates(clean_op.where(F.col(KEY).isNotNull()), block_features("outpatient"))
    benf = beneficiary_features(pairs, clean_benf)
    out = (patients.join(ip, KEY, "left").join(op, KEY, "left")
           .join(benf, KEY, "left"))
    return out.select(KEY, *[f.name for f in FEATURES])


def matrix_from_provider_features(master: DataFrame, per_provider: DataFrame) -> DataFrame:
    """One row per master row (repeats kept): master columns then the 34 features, nulls as 0."""
    master_cols = [c for c in (KEY, LABEL) if c in master.columns]
    out = master.select(*master_cols).join(per_provider.hint("merge"), KEY, "left")
    fills = {f.name: F.coalesce(F.col(f.name), F.lit(0).cast(feature_type(f)))
             for f in FEATURES}
    return out.withColumns(fills).select(*master_cols, *[f.name for f in FEATURES])
