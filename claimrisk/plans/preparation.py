"""Preparation jobs: raw inputs to cleaned tables and the provider feature matrix.

Each public function takes ``(spark, source_dir)`` where ``source_dir`` holds
the five input tables as ``<name>.parquet``, and returns a DataFrame. The two
matrix builds write their result under the shared work folder and return the
written table, so downstream jobs reuse it instead of recomputing it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators import clean as C
from claimrisk.operators import features as FT
from claimrisk.operators.quality import matrix_checks
from claimrisk.operators.scoring import align_features
from claimrisk.schema import FEATURE_NAMES, FEATURES, KEY, LABEL, feature_type
from claimrisk.sources import tables as T

log = logging.getLogger("claimrisk")

DEFAULT_TRIAL_ROWS = 5000


# ------------------------------------------------------------------ cleaning


def load_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled provider master as stored, label still text; fails when empty."""
    return C.load_providers(T.read_input(spark, source_dir, "providers"))


def load_scoring_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.load_providers(T.read_input(spark, source_dir, "scoring_providers"))


_COUNTED: set[tuple[str, str]] = set()


def _count_bad_dates(spark: SparkSession, source_dir: str, table: str) -> None:
    """Log how many dates of a claims table fail to parse, once per state of its files.

    Reads nothing but the date columns, so the scans of the actual job stay free of it.
    """
    key = (spark.sparkContext.applicationId, T.input_fingerprint(spark, source_dir, [table]))
    if key not in _COUNTED:
        _COUNTED.add(key)
        C.count_date_failures(T.read_input(spark, source_dir, table), table)


def clean_inpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-claim stay days, claim days and filled code-slot counts of inpatient claims."""
    _count_bad_dates(spark, source_dir, "inpatient_claims")
    return C.clean_inpatient(T.read_input(spark, source_dir, "inpatient_claims"))


def clean_outpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-claim claim days and filled code-slot counts of outpatient claims."""
    _count_bad_dates(spark, source_dir, "outpatient_claims")
    return C.clean_outpatient(T.read_input(spark, source_dir, "outpatient_claims"))


def clean_beneficiaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beneficiaries with 0/1 flags, unmapped whole numbers kept, demographics dropped."""
    return C.clean_beneficiaries(T.read_input(spark, source_dir, "beneficiaries"), "keep")


def clean_beneficiaries_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beneficiaries with 0/1 flags and every unmapped value nulled."""
    return C.clean_beneficiaries(T.read_input(spark, source_dir, "beneficiaries"), "null")


def encode_fraud_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows with the label as 1 (exactly ``Yes``), 0 (exactly ``No``) or null."""
    return C.encode_fraud_label(load_providers(spark, source_dir))


# ------------------------------------------------------------ feature blocks


def provider_patient_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (Provider, BeneID) pairs seen on any claim."""
    return FT.provider_patient_pairs(clean_inpatient_claims(spark, source_dir),
                                     clean_outpatient_claims(spark, source_dir))


def inpatient_provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight inpatient features per distinct master provider."""
    return FT.inpatient_features(load_providers(spark, source_dir),
                                 clean_inpatient_claims(spark, source_dir))


def outpatient_provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven outpatient features per distinct master provider."""
    return FT.outpatient_features(load_providers(spark, source_dir),
                                  clean_outpatient_claims(spark, source_dir))


def beneficiary_provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nineteen patient features per provider seen on any claim."""
    return FT.beneficiary_features(provider_patient_pairs(spark, source_dir),
                                   clean_beneficiaries(spark, source_dir))


# ------------------------------------------------------------------ matrices


def _clean_inputs(spark: SparkSession, source_dir: str,
                  nrows: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned inpatient, outpatient and beneficiary tables, validated once."""
    for name in ("beneficiaries", "inpatient_claims", "outpatient_claims"):
        T.read_input(spark, source_dir, name)  # names missing columns, refuses empty input
    ip_raw = T.conform(T.read_raw(spark, source_dir, "inpatient_claims"),
                       T.EXPECTED_COLUMNS["inpatient_claims"])
    op_raw = T.conform(T.read_raw(spark, source_dir, "outpatient_claims"),
                       T.EXPECTED_COLUMNS["outpatient_claims"])
    benf_raw = T.conform(T.read_raw(spark, source_dir, "beneficiaries"),
                         T.EXPECTED_COLUMNS["beneficiaries"])
    if nrows is not None:
        ip_raw, op_raw, benf_raw = (d.limit(nrows) for d in (ip_raw, op_raw, benf_raw))
    return (C.clean_inpatient(ip_raw), C.clean_outpatient(op_raw),
            C.clean_beneficiaries(benf_raw, "keep"))


def _matrix_plan(spark: SparkSession, source_dir: str, master: DataFrame,
                 nrows: int | None = None) -> DataFrame:
    """The feature matrix for ``master`` as one lazy plan over the inputs."""
    return FT.feature_matrix(master, *_clean_inputs(spark, source_dir, nrows))


def provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of every provider seen on any claim, written once per state of the inputs.

    Both matrices are joins of their master against this table, so the
    claims are scanned and aggregated once for training and scoring together.
    Unparseable date values met on the way are counted and logged.
    """
    path = f"{T.dataset_dir(spark, source_dir)}/provider_features"

    def build() -> DataFrame:
        for table in ("inpatient_claims", "outpatient_claims"):
            _count_bad_dates(spark, source_dir, table)
        return FT.provider_features(*_clean_inputs(spark, source_dir))

    return T.materialize(spark, path, build)


def provider_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 34 features of every provider seen on any claim, in or out of a master.

    Useful to look at providers that no master lists yet (claims of unknown
    providers are a fraud signal of their own); missing counts are 0 as in
    the matrices.
    """
    per_provider = provider_features(spark, source_dir)
    fills = {f.name: F.coalesce(F.col(f.name), F.lit(0).cast(feature_type(f)))
             for f in FEATURES}
    return per_provider.withColumns(fills)


def _write_matrix(spark: SparkSession, source_dir: str, master: DataFrame, name: str) -> DataFrame:
    path = f"{T.dataset_dir(spark, source_dir)}/{name}"
    return T.materialize(spark, path, lambda: FT.matrix_from_provider_features(
        master, provider_features(spark, source_dir)))


def training_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written training matrix, built once per state of the inputs."""
    return build_training_matrix(spark, source_dir)


def scoring_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written scoring matrix, built once per state of the inputs."""
    return build_scoring_matrix(spark, source_dir)


def build_training_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled master → one row of 34 features per master row, written as a table."""
    master = C.encode_fraud_label(load_providers(spark, source_dir))
    return _write_matrix(spark, source_dir, master, "training_matrix")


def build_scoring_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unlabelled master → one row of 34 features per master row, written as a table."""
    master = load_scoring_providers(spark, source_dir).select(KEY)
    return _write_matrix(spark, source_dir, master, "scoring_matrix")


def feature_matrix_on_row_limit(spark: SparkSession, source_dir: str,
                                nrows: int = DEFAULT_TRIAL_ROWS) -> DataFrame:
    """Trial run: the training matrix from only the first ``nrows`` rows of each input.

    References between the cut tables break (a claim may lose its provider),
    which is acceptable for a quick look at the pipeline's shape.
    """
    master = C.encode_fraud_label(
        C.load_providers(T.read_input(spark, source_dir, "providers").limit(nrows)))
    return _matrix_plan(spark, source_dir, master, nrows=nrows)



MATRIX_COLUMNS: tuple[tuple[str, str], ...] = (
    ((KEY, "string"), (LABEL, "int")) + tuple((f.name, feature_type(f)) for f in FEATURES))


def export_feature_matrix_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the training matrix as headed CSV and read it back by column name."""
    path = f"{T.dataset_dir(spark, source_dir)}/training_matrix_csv"
    if not T.is_complete(spark, path):
        T.write_csv(training_matrix(spark, source_dir), path)
    return T.read_csv(spark, path, MATRIX_COLUMNS)


def write_prediction_input(spark: SparkSession, source_dir: str, output_path: str) -> DataFrame:
    """The scoring matrix as headed CSV at ``output_path``, replacing earlier output there."""
    T.write_csv(scoring_matrix(spark, source_dir), output_path)
    return T.read_csv(spark, output_path, [c for c in MATRIX_COLUMNS if c[0] != LABEL])


def prepare_prediction_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepare new data for prediction and write it as headed CSV under the work folder."""
    return write_prediction_input(
        spark, source_dir,
        f"{T.dataset_dir(spark, source_dir)}/Data/Processed/prediction_input_data.csv")


def align_scoring_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoring matrix conformed to the training feature list, as doubles."""
    train_cols = [c for c in training_matrix(spark, source_dir).columns if c not in (KEY, LABEL)]
    return align_features(scoring_matrix(spark, source_dir), train_cols)


def preview_feature_matrix(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` training matrix rows by provider id."""
    return training_matrix(spark, source_dir).orderBy(KEY).limit(n)


def feature_matrix_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count against the master, null feature cells and patient-count consistency."""
    return matrix_checks(T.read_raw(spark, source_dir, "providers"),
                         training_matrix(spark, source_dir), FEATURE_NAMES)


def labelled_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training matrix with repeated rows collapsed and unknown labels dropped."""
    return training_matrix(spark, source_dir).distinct().where(F.col(LABEL).isNotNull())
