"""Structured Streaming jobs over the claims tables.

Sources are the claims tables read as file streams (up to ``FILES_PER_BATCH``
files per micro-batch), so new claim files dropped next to the table are picked up
on the next run. Progress lives in a checkpoint under the shared work
folder; a stopped job restarts from it.

Sinks are exactly-once in two ways:

* clean claims are appended with Spark's Parquet file sink, whose commit log
  skips a batch that was already written;
* keyed results (provider totals, daily volumes, the feature matrix) go
  through ``foreachBatch`` into an :class:`UpdateLog`: each batch writes the
  rows it changed into its own ``batch_id=<n>`` folder, replacing that folder
  if the batch is retried, and the current table is the latest row per key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimrisk.functions.columns import iso_date, nan_to_null, null_tokens
from claimrisk.operators import clean as C
from claimrisk.operators import partials as PP
from claimrisk.operators.models import score
from claimrisk.operators.scoring import predictions_from_probability
from claimrisk.plans.training import load_deployed_model
from claimrisk.schema import EXPECTED_COLUMNS, FEATURES, KEY, LABEL, feature_type
from claimrisk.sources import tables as T

CLAIM_TABLES = {"inpatient": "inpatient_claims", "outpatient": "outpatient_claims"}
COMPACT_EVERY = 20
FILES_PER_BATCH = 1000
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on the executors' disks, as one row per claim doesn't fit their memory for good.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# ------------------------------------------------------------------ sources


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def claims_stream(spark: SparkSession, source_dir: str, table: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """A claims table as a file stream, conformed to its declared types by name.

    ``source_dir/<table>.parquet`` may be one file or a folder of files; new
    files in that folder arrive as new micro-batches.
    """
    fmt = T.input_format(spark)
    path = T.table_path(source_dir, table, fmt)
    reader = spark.readStream.format(fmt).option(
        "maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        schema = ", ".join(f"`{c}` string" for c in header)
        reader = reader.option("header", True).option("escape", '"').option(
            "multiLine", T.csv_line_breaks(spark))
    else:
        schema = spark.read.parquet(path).schema
    reader = reader.schema(schema)
    if _is_dir(spark, path):
        raw = reader.load(path)
    else:
        raw = reader.option("pathGlobFilter", f"{table}.{fmt}").load(source_dir.rstrip("/"))
    return T.conform(raw, EXPECTED_COLUMNS[table])


def _stream_dir(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    base = T.stream_dir(spark, source_dir)
    return f"{base}/{name}", f"{base}/_checkpoints/{name}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------- update log


class UpdateLog:
    """A keyed table kept as an append-only log of per-batch changes.

    ``write`` stores the changed rows of one batch under ``batch_id=<n>``
    (overwriting a retried batch, so replays are idempotent); ``read`` keeps,
    per key, the row of the latest batch. Every ``compact_every`` batches the
    current table is written as a snapshot (``<path>_snapshots/upto=<n>``),
    so a read touches the newest complete snapshot and later batches only.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = COMPACT_EVERY if compact_every is None else compact_every

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}_snapshots"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.compact_every > 0 and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(rows.sparkSession, batch_id)

    def _snapshots(self, spark: SparkSession) -> list[int]:
        """Batch ids of complete snapshots (those with a success marker)."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshot_root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the table as of batch ``upto`` as a snapshot."""
        self.read(spark, upto=upto, below=True).write.mode("overwrite").parquet(
            f"{self.snapshot_root}/upto={upto}")

    def read(self, spark: SparkSession, upto: int | None = None, below: bool = False) -> DataFrame:
        """Latest row per key, as of batch ``upto`` (default: the newest batch)."""
        log = spark.read.parquet(self.path)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        usable = [n for n in self._snapshots(spark)
                  if upto is None or (n < upto if below else n <= upto)]
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        if usable:
            base = usable[-1]
            snap = spark.read.parquet(f"{self.snapshot_root}/upto={base}").select(
                *self.keys, *values).withColumn("batch_id", F.lit(base).cast(
                    dict(log.dtypes)["batch_id"]))
            log = log.where(F.col("batch_id") > base).unionByName(snap)
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _started(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query that keeps its state on disk; other streams of the session keep their settings."""
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def _upsert_stream(stream: DataFrame, log: UpdateLog, checkpoint: str,
                   transform: Callable[[DataFrame, int], DataFrame] | None = None,
                   mode: str = "update") -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        log.write(rows, batch_id)

    _run(_started(stream.writeStream.outputMode(mode).foreachBatch(sink)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True), stream.sparkSession))


# ------------------------------------------------------------- clean claims


def stream_clean_claims(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """Clean a claims stream row by row and append it to a clean claims table."""
    table = CLAIM_TABLES[kind]
    out, ckpt = _stream_dir(spark, source_dir, f"clean_{table}")
    cleaned = C.clean_claims(claims_stream(spark, source_dir, table), kind)
    q = (cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    _run(q)
    return spark.read.parquet(out)


def stream_clean_inpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient claims cleaned as a stream into an append-only clean table."""
    return stream_clean_claims(spark, source_dir, "inpatient")


def stream_clean_outpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outpatient claims cleaned as a stream into an append-only clean table."""
    return stream_clean_claims(spark, source_dir, "outpatient")


# ------------------------------------------------------------------- totals


def _both_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = []
    for kind, table in CLAIM_TABLES.items():
        s = claims_stream(spark, source_dir, table)
        parts.append(s.select(
            F.lit(kind).alias("claim_type"),
            null_tokens(KEY).alias(KEY), null_tokens("ClaimID").alias("ClaimID"),
            nan_to_null(F.col("InscClaimAmtReimbursed").cast("double")).alias("amount"),
            null_tokens("ClaimStartDt").alias("ClaimStartDt")))
    return parts[0].unionByName(parts[1])


def stream_provider_claim_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-provider claim rows, distinct claims, inpatient rows and amounts.

    Two stateful queries share the sources: one keeps row counts and sums per
    provider; the other deduplicates (Provider, ClaimID) in the state store
    and counts distinct claims. Each emits only changed providers per batch.
    """
    out, ckpt = _stream_dir(spark, source_dir, "provider_totals")
    claims = _both_claims(spark, source_dir).where(F.col(KEY).isNotNull())
    rows = claims.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum((F.col("claim_type") == "inpatient").cast("bigint")).alias("inpatient_rows"),
        F.sum("amount").alias("total_reimbursed"))
    rows_log = UpdateLog(f"{out}/rows", [KEY])
    _upsert_stream(rows, rows_log, f"{ckpt}/rows")
    distinct = (claims.where(F.col("ClaimID").isNotNull())
                .dropDuplicates([KEY, "ClaimID"]).groupBy(KEY)
                .agg(F.count(F.lit(1)).alias("distinct_claims")))
    distinct_log = UpdateLog(f"{out}/distinct", [KEY])
    _upsert_stream(distinct, distinct_log, f"{ckpt}/distinct")
    return (rows_log.read(spark).join(distinct_log.read(spark), KEY, "left")
            .select(KEY, "claim_rows",
                    F.coalesce("distinct_claims", F.lit(0)).cast("bigint").alias("distinct_claims"),
                    "inpatient_rows",
                    F.coalesce("total_reimbursed", F.lit(0.0)).alias("total_reimbursed")))


def stream_daily_claim_volume(spark: SparkSession, source_dir: str,
                              lateness: str | None = None) -> DataFrame:
    """Claims and amounts per claim start day and type, late arrivals included.

    The state holds one row per (claim type, day), so it grows with the
    calendar span, not with the claims: every late claim can count, however
    late. ``lateness`` (for example ``"300 days"``) adds a watermark that
    closes days that much older than the latest day seen, for feeds whose
    span is open-ended; a single far-future date then closes every day
    before it, so it is off by default.
    """
    out, ckpt = _stream_dir(spark, source_dir, "daily_volume")
    claims = (_both_claims(spark, source_dir)
              .withColumn("day", iso_date("ClaimStartDt"))
              .where(F.col("day").isNotNull())
              .withColumn("event_time", F.col("day").cast("timestamp")))
    if lateness:
        claims = claims.withWatermark("event_time", lateness)
    daily = claims.groupBy("claim_type", "event_time").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("total_reimbursed"))
    log = UpdateLog(out, ["claim_type", "day"])
    _upsert_stream(daily, log, ckpt, transform=lambda b, _: b.select(
        "claim_type", F.to_date("event_time").alias("day"), "claims",
        F.coalesce("total_reimbursed", F.lit(0.0)).alias("total_reimbursed")))
    return log.read(spark).select("claim_type", "day", "claims", "total_reimbursed")


def stream_provider_claim_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's runs of successive days with new claims, kept current as claims arrive.

    A table holds the claims of every provider and day. A batch adds its own to the days of the providers that it names
    and replaces all their bursts, so a late claim can lengthen a burst or join two. No earlier claim is read again.
    Claims without a provider or a valid start are left out.
    """
    out, ckpt = _stream_dir(spark, source_dir, "claim_bursts")
    days, bursts = UpdateLog(f"{out}/days", [KEY, "day"]), UpdateLog(f"{out}/bursts", [KEY])
    claims = _both_claims(spark, source_dir).select(KEY, iso_date("ClaimStartDt").alias("day"), "amount").where(
        F.col(KEY).isNotNull() & F.col("day").isNotNull())

    def replace_bursts(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(KEY, "day").agg(F.count("*").alias("claims"), F.sum("amount").alias("amount"))
        if batch_id > 0:
            before = days.read(spark, upto=batch_id - 1).join(batch.select(KEY).distinct(), KEY, "left_semi")
            new = new.unionByName(before).groupBy(KEY, "day").agg(
                F.sum("claims").alias("claims"), F.sum("amount").alias("amount"))
        days.write(new, batch_id)
        own = spark.read.schema(new.schema).parquet(f"{days.path}/batch_id={batch_id}")
        # Days of one run keep their distance to the row number.
        place = F.row_number().over(Window.partitionBy(KEY).orderBy("day"))
        runs = own.withColumn("run", F.date_sub("day", place)).groupBy(KEY, "run").agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("claims").alias("claims"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_reimbursed"))
        burst = F.struct("first_day", "last_day", "claims", "total_reimbursed")
        bursts.write(runs.groupBy(KEY).agg(F.collect_list(burst).alias("bursts")), batch_id)

    _run(claims.writeStream.outputMode("append").foreachBatch(replace_bursts)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    return bursts.read(spark).select(KEY, F.inline("bursts"))


# ------------------------------------------------------- features kept current


def _follow_features(spark: SparkSession, source_dir: str, name: str,
                     replace_rows: Callable[[DataFrame, int], None]) -> None:
    """Keep provider features current as claims arrive, and hand on those of every batch's providers.

    A table remembers which claims and patients each provider had, so that only new ones count. A batch adds
    its partial results to those of its providers, which are kept in another table, and reads no earlier claim.
    """
    out, ckpt = _stream_dir(spark, source_dir, name)
    benf = C.clean_beneficiaries(T.read_input(spark, source_dir, "beneficiaries"), "keep")
    partials, seen = UpdateLog(f"{out}/partials", PP.PARTIAL_KEYS), f"{out}/ids"
    inpatient, outpatient = (C.clean_claims(claims_stream(spark, source_dir, table), kind).withColumn("kind", F.lit(kind))
                             for kind, table in CLAIM_TABLES.items())
    arriving = inpatient.unionByName(outpatient, allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        claims = {kind: batch.where(F.col("kind") == kind) for kind in CLAIM_TABLES}
        ids = PP.claim_ids(claims["inpatient"], "inpatient").union(PP.claim_ids(claims["outpatient"], "outpatient")).distinct()
        if batch_id > 0:
            earlier = batch.sparkSession.read.parquet(seen).where(F.col("batch_id") < batch_id)
            ids = ids.join(earlier, [KEY, "item", "id"], "left_anti")
        T.write_table(ids, f"{seen}/batch_id={batch_id}")
        new = PP.id_partials(batch.sparkSession.read.schema(ids.schema).parquet(f"{seen}/batch_id={batch_id}"), benf)
        for kind, rows in claims.items():
            new = new.union(PP.claim_partials(rows, kind))
        touched = batch.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        if batch_id > 0:
            before = partials.read(spark, upto=batch_id - 1).join(touched, KEY, "left_semi")
            new = new.unionByName(before)
        partials.write(PP.merge_partials(new), batch_id)
        now = spark.read.parquet(f"{partials.path}/batch_id={batch_id}")
        replace_rows(touched.join(PP.features_from_partials(now), KEY, "left"), batch_id)

    _run(arriving.writeStream.outputMode("append").foreachBatch(sink)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())


def _filled(df: DataFrame) -> list[F.Column]:
    """All features, with 0 where a provider has no value."""
    return [F.coalesce(F.col(f.name) if f.name in df.columns else F.lit(None), F.lit(0)).cast(feature_type(f)).alias(f.name)
            for f in FEATURES]


def incremental_feature_matrix_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the training matrix current as claims arrive, replacing the rows of the providers they name.

    The master as it is now decides which providers the result lists; those without claims have features
    of 0. Of a provider with several labels the largest counts. Patients count with the attributes they
    have when a provider first sees them.
    """
    log = UpdateLog(f"{_stream_dir(spark, source_dir, 'feature_matrix')[0]}/matrix", [KEY])
    _follow_features(spark, source_dir, "feature_matrix", log.write)
    master = (C.encode_fraud_label(C.load_providers(T.read_input(spark, source_dir, "providers")))
              .where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(LABEL).alias(LABEL)))
    matrix = master.join(log.read(spark), KEY, "left")
    return matrix.select(KEY, LABEL, *_filled(matrix))


def stream_provider_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the fraud score of every unlabelled provider current as claims arrive.

    The saved deployed model scores the providers that a batch names; it is trained only if there is none yet,
    and never refitted. Providers without any claim have the score of empty features.
    """
    model, path = load_deployed_model(spark, source_dir)
    name = f"risk_scores-{hashlib.md5(path.encode()).hexdigest()[:10]}"
    log = UpdateLog(f"{_stream_dir(spark, source_dir, name)[0]}/scores", [KEY])
    counts = ["IP_Claim_Count", "OP_Claim_Count"]
    master = C.load_providers(T.read_input(spark, source_dir, "scoring_providers")).select(KEY).where(
        F.col(KEY).isNotNull()).distinct()

    def scored(rows: DataFrame) -> DataFrame:
        filled = rows.select(KEY, *_filled(rows))
        return predictions_from_probability(score(model, filled), "p", keep=counts)

    def replace_scores(rows: DataFrame, batch_id: int) -> None:
        log.write(scored(rows.join(master, KEY, "left_semi")), batch_id)

    _follow_features(spark, source_dir, name, replace_scores)
    known = log.read(spark)
    unseen = scored(master.join(known, KEY, "left_anti"))
    return known.join(master, KEY, "left_semi").unionByName(unseen).select(
        KEY, *counts, "predictions", "Fraud_Probability")


__all__ = [
    "UpdateLog", "claims_stream", "incremental_feature_matrix_upsert",
    "stream_clean_inpatient_claims", "stream_clean_outpatient_claims",
    "stream_daily_claim_volume", "stream_provider_claim_bursts", "stream_provider_claim_totals", "stream_provider_risk_scores",
]
