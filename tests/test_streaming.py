"""Streaming jobs: final tables equal the batch results; restarts neither lose nor repeat rows."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimrisk.plans import preparation as P
from claimrisk.plans import reference_sql as R
from claimrisk.plans import training as TR
from claimrisk.streaming import claims as S

from oracle import same_rows


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    monkeypatch.setattr(S, "FILES_PER_BATCH", 1)


def _staged_copy(src: str, parts: int) -> str:
    """A folder with the five tables, claims split into ``parts`` files each."""
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for t in ("providers", "scoring_providers", "beneficiaries"):
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    for t in ("inpatient_claims", "outpatient_claims"):
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        folder = os.path.join(dst, f"{t}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return dst


def test_clean_stream_equals_batch(spark, sf001):
    out = S.stream_clean_inpatient_claims(spark, sf001)
    same_rows(out, sf001, R.CLEAN_INPATIENT_CLAIMS_SQL)


def test_restart_neither_loses_nor_repeats(spark, sf001):
    src = _staged_copy(sf001, 4)
    # First run sees only two of the four outpatient files.
    folder = os.path.join(src, "outpatient_claims.parquet")
    held = tempfile.mkdtemp(prefix="held-")
    for name in sorted(os.listdir(folder))[2:]:
        shutil.move(os.path.join(folder, name), os.path.join(held, name))
    first = S.stream_clean_outpatient_claims(spark, src).count()
    for name in os.listdir(held):
        shutil.move(os.path.join(held, name), os.path.join(folder, name))
    out = S.stream_clean_outpatient_claims(spark, src)
    assert first < out.count()
    same_rows(out, src, R.CLEAN_OUTPATIENT_CLAIMS_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_provider_totals_daily_volume_and_bursts(spark, request, scale):
    src = _staged_copy(request.getfixturevalue(scale), 3)
    same_rows(S.stream_provider_claim_totals(spark, src), src, R.PROVIDER_CLAIM_TOTALS_SQL)
    same_rows(S.stream_daily_claim_volume(spark, src), src, R.DAILY_CLAIM_VOLUME_SQL)
    same_rows(S.stream_provider_claim_bursts(spark, src), src, R.CLAIM_BURSTS_SQL)


def test_late_claims_join_bursts_without_state_per_day(spark, sf001):
    src = _staged_copy(sf001, 3)
    held = tempfile.mkdtemp(prefix="held-")
    folder = os.path.join(src, "outpatient_claims.parquet")
    late = sorted(os.listdir(folder))[0]
    shutil.move(os.path.join(folder, late), held)
    S.stream_provider_claim_bursts(spark, src)
    shutil.move(os.path.join(held, late), folder)
    same_rows(S.stream_provider_claim_bursts(spark, src), src, R.CLAIM_BURSTS_SQL)
    assert not os.path.exists(os.path.join(P.T.stream_dir(spark, src), "_checkpoints", "claim_bursts", "state"))


def test_replayed_batch_is_idempotent(spark, sf001):
    src = _staged_copy(sf001, 3)
    S.stream_provider_claim_totals(spark, src)
    # Forget that the last batch committed, as after a crash before the commit.
    ckpt = os.path.join(P.T.stream_dir(spark, src), "_checkpoints",
                        "provider_totals", "rows", "commits")
    last = max(os.listdir(ckpt), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(ckpt, last))
    crc = os.path.join(ckpt, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    same_rows(S.stream_provider_claim_totals(spark, src), src, R.PROVIDER_CLAIM_TOTALS_SQL)


def test_incremental_matrix_equals_batch_matrix(spark, sf001):
    src = _staged_copy(sf001, 3)
    got = S.incremental_feature_matrix_upsert(spark, src)
    expected = P.build_training_matrix(spark, src).where("Provider IS NOT NULL").distinct()
    assert got.count() == expected.select("Provider").distinct().count()
    assert got.exceptAll(expected).count() == 0


def test_compacted_log_reads_the_same(spark, sf001, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 1)
    src = _staged_copy(sf001, 4)
    out = S.stream_provider_claim_totals(spark, src)
    snapshots = os.path.join(P.T.stream_dir(spark, src), "provider_totals",
                             "rows_snapshots")
    assert os.path.isdir(snapshots) and os.listdir(snapshots)
    same_rows(out, src, R.PROVIDER_CLAIM_TOTALS_SQL)


def test_incremental_matrix_survives_a_replayed_batch(spark, sf001):
    src = _staged_copy(sf001, 3)
    first = S.incremental_feature_matrix_upsert(spark, src).collect()
    ckpt = os.path.join(P.T.stream_dir(spark, src), "_checkpoints",
                        "feature_matrix", "commits")
    last = max(os.listdir(ckpt), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(ckpt, last))
    crc = os.path.join(ckpt, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = S.incremental_feature_matrix_upsert(spark, src).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first))


def test_what_the_incremental_matrix_keeps_is_in_proportion_to_its_claims(spark, sf01):
    def size(folder: str) -> int:
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    src = _staged_copy(sf01, 1)
    S.incremental_feature_matrix_upsert(spark, src).count()
    claims = sum(size(os.path.join(src, f"{t}.parquet")) for t in S.CLAIM_TABLES.values())
    assert size(P.T.stream_dir(spark, src)) < 2 * claims


def test_provider_added_after_a_snapshot_is_listed(spark, sf001, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 1)
    src = _staged_copy(sf001, 3)
    before = S.incremental_feature_matrix_upsert(spark, src).count()
    path = os.path.join(src, "providers.parquet")
    master = pq.read_table(path)
    new = master.slice(0, 1).to_pydict() | {"Provider": ["PRV-added"], "PotentialFraud": ["Yes"]}
    pq.write_table(pa.concat_tables([master, pa.table(new, schema=master.schema)]), path)
    after = S.incremental_feature_matrix_upsert(spark, src)
    assert after.count() == before + 1
    row = after.where("Provider = 'PRV-added'").first()
    assert (row["PotentialFraud"], row["IP_Claim_Count"], row["OP_Claim_Count"]) == (1, 0, 0)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_risk_scores_follow_arriving_claims(spark, request, scale):
    src = _staged_copy(request.getfixturevalue(scale), 2)
    held = tempfile.mkdtemp(prefix="held-")
    folder = os.path.join(src, "outpatient_claims.parquet")
    late = sorted(os.listdir(folder))[0]  # the earliest claims arrive last, after a restart
    shutil.move(os.path.join(folder, late), held)
    S.stream_provider_risk_scores(spark, src)
    shutil.move(os.path.join(held, late), folder)
    got = S.stream_provider_risk_scores(spark, src)
    counts = P.build_scoring_matrix(spark, src).select("Provider", "IP_Claim_Count", "OP_Claim_Count").distinct()
    expected = counts.join(TR.score_new_providers(spark, src).distinct(), "Provider")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
