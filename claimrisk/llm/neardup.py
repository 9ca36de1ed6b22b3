"""Near-duplicate documents by one-permutation MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm.components import connected_components
from claimrisk.llm.storage import discard, saved
from claimrisk.llm.words import mix, shingle_hashes, slices, split_words

_NONE = np.uint64(2**64 - 1)

#: Buckets of three bands that a document enters in each later round, per band.
BUCKETS_PER_BAND = 1

#: A round that links at most one in so many documents is the last one.
DOCUMENTS_PER_LINK = 100


def one_permutation_signatures(row: np.ndarray, key: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    """The smallest hash in each of ``bins`` ranges of one permutation, per row.

    An empty bin takes the value of a filled one, which it finds by a sequence of random bins
    of its own. The sequence is the same for all rows, so two sets agree on such a bin as often
    as they are similar (optimal densification). Rows without any hash keep the largest value.
    """
    spread = mix(key)
    found = np.full(n_rows * bins, _NONE, dtype=np.uint64)
    np.minimum.at(found, row * bins + (spread % np.uint64(bins)).astype(np.int64), spread)
    found = found.reshape(n_rows, bins)
    out, filled = found.copy(), found != _NONE
    r, c = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(r):
        attempt += 1
        tries = mix(mix(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins))) % np.uint64(bins)
        other = tries.astype(np.int64)[c]
        hit = filled[r, other]
        out[r[hit], c[hit]] = found[r[hit], other[hit]]
        r, c = r[~hit], c[~hit]
    return out


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, k])
    return keys.astype(np.int64)


def _sketches(width: int, bands: int, rows_per_band: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("sum_a", pa.int64()),
                        ("sum_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            row, key = shingle_hashes(split_words(batch.column(1), lower=True), width)
            count = np.bincount(row, minlength=n)
            sums = [np.zeros(n, dtype=np.uint64) for _ in range(2)]
            full = np.flatnonzero(count)
            if len(full):
                first = np.searchsorted(row, full)
                for k in range(2):
                    sums[k][full] = np.add.reduceat(mix(key + np.uint64(k + 1)), first)
            keys = _band_keys(one_permutation_signatures(row, key, n, bands * rows_per_band), bands)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(count.astype(np.int64)),
                *(pa.array(s.astype(np.int64)) for s in sums),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands),
                                         pa.array(keys.ravel()))], schema=schema)
    return run


def _shingle_sets(width: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, key = shingle_hashes(split_words(batch.column(1), lower=True), width)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(key.astype(np.int64)))], schema=schema)
    return run


def _only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with an id of ``ids``, and few others, without a shuffle of ``docs``.

    A table of bits marks the hashed ids. It has eight bits an id, up to 8 MB; where more ids share it,
    more other rows pass, for the following join to drop.
    """
    words = min(2**20, max(1, ids.count() // 8))

    own = F.xxhash64("id", F.lit("mark"))
    word, bit = F.pmod(own, F.lit(words)), F.shiftrightunsigned(own, 58).cast("int")
    marks = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark")).groupBy(
        "word").agg(F.bit_or("mark").alias("bits"))
    found = docs.withColumn("word", word).join(F.broadcast(marks), "word")
    return found.where(F.getbit("bits", bit) == 1).select(*docs.columns)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "component_a", "component_b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
        (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return (both.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common")))
            .select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))


def _buckets(sketches: DataFrame, bands: int, turn: int) -> DataFrame:
    """Rows of ``sketches`` (id, component, n_shingles, bands), once per bucket they fall into.

    At first a bucket is a band. Later ones stand for three equal bands, other ones each turn: pairs
    somewhat below the limit rarely share those, so a hub meets mostly what it is linked with.
    """
    def triples(second: int, third: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.xxhash64(
            *[F.get("bands", (i + step) % bands) for step in (0, second, third)]))

    keys, half = F.col("bands"), bands // 2
    if turn:
        draws = range(BUCKETS_PER_BAND * (turn - 1), BUCKETS_PER_BAND * turn)
        keys = F.concat(*[triples(1 + k % max(1, half - 1), half + k % max(1, half)) for k in draws])
    return sketches.select("id", "component", "n_shingles", F.explode(keys).alias("bucket"))


def _unsettled(members: DataFrame, bands: int) -> DataFrame:
    """Ids and components from the bands where several components still meet.

    Bands of two rows are left out: their only pair was compared in the first round.
    """
    now = _buckets(members, bands, 0)
    mixed = now.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n")).where("lo < hi and n > 2")
    return now.join(mixed.select("bucket"), "bucket").select("id", "component").distinct()


def _remaining_pairs(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair of different components in ``rest`` (id, component) that can still be similar enough.

    Each set is ordered from its rarest shingle to its most common one. The first shingle that two similar sets
    share has enough others after it in both, so it lies near the start of both, and only starts are joined. The
    text that a large family has in common comes last and so brings no pairs if the family is below the limit.
    """
    one = sets.join(rest, "id").select("id", "component", F.size("shingles").alias("n"),
                                       F.xxhash64("id", "shingles").alias("set"), F.explode("shingles").alias("shingle"))
    common = one.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    order = Window.partitionBy("set").orderBy(F.desc("uses"), F.desc("shingle"))
    starts = saved(one.join(common, "shingle").withColumn("left", F.row_number().over(order)).where(
        100 * F.col("left") >= percent * F.col("n")).select("shingle", "id", "component", "n", "left"), "starts")
    # members of a shingle's largest component needn't meet each other, so a large component costs one row a member
    largest = starts.groupBy("shingle", "component").agg(F.count("*").alias("rows")).groupBy("shingle").agg(
        F.max(F.struct("rows", "component")).alias("top"), F.count("*").alias("components")).where("components > 1")
    all_starts, starts = starts, saved(starts.join(largest, "shingle").select(
        "shingle", "id", "component", "n", "left", (F.col("component") == F.col("top.component")).alias("in_largest")), "starts")
    discard(all_starts)
    small = starts.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).select(
        "shingle", F.col("in_largest").alias("side"), *[F.col(c).alias(f"{c}_a") for c in ("id", "component", "n", "left")])
    sides = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    large = starts.select(
        "shingle", F.explode(sides).alias("side"), *[F.col(c).alias(f"{c}_b") for c in ("id", "component", "n", "left")])
    possible = ((F.col("component_a") != F.col("component_b"))
                & (F.struct("n_a", "id_a") < F.struct("n_b", "id_b"))
                & ((100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))))
    return small.join(large, ["shingle", "side"]).where(possible).select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"),
        F.least("component_a", "component_b").alias("component_a"),
        F.greatest("component_a", "component_b").alias("component_b")).distinct()


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) after the components in ``links`` have become one; replaces both tables."""
    moved = connected_components(links).toDF("component", "joined")
    joined = saved(labels.join(moved, "component", "left").select(
        "id", F.coalesce("joined", "component").alias("component")), "labels")
    discard(labels)
    discard(links)
    return joined


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, bands: int = 32, rows_per_band: int = 4) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns (id, n_shingles, component_id, kept), one row per input row. ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row that bears it.

    - Exact copies share one representative from the start, so a group of copies of any size
      costs one row.
    - Representatives meet in banded buckets. In each bucket that holds several components, one
      member is the hub, and only pairs of the hub with members of other components are
      compared, on full sets. A bucket of n rows so gives less than n pairs.
    - Rounds with other hubs and narrower buckets follow, until one finds few new links. They join most
      members that resemble each other but not the hub.
    - Where bands still hold several components, all pairs between these that can reach ``percent`` are
      compared, so no link depends on the choice of hubs. Their number is small unless a large family lies
      close to the limit and its members differ in which parts of a common text they keep.
    - With the defaults, a pair at 80 % shares no band, and is missed, with a probability of 5e-8.

    Null and empty texts have no shingles and stay alone. Rows that repeat an id share its
    component. Rows with a null id are returned, linked with nothing. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(
        _sketches(width, bands, rows_per_band),
        "id long, n_shingles long, sum_a long, sum_b long, bands array<long>"), "sketches")

    content = ["sum_a", "sum_b", "n_shingles"]
    usable = sketches.where("n_shingles > 0 and id is not null")
    copies = usable.groupBy(*content).agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"))
    copies = saved(copies, "copies")
    buckets = copies.select(F.col("first_id").alias("id"), "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    ids = buckets.join(shared.select("bucket"), "bucket").select("id").distinct()
    members = saved(copies.withColumnRenamed("first_id", "id").select("id", "n_shingles", "bands").join(ids, "id"),
                    "members")
    ids = saved(members.select("id").distinct(), "ids")
    sets = saved(_only_ids(texts, ids).join(ids, "id", "left_semi").mapInArrow(
        _shingle_sets(width), "id long, shingles array<long>"), "sets")

    labels = saved(ids.select("id", F.col("id").alias("component")), "labels")
    size = ids.count()
    tested = None
    turn = 0
    while True:
        now = _buckets(members.join(labels, "id"), bands, turn)
        rank = F.col("id") if turn == 0 else F.xxhash64("id", "bucket", F.lit(turn))
        hubs = now.groupBy("bucket").agg(
            F.min("component").alias("lo"), F.max("component").alias("hi"),
            F.min(F.struct(rank.alias("rank"), "id", "component", "n_shingles")).alias("hub")
        ).where("lo < hi").select("bucket", "hub")
        near_size = (100 * F.least("n_shingles", "hub.n_shingles")
                     >= percent * F.greatest("n_shingles", "hub.n_shingles"))
        first = F.col("id") < F.col("hub.id")
        pairs = now.join(hubs, "bucket").where((F.col("component") != F.col("hub.component")) & near_size).select(
            F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"),
            F.when(first, F.col("component")).otherwise(F.col("hub.component")).alias("component_a"),
            F.when(first, F.col("hub.component")).otherwise(F.col("component")).alias("component_b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = saved(pairs, "pairs")
        links = saved(_confirmed(pairs, sets, percent).distinct(), "confirmed")
        found = links.count()
        labels = _joined(labels, links)
        seen = pairs.select("a", "b")
        tested = seen if tested is None else tested.union(seen)
        # The comparison of all remaining pairs finds the last links for less than more rounds would cost.
        if turn and found * DOCUMENTS_PER_LINK <= size:
            break
        turn += 1
    rest = saved(_unsettled(members.join(labels, "id"), bands), "rest")
    if not rest.isEmpty():
        pairs = saved(_remaining_pairs(rest, sets, percent).join(tested, ["a", "b"], "left_anti"), "pairs")
        labels = _joined(labels, saved(_confirmed(pairs, sets, percent).distinct(), "confirmed"))

    groups = copies.select(*content, "first_id").join(
        labels.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *content, F.coalesce("component", "first_id").alias("component"))
    found = sketches.drop("bands").join(groups, content, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    result = saved(found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                                F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")), "duplicates")
    for table in (sketches, copies, members, sets, ids, labels, rest, tested):
        discard(table)
    return result
