"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm.storage import discard, saved
from claimrisk.llm.words import mix

#: Candidates that one task compares at once; a larger bucket is split.
BUCKET_ROWS = 8192


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of vectors of one length as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Hashing:
    """``tables`` times ``hashes`` random projections, cut into cells of ``width`` times the largest norm.

    The largest inner product turns into the smallest distance once candidates get one more
    component that brings all of them to the same norm.
    """

    def __init__(self, dimensions: int, norm: float, tables: int, hashes: int, width: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.norm, self.tables, self.hashes = norm, tables, hashes
        self.lines = rng.normal(size=(tables, dimensions + 1, hashes)) / (width * norm)
        self.shift = rng.random((tables, hashes))

    def places(self, vectors: np.ndarray, table: int, query: bool) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.lines[table] + self.shift[table]

    @staticmethod
    def bucket(cells: np.ndarray) -> np.ndarray:
        code = np.zeros(cells.shape[:-1], dtype=np.uint64)
        for k in range(cells.shape[-1]):
            code = mix(code + cells[..., k].astype(np.int64).astype(np.uint64) + np.uint64(k + 1))
        return code.astype(np.int64)

    def probes(self, places: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` buckets per query that most likely hold its neighbours, the likeliest first.

        A step to a neighbouring cell costs the squared distance to its edge; steps add up.
        """
        cells = np.floor(places)
        inside = places - cells
        steps = np.array(list(itertools.product((0, -1, 1), repeat=self.hashes)))
        cost = sum(np.choose(steps[:, k] % 3, [np.zeros(len(places))[:, None], (1 - inside[:, k:k + 1]) ** 2,
                                               inside[:, k:k + 1] ** 2]) for k in range(self.hashes))
        first = np.argsort(cost, axis=1, kind="stable")[:, :count]
        return self.bucket(cells[:, None, :] + steps[first])


def _in_buckets(hashing: Hashing, probes: int | None):
    """One row per vector, table and bucket: its own bucket, or those that a query visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            for table in range(hashing.tables):
                places = hashing.places(vectors, table, probes is not None)
                buckets = hashing.probes(places, probes) if probes else hashing.bucket(np.floor(places))[:, None]
                row = pa.array(np.repeat(np.arange(len(vectors)), buckets.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), table, dtype=np.int32)), pa.array(buckets.ravel()),
                     batch.column(0).take(row), batch.column(1).take(row)], names=["table", "bucket", "id", "vector"])
    return run


def _nearest(k: int):
    """The ``k`` best candidates of each query in one part of a bucket."""
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if candidates.num_rows and queries.num_rows:
            ids, own = candidates.column("id").to_numpy(), queries.column("query_id").to_numpy()
            x, q = (_matrix(pa.concat_arrays(t.column(c).chunks)) for t, c in
                    ((candidates, "vector"), (queries, "query_vector")))
            for a in range(0, len(q), 256):
                rough = q[a:a + 256] @ x.T
                last = np.partition(rough, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
                # products of matrices may differ in the last bit between equal vectors
                row, at = np.nonzero(rough >= (last - 1e-9 * (1 + abs(last)))[:, None])
                score = (q[a + row] * x[at]).sum(axis=1)
                order = np.lexsort((ids[at], -score, row))
                row, at, score = row[order], at[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                for part, values in zip(out, (own[a + row], ids[at], score)):
                    part.append(values[place < k])
        query, found, score = (np.concatenate(p) if p else np.zeros(0) for p in out)
        return pa.table({"query_id": query.astype(np.int64), "id": found.astype(np.int64), "score": score.astype(float)})
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, tables: int = 4, hashes: int = 3, probes: int = 10,
                       width: float = 1.5) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, by hashing.

    Returns (query_id, rank, id, score); equal scores go by the smaller id, and a query isn't its own neighbour.
    Each query visits ``probes`` buckets per table, in the order of their estimated success, and
    the candidates found there are ranked by exact products in double precision. A query that finds fewer
    than ``k`` is compared with all rows.

    Of equal vectors only the ``k`` + 1 smallest ids can ever be answers, so a frequent vector costs no more
    than that. Queries with equal vectors are searched once, for ``k`` + 1 rows, and each leaves itself out of
    the common answer. Large buckets are split over tasks. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do those whose length isn't the most common one, or rows with a
    null id. Repeated ids count once per answer, and a repeated query searches by the smallest of its vectors.
    """
    spark = vectors.sparkSession
    v = F.col("vector")
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .where(F.col("id").isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                     & F.exists(v, lambda x: x != 0)))
    squares = F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sizes = usable.groupBy(F.size(v).alias("n")).agg(F.count("*").alias("rows"), F.max(squares).alias("norm"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    usable = usable.where(F.size(v) == common["n"])
    hashing = Hashing(common["n"], float(np.sqrt(common["norm"])), tables, hashes, width)

    copies = Window.partitionBy("vector").orderBy("id")
    rows = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    wanted = k + 1  # a query finds itself as well
    kind = usable.schema["vector"].dataType.simpleString()
    shape = f"table int, bucket long, id long, vector {kind}"
    index = saved(rows.mapInArrow(_in_buckets(hashing, None), shape), "index")
    parts = index.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"))
    split = index.join(parts.where("parts > 1"), ["table", "bucket"], "left").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int"))
    asking = usable.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = saved(asking.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"), "queries")
    visits = queries.mapInArrow(_in_buckets(hashing, probes), shape).join(parts, ["table", "bucket"]).select(
        F.col("table").alias("t"), F.col("bucket").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("p"),
        F.col("id").alias("query_id"), F.col("vector").alias("query_vector"))
    answer = "query_id long, id long, score double"
    found = saved(_best(split.groupBy("table", "bucket", "part").cogroup(visits.groupBy("t", "b", "p")).applyInArrow(
        _nearest(wanted), answer), wanted), "found")

    enough = found.where(F.col("rank") == wanted).select(F.col("query_id").alias("id"))
    short = queries.join(enough, "id", "left_anti")
    blocks = max(1, -(-index.where("table = 0").count() // BUCKET_ROWS))
    everywhere = short.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("p"),
                              F.col("id").alias("query_id"), F.col("vector").alias("query_vector"))
    all_rows = index.where("table = 0").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    rest = saved(_best(all_rows.groupBy("part").cogroup(everywhere.groupBy("p")).applyInArrow(
        _nearest(wanted), answer), wanted), "rest")
    discard(index)
    kept = found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
    lists = (kept.unionByName(rest).groupBy(F.col("query_id").alias("id"))
             .agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("found"), "score"))).alias("answers")))
    # One row per distinct vector meets all queries that have it; adaptive execution splits a frequent one.
    others = F.slice(F.filter("answers", lambda x: x.found != F.col("query_id")), 1, k)
    return (asking.withColumnRenamed("id", "query_id").join(queries.join(lists, "id").select("vector", "answers"), "vector")
            .select("query_id", F.posexplode(others).alias("at", "answer"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("answer.found").alias("id"), "answer.score"))
