"""URL filters: prefix rules, and character models of accepted and rejected URLs for the rest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.storage import schema_of
from claimrisk.llm.words import as_list, mix, slices

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else ''."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; '' for texts without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fitting, none)


@dataclass
class CharacterModel:
    """Counts of hashed character sequences: ``grams`` and ``contexts`` by fold, class, order and cell."""

    grams: np.ndarray
    contexts: np.ndarray
    threshold: float = 0.0

    def difference(self, keys: np.ndarray, contexts: np.ndarray, folds: Sequence[int]) -> np.ndarray:
        """Log-likelihood under accepted minus rejected URLs, per character, from the counts of ``folds``.

        Each order falls back on the one below by the number of its observations (Witten-Bell style).
        """
        grams, seen = self.grams[list(folds)].sum(axis=0), self.contexts[list(folds)].sum(axis=0)
        logs = []
        for c in range(2):
            p = np.full(keys.shape[1], 1 / 256)
            for k in range(len(keys)):
                n = seen[c, k][contexts[k]]
                p = (np.minimum(grams[c, k][keys[k]], n) + 4 * p) / (n + 4)
            logs.append(np.log(p))
        return logs[1] - logs[0]


def _sequences(urls: pa.Array, orders: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of each character with its 0 to ``orders`` - 1 predecessors, of those alone, and the row of each.

    Each URL is closed by an end character.
    """
    own = as_list(pc.fill_null(urls, "").cast(pa.binary()))
    text = np.frombuffer(b"".join(b"\0" * orders + u + b"\0" for u in own), dtype=np.uint8).astype(np.uint64)
    length = np.array([len(u) + 1 for u in own], dtype=np.int64)
    first = np.cumsum(length + orders) - length
    row = np.repeat(np.arange(len(own)), length)
    at = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())
    keys, contexts, shift = [], [], np.uint64(64 - bits)
    past = np.zeros(len(at), dtype=np.uint64)
    for k in range(orders):
        if k:
            past = mix(past + text[at - k] + np.uint64(1))
        contexts.append(mix(past + np.uint64(7)) >> shift)
        keys.append(mix(mix(past + np.uint64(11)) + text[at]) >> shift)
    return np.array(keys).astype(np.int64), np.array(contexts).astype(np.int64), row


def fit_url_model(urls: DataFrame, url_col: str = "url", accepted_col: str = "accepted", orders: int = 6,
                  bits: int = 16) -> CharacterModel:
    """Learn both character models from every URL whose ``accepted`` isn't null, and calibrate the cut.

    The counts lie in 2**``bits`` cells per order, so their size doesn't grow with the number of URLs. The
    cut between the classes is where the two kinds of error are least together, for URLs scored by the counts
    of the other half. Without examples of both classes the cut lets everything pass.
    """
    shape = (2, 2, orders, 1 << bits)  # fold, class, order, cell
    known = urls.where(F.col(accepted_col).isNotNull()).select(
        F.col(url_col).cast("string").alias("url"), F.col(accepted_col).cast("int").alias("class"),
        F.pmod(F.xxhash64(url_col), F.lit(2)).cast("int").alias("fold"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(shape, dtype=np.int64) for _ in range(2)]
        for batch in slices(batches, 5000):
            keys, contexts, row = _sequences(batch.column(0), orders, bits)
            group = (batch.column(2).to_numpy() * 2 + batch.column(1).to_numpy()).astype(np.int64)[row]
            for cells, found in zip(tables, (keys, contexts)):
                for k in range(orders):
                    at = (group * orders + k) * (1 << bits) + found[k]
                    np.add.at(cells.reshape(-1), at, 1)
        for kind, cells in enumerate(tables):
            full = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(full), kind)), pa.array(full), pa.array(cells.ravel()[full])],
                names=["kind", "cell", "n"])

    sums = known.mapInArrow(count, "kind long, cell long, n long").groupBy("kind", "cell").agg(
        F.sum("n").alias("n")).toArrow()
    kind, cell, n = (sums.column(c).to_numpy() for c in ("kind", "cell", "n"))
    tables = np.zeros((2, int(np.prod(shape))))
    tables[kind, cell] = n
    model = CharacterModel(*tables.reshape(2, *shape))

    edges = np.linspace(-8, 8, 3201)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            classes, fold = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            score = np.zeros(batch.num_rows)
            for f in range(2):
                rows = np.flatnonzero(fold == f)
                if len(rows):
                    score[rows] = _scores(model, batch.column(0).take(pa.array(rows)), orders, bits, [1 - f])
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes), pa.array(np.clip(np.digitize(score, edges), 1, len(edges) - 1))],
                names=["class", "bin"])

    counts = np.zeros((2, len(edges)))
    for r in known.mapInArrow(scored, "class int, bin long").groupBy("class", "bin").count().collect():
        counts[r["class"], r["bin"]] = r["count"]
    if not counts.sum(axis=1).all():
        model.threshold = -np.inf
        return model
    share = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
    wrong = share[1] + 1 - share[0]  # accepted URLs at or below the cut, rejected ones above
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    model.threshold = float(edges[best[len(best) // 2]])
    return model


def _scores(model: CharacterModel, urls: pa.Array, orders: int, bits: int, folds: Sequence[int]) -> np.ndarray:
    keys, contexts, row = _sequences(urls, orders, bits)
    return np.bincount(row, weights=model.difference(keys, contexts, folds), minlength=len(urls)) / np.bincount(
        row, minlength=len(urls))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) of each URL: the longest fitting rule decides, else the models.

    The models learn from the URLs that rules decide. ``score`` is the difference of the log-likelihoods per
    character, above the calibrated cut for 'allow'. Null URLs and texts without ``://`` have an empty host
    and path, and are scored like any other text. Ids may be null or repeat; other columns are ignored.
    """
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    ruled = own.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).withColumn(
        "by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    model = fit_url_model(ruled.withColumn("accepted", F.col("by_rule.verdict") == "allow"))
    orders, bits = model.grams.shape[2], int(model.grams.shape[3]).bit_length() - 1
    total = CharacterModel(model.grams.sum(axis=0, keepdims=True), model.contexts.sum(axis=0, keepdims=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            score = _scores(total, batch.column(5), orders, bits, [0])
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(score)],
                                             names=["id", "host", "path", "rule", "ruled", "score"])

    scored = ruled.select("id", "host", "path", F.col("by_rule.rule").alias("rule"),
                          F.col("by_rule.verdict").alias("ruled"), "url").mapInArrow(
        run, schema_of(pages, id_col, "host string, path string, rule string, ruled string, score double"))
    by_model = F.when(F.col("score") > model.threshold, "allow").otherwise("block")
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("ruled", by_model).alias("verdict"), "score")
