"""Toxic documents by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.storage import discard, saved, schema_of
from claimrisk.llm.words import as_list, slices, split_words, with_text

_MARKS = b".,;:!?\"'()[]%&*$#|<>-"
#: Bytes of a word's beginning that count as features of their own, beside the whole word.
PREFIXES = (4, 5, 6)
#: A chi-square statistic that a feature without meaning exceeds with a chance of 0.1 %.
TELLING = 10.8


@dataclass
class Link:
    """The model of one category: ``weights`` of the word features ``features`` (sorted hashes), of the
    log-odds of all earlier categories (``earlier``), and the probability from which it applies."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    threshold: float


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """A row of feature hashes per word: the word and its beginnings, without surrounding marks.

    Inflected words share their beginning with known ones. 0 stands for no feature.
    """
    out = np.zeros((len(vocabulary), 1 + len(PREFIXES)), dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    for i, word in enumerate(as_list(vocabulary.cast(pa.binary()))):
        word = word.strip(_MARKS)
        if word:
            out[i] = [digest(word), *(digest(word[:k], seed=k) if len(word) >= k else 0 for k in PREFIXES)]
    return out


def _document_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs; with ``known``, positions in it of only those features."""
    words = split_words(texts, lower=True)
    of_word = _word_features(words.vocabulary)
    if known is None:
        usable = of_word != 0
    else:
        at = np.minimum(np.searchsorted(known, of_word), max(0, len(known) - 1))
        usable = (known[at] == of_word) & (of_word != 0) if len(known) else np.zeros(of_word.shape, dtype=bool)
        of_word = at.astype(np.uint64)
    hit = usable[words.codes]
    row = np.repeat(words.owner, hit.sum(axis=1))
    feature = of_word[words.codes][hit]
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
    return row[new], feature[new]


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling(row: np.ndarray, feature: np.ndarray, n_features: int, label: np.ndarray, rows: np.ndarray,
             most: int) -> np.ndarray:
    """The features whose presence says most about the label in ``rows``, by the chi-square statistic."""
    use = rows[row]
    n, pos = rows.sum(), label[rows].sum()
    seen = np.bincount(feature[use], minlength=n_features)
    hits = np.bincount(feature[use], weights=label[row[use]], minlength=n_features)
    expected = seen * pos / max(n, 1)
    spread = np.maximum(expected * (1 - seen / max(n, 1)) * (1 - pos / max(n, 1)), 1e-9)
    score = np.where(seen >= 3, (np.abs(hits - expected) - 0.5).clip(0) ** 2 / spread, 0)
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(best[score[best] > TELLING])


def _may_tell(rows: DataFrame, folds: int, columns: Sequence[str]) -> DataFrame:
    """The features that ``_telling`` could pick in any training set: all rows, or all but one fold.

    The statistics are summed up on the executors. The limit is a little lower here, so that rounding loses nothing.
    """
    sizes = rows.groupBy("fold").agg(F.count("*").alias("n"), *[F.count_if(F.col(c) > 0).alias(c) for c in columns]).collect()

    def tells(column: str, left_out: int | None) -> Column:
        used = F.lit(True) if left_out is None else F.col("fold") != left_out
        n = max(1, sum(r["n"] for r in sizes if r["fold"] != left_out))
        share = sum(r[column] for r in sizes if r["fold"] != left_out) / n
        seen, hits = F.count_if(used), F.count_if(used & (F.col(column) > 0))
        spread = F.greatest(seen * share * (1 - seen / n) * (1 - share), F.lit(1e-9))
        return (seen >= 3) & (F.greatest(F.abs(hits - seen * share) - 0.5, F.lit(0.0)) ** 2 > 0.99 * TELLING * spread)

    sets = [tells(c, k) for c in columns for k in (None, *range(folds))]
    return (rows.select(F.explode("features").alias("feature"), "fold", *columns).groupBy("feature")
            .agg(F.array(*sets).alias("tells")).where(F.exists("tells", lambda x: x)).select("feature"))


def _fit(row: np.ndarray, feature: np.ndarray, n_features: int, extra: np.ndarray, label: np.ndarray,
         rows: np.ndarray, penalty: float = 1.0, steps: int = 400) -> tuple[np.ndarray, np.ndarray, float]:
    """L2-regularised logistic regression on binary features and the columns of ``extra``."""
    use = rows[row]
    row, feature = row[use], feature[use]
    n, k = len(label), extra.shape[1]
    total = max(1, rows.sum())
    share = np.clip(label[rows].mean() if rows.any() else 0.5, 1e-3, 1 - 1e-3)
    weights = np.zeros(n_features + k + 1)
    weights[-1] = np.log(share / (1 - share))
    mean, var = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights=weights[feature], minlength=n) + extra @ weights[n_features:-1] + weights[-1]
        error = np.where(rows, _sigmoid(score) - label, 0)
        slope = np.concatenate([np.bincount(feature, weights=error[row], minlength=n_features),
                                extra.T @ error, [error.sum()]])
        slope[:-1] += penalty * weights[:-1]
        slope /= total
        mean, var = 0.9 * mean + 0.1 * slope, 0.99 * var + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.99**step)) + 1e-8)
    return weights[:n_features], weights[n_features:-1], float(weights[-1])


def _best_threshold(p: np.ndarray, label: np.ndarray) -> float:
    """The cut with the best F1 on out-of-fold probabilities, midway between its neighbours."""
    if not label.any():
        return 1.0
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(label[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + label.sum())
    at = int(f1.argmax())
    below = p[order[at + 1]] if at + 1 < len(p) else 0.0
    return float((p[order[at]] + below) / 2)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
              text_col: str = "text", sample: int = 8000, folds: int = 4, most_features: int = 4000) -> list[Link]:
    """Learn one linear model per category, in order; each sees the log-odds of those before it.

    ``labels`` has the id and a column of 0 or 1 per category. The earlier log-odds that a model is
    trained on are out of fold: each comes from a model that didn't see the document. So are the
    probabilities by which the thresholds are chosen.

    At most ``sample`` labelled rows take part, those with the smallest hashed ids. Rows with a null id or
    a null label, and texts that are null, are left out. Without labelled rows, nothing is toxic.

    The executors choose the features that tell anything about a category. Only those reach the driver, not all
    features of the texts, however long these are.
    """
    labelled = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(f"y{i}")
                                                          for i, c in enumerate(categories)]).dropna()
    chosen = labelled.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    columns = [f"y{i}" for i in range(len(categories))]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, feature = _document_features(batch.column(0))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int64))),
                 *batch.columns[1:]], names=["features", "fold", *columns])

    rows = saved(texts.join(F.broadcast(chosen), "id")
                 .select("text", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(folds)).alias("fold"), *columns)
                 .mapInArrow(features, "features array<long>, fold long, " + ", ".join(f"{c} double" for c in columns)), "labelled")
    hashes = np.sort(_may_tell(rows, folds, columns).toArrow().column("feature").to_numpy().astype(np.uint64))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            own = lists.flatten().to_numpy().astype(np.uint64)
            at = np.searchsorted(hashes, own)
            kept = np.append(hashes, np.uint64(0))[at] == own  # 0 is no feature
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(lists.value_lengths())])]
            numbers = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(at[kept].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([numbers, *batch.columns[1:]], names=batch.schema.names)

    known = rows.mapInArrow(numbered, "features array<int>, fold long, " + ", ".join(f"{c} double" for c in columns)).toArrow()
    discard(rows)
    n, lists = known.num_rows, known.column("features")
    row = np.repeat(np.arange(n, dtype=np.int32), pc.list_value_length(lists).to_numpy())
    feature = pc.list_flatten(lists).to_numpy()
    fold = known.column("fold").to_numpy()
    earlier, chain = np.zeros((n, 0)), []

    def trained(label: np.ndarray, use: np.ndarray):
        picked = _telling(row, feature, len(hashes), label, use, most_features)
        place = np.full(len(hashes), -1)
        place[picked] = np.arange(len(picked))
        inside = place[feature] >= 0
        r, f = row[inside], place[feature[inside]]
        weights, of_earlier, bias = _fit(r, f, len(picked), earlier, label, use)
        score = np.bincount(r, weights=weights[f], minlength=n) + earlier @ of_earlier + bias
        return picked, weights, of_earlier, bias, score

    for i, category in enumerate(categories):
        label = (known.column(f"y{i}").to_numpy() > 0).astype(float)
        unseen = np.zeros(n)
        for k in range(folds):
            unseen[fold == k] = trained(label, fold != k)[-1][fold == k]
        picked, weights, of_earlier, bias, _ = trained(label, np.ones(n, dtype=bool))
        chain.append(Link(category, hashes[picked], weights, of_earlier, bias,
                          _best_threshold(_sigmoid(unseen), label)))
        earlier = np.column_stack([earlier, _logit(_sigmoid(unseen))])
    return chain


def score_toxicity(docs: DataFrame, chain: Sequence[Link], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id, a probability ``p_<category>`` per category and ``is_<category>``, one row per input row.

    Whole texts are scored. Null and empty texts get the base rates and no category. Other columns
    are ignored, and ids may be null or repeat.
    """
    rows, texts_of = with_text(docs, id_col, text_col)
    known = np.unique(np.concatenate([link.features for link in chain] or [np.zeros(0, dtype=np.uint64)]))
    table = np.zeros((len(known), len(chain)))
    for i, link in enumerate(chain):
        table[np.searchsorted(known, link.features), i] = link.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            texts = texts_of(batch)
            row, feature = _document_features(texts, known)
            feature = feature.astype(np.int64)
            odds, out = np.zeros((n, 0)), []
            blank = np.bincount(split_words(texts).owner, minlength=n) == 0
            for i, link in enumerate(chain):
                p = _sigmoid(np.bincount(row, weights=table[feature, i], minlength=n) + odds @ link.earlier + link.bias)
                odds = np.column_stack([odds, _logit(p)])
                out += [pa.array(p), pa.array((p >= link.threshold) & ~blank)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *out], names=["id", *names])

    names = [f"{kind}_{link.category}" for link in chain for kind in ("p", "is")]
    types = ", ".join(f"`{x}` {'double' if x.startswith('p_') else 'boolean'}" for x in names)
    return rows.mapInArrow(run, schema_of(docs, id_col, types)).withColumnRenamed("id", id_col)
