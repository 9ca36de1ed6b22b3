"""Ranked lexical search: the best documents for each item, by exact whole-number scores.

Items and documents become tiles of numbers, and one matrix product scores a whole tile of documents for
all items. Products are of doubles, yet exact, as no sum of a tile reaches 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm.storage import saved
from claimrisk.llm.words import Words, slices, split_words

#: Each byte of a text as it counts for terms: letters A-Z in lower case, other ASCII than letters and digits as a space.
_FOLDED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)
_FOLDED[65:91] += 32
#: No impact of a term on a document reaches this: it is below 10^9 tf / (1000 tf).
IMPACT_BOUND = 10**6
#: Texts of items, in bytes, that are searched for at once, and items; both bound what every task receives.
ITEM_BYTES = 8_000_000
ITEM_ROWS = 2_000


def split_terms(texts: pa.Array) -> Words:
    """Terms are runs of letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    folded = _FOLDED[np.frombuffer(data or b"", dtype=np.uint8)[ends[0]:ends[-1]]]
    return split_words(pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(folded)]))


@dataclass
class Items:
    """Items that are searched for together: ``terms`` in a fixed order, and which item has which."""

    rows: np.ndarray
    terms: pa.Array
    has: np.ndarray


def _items(rows: np.ndarray, texts: pa.Array) -> Items:
    words = split_terms(texts)
    has = np.zeros((len(texts), len(words.vocabulary)), dtype=bool)
    has[words.owner, words.codes] = True
    return Items(rows, words.vocabulary.cast(pa.large_string()), has)


def _usage(items: Items):
    """Per task: documents that hold each term (``n`` at its position), documents with terms (-1), their terms (-2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, full, length = np.zeros(len(items.terms) + 1, dtype=np.int64), 0, 0
        for batch in slices(batches):
            words, at = _known_terms(batch.column(0), items)
            pairs = np.unique(words.owner * len(holders) + at[words.codes])
            holders += np.bincount(pairs % len(holders), minlength=len(holders))
            full += int((np.diff(words.starts) > 0).sum())
            length += len(words.codes)
        used = np.flatnonzero(holders[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])), pa.array(np.append(holders[used], [full, length]))],
                                         names=["term", "n"])
    return run


def _known_terms(texts: pa.Array, items: Items) -> tuple[Words, np.ndarray]:
    """The words of texts, and the place of each in the items' terms, or one past these."""
    words = split_terms(texts)
    at = pc.index_in(words.vocabulary.cast(pa.large_string()), value_set=items.terms)
    return words, pc.fill_null(at, len(items.terms)).to_numpy(zero_copy_only=False).astype(np.int64)


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best per item, equal scores by ascending id, ordered by item."""
    order = np.lexsort((doc, -score, item))
    starts = np.flatnonzero(np.append(True, item[order][1:] != item[order][:-1])) if len(order) else order
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def _ranked(items: Items, weights: np.ndarray, n_docs: int, length: int, k: int):
    width = max(1, (2**53 - 1) // (IMPACT_BOUND * max(1, int(weights.max(initial=0)))))
    schema = pa.schema([("item", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def scores(texts: pa.Array) -> np.ndarray:
        """Documents by items."""
        words, at = _known_terms(texts, items)
        n, size = len(texts), len(items.terms) + 1
        pairs, times = np.unique(words.owner * size + at[words.codes], return_counts=True)
        inside = pairs % size < size - 1
        row, term, tf = pairs[inside] // size, pairs[inside] % size, times[inside]
        m = 50 + (50 * np.diff(words.starts) * n_docs) // max(1, length)
        impact = (1_000_000_000 * tf) // (1000 * tf + 20 * m[row])
        used, column = np.unique(term, return_inverse=True)
        total = np.zeros((n, len(items.has)), dtype=np.int64)
        for first in range(0, len(used), min(width, 2048)):
            tile = used[first:first + min(width, 2048)]
            here = (column >= first) & (column < first + len(tile))
            impacts = np.zeros((n, len(tile)))
            impacts[row[here], column[here] - first] = impact[here]
            total += (impacts @ (items.has[:, tile] * weights[tile].astype(float)).T).astype(np.int64)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, doc, score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.ones(len(items.has), dtype=np.int64)
        for batch in slices(batches):
            total = scores(batch.column(1))
            r, c = np.nonzero(total >= least)  # equal scores stay, as their ids decide
            item, doc = np.append(item, c), np.append(doc, batch.column(0).to_numpy()[r])
            score = np.append(score, total[r, c])
            top = _best(item, doc, score, k)
            item, doc, score = item[top], doc[top], score[top]
            full = np.flatnonzero(np.bincount(item, minlength=len(least)) == k)
            least[full] = score[np.searchsorted(item, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(items.rows[item]), pa.array(doc), pa.array(score)], schema=schema)
    return run


def _blocks(items: DataFrame) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The items in blocks of bounded size, so that neither driver nor tasks ever hold all of a large table."""
    rows, texts, size = [], [], 0
    for r in items.toLocalIterator():
        if texts and (size + len(r["text"]) > ITEM_BYTES or len(texts) == ITEM_ROWS):
            yield np.array(rows, dtype=np.int64), pa.array(texts, pa.string())
            rows, texts, size = [], [], 0
        rows.append(r["row"])
        texts.append(r["text"])
        size += len(r["text"])
    if texts:
        yield np.array(rows, dtype=np.int64), pa.array(texts, pa.string())


def search(items: DataFrame, docs: DataFrame, k: int = 50, item_col: str = "item_id", id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: (item, rank from 1, id, score), equal scores by ascending id.

    A document's score sums ``weight * impact`` over the item's distinct terms that it holds. The weight is
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with N for all documents that have terms and df for those that hold this one.
    The impact grows with the term's occurrences tf and falls with the document's length against the average:
    ``10^9 tf div (1000 tf + 20 m)``, where m is 50 plus 50 times that ratio. Only scores above 0 count.

    Null and empty texts have no terms. Items without a match have no rows, and each row of a repeated item is ranked by
    itself. Documents with a null id count, but can't be found. Other columns are ignored.
    """
    numbered = saved(items.select(F.col(item_col).alias("item"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
                     .withColumn("row", F.monotonically_increasing_id()), "items")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for rows, own in _blocks(numbered.select("row", "text")):
        block = _items(rows, own)
        counts = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(_usage(block), "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_docs, length = counts.pop(-1, 0), counts.pop(-2, 0)
        holders = np.zeros(len(block.terms))
        holders[list(counts)] = list(counts.values())
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        part = texts.where("id is not null").mapInArrow(
            _ranked(block, weights, n_docs, length, k), "item long, id long, score long")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    best = [F.desc("score"), F.asc("id")]
    # tasks have ranked their own documents; groups of tasks come next, so that no task gets all of an item's rows
    some = Window.partitionBy("item", F.pmod(F.xxhash64("id"), F.lit(16))).orderBy(*best)
    ranked = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(*best))).where(F.col("rank") <= k)
    names = numbered.select(F.col("row").alias("item"), F.col("item").alias("name"))
    return ranked.join(names, "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
