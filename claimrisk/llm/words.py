"""Splitting Arrow batches of texts into words, without a Python object per word."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows handled at once inside a task; bounds the memory of the word arrays.
SLICE_ROWS = 1000


def with_text(docs: DataFrame, id_col: str, text_col: str,
              *more: Column) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.Array]]:
    """The columns ``id``, ``more`` and ``text`` for a Python step, and how that step finds the texts.

    If the text is a field of the id column, as in ``row.text``, it isn't sent a second time.
    """
    own = F.col(id_col).alias("id")
    if text_col.startswith(f"{id_col}."):
        field = text_col[len(id_col) + 1:]
        return docs.select(own, *more), lambda batch: batch.column(0).field(field).cast(pa.string())
    text = F.col(text_col).cast("string").alias("text")
    return docs.select(own, *more, text), lambda batch: batch.column(batch.num_columns - 1)


def as_list(column: pa.Array) -> list:
    """The texts or bytes of a column as Python objects, several times as fast as ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``codes[i]`` is the position in ``vocabulary`` of word ``i``, and
    ``owner[i]`` is the row that it belongs to. ``starts`` has the first word of each row
    and, at the end, the number of words.
    """

    codes: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal on every machine."""
        own = [xxhash.xxh3_64_intdigest(w) for w in as_list(self.vocabulary.cast(pa.binary()))]
        return np.array(own, dtype=np.uint64)[self.codes]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are runs of characters other than ASCII white space; null texts have none.

    ``lower`` folds A-Z only, so that the result doesn't depend on a locale.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(full).dictionary_encode()
    owner = owner.filter(full).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), owner, starts,
                 coded.dictionary)


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Batches in parts of at most ``rows`` rows. After the last one, freed memory goes back to the machine."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    _return_memory()


def _return_memory() -> None:
    """Give up what the allocators keep for later: idle workers stay alive beside the executor's other processes."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums of mixed hashes stay distinct."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles: (row, hash), sorted by both.

    A row with fewer than ``width`` words has all its words as its one
    shingle; a row without words has none.
    """
    hashes, n = words.hashes(), np.diff(words.starts)
    total = len(hashes)
    rows, keys = [], []
    if total >= width:
        rolled = np.zeros(total - width + 1, dtype=np.uint64)
        for k in range(width):
            rolled = mix(rolled + hashes[k:total - width + 1 + k])
        whole = words.owner[:total - width + 1] == words.owner[width - 1:]
        rows.append(words.owner[:total - width + 1][whole])
        keys.append(rolled[whole])
    for row in np.flatnonzero((n > 0) & (n < width)):
        one = np.zeros(1, dtype=np.uint64)
        for at in range(words.starts[row], words.starts[row + 1]):
            one = mix(one + hashes[at:at + 1])
        rows.append(np.array([row]))
        keys.append(mix(one + n[row:row + 1].astype(np.uint64)))
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new]
