"""Byte-level BPE: texts to token ids and back, exactly."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.storage import schema_of
from claimrisk.llm.words import slices

#: How a text falls into pieces that are encoded separately: contractions, letters, digits, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces that a Python worker remembers; it starts anew beyond that.
REMEMBERED_PIECES = 1_000_000


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Byte sequences and their ranks, which are also their ids, from lines of base64 and a number."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours with the lowest rank until no pair has one; the leftmost goes first."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i:i + 1] for i in range(len(piece))]
    if len(parts) > 64:
        return _merge_long(parts, ranks)
    none, rank = 1 << 60, ranks.get
    found = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while found and (best := min(found)) != none:
        at = found.index(best)
        parts[at] += parts.pop(at + 1)
        del found[at]
        if at:
            found[at - 1] = rank(parts[at - 1] + parts[at], none)
        if at < len(found):
            found[at] = rank(parts[at] + parts[at + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same result by a queue of pairs, so that a very long piece takes little more than its length."""
    import heapq

    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(ranks[p], i, p) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, pair = heapq.heappop(queue)
        j = after[i]
        if not parts[i] or j >= n or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j] = pair, b""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < n and (p := parts[k] + parts[after[k]]) in ranks:
                heapq.heappush(queue, (ranks[p], k, p))
    return [ranks[p] for p in parts if p]


class PieceEncoder:
    """Encodes each distinct piece once per worker."""

    _of_file: dict[str, PieceEncoder] = {}

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            self.ranks = read_ranks(lines)
        self.split = regex.compile(PATTERN).findall
        self.ids: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> PieceEncoder:
        if path not in cls._of_file:
            cls._of_file[path] = cls(path)
        return cls._of_file[path]

    def encode(self, text: str) -> bytes:
        pieces = self.split(text)
        for piece in set(pieces).difference(self.ids):
            ids = merge_pairs(piece.encode(), self.ranks)
            self.ids[piece] = pack(f"<{len(ids)}i", *ids)
        return b"".join(map(self.ids.__getitem__, pieces))

    def trim(self) -> None:
        if len(self.ids) > REMEMBERED_PIECES:
            self.ids.clear()


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``ids`` (array of int) of every whole text, as byte-pair merges by rank.

    Each piece of a text is merged on its own, distinct pieces once per worker. Special tokens in a text are
    ordinary text. Null and empty texts have no ids. Ids of documents may be null or repeat; other
    columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(SparkFiles.get(name))
        for batch in slices(batches, 500):
            found = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            encoder.trim()
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, schema_of(docs, id_col, "ids array<int>")).withColumnRenamed("id", id_col)


def decoded_bytes(ids: Column, ranks_path: str) -> Column:
    """The bytes that ``ids`` stand for, as a binary column: the pieces of a literal table, put together.

    Ids outside the vocabulary add nothing, and null ids give null.
    """
    with open(ranks_path, "rb") as lines:
        pieces = {rank: piece for piece, rank in read_ranks(lines).items()}
    # A character per byte: the literal folds into one array, and the joined text turns into the bytes
    table = F.split(F.lit("\u0100".join(pieces.get(i, b"").decode("latin-1") for i in range(max(pieces) + 1))), "\u0100")
    parts = F.transform(ids, lambda i: F.get(table, i))
    return F.encode(F.array_join(parts, ""), "ISO-8859-1")
