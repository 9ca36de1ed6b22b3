"""Packing documents into training sequences, next to documents with similar words."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.storage import saved, schema_of
from claimrisk.llm.words import as_list, slices, split_words

#: Closes each piece of a word where the merges run; no printable character.
_END = "\x7f"
#: Words of printable ASCII and the letters of western European languages.
_WESTERN = "^[!-~À-ÖØ-öø-ÿ]+$"
#: How the tokenizer splits such a word in lower case.
_PIECES = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)"


def _byte_characters() -> dict[str, int]:
    """Which byte each character of a byte-level token stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts, by encoding each distinct word of a batch once.

    Right for byte-level tokenizers that never join text across white space and fold case.
    """

    _of_file: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The same merges for common words in a faster library. The end of a word is a character of its own
        # there, and its letter's rank comes before all merges, as ids follow the order of merges.
        byte_of, end, ranks = _byte_characters(), _END.encode(), {}
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            text = token.removesuffix("</w>") or token
            if all(c in byte_of for c in text) and end[0] not in (own := bytes(map(byte_of.get, text))):
                ranks[own + end * (text != token)] = rank
                self.closes[rank] = text != token
        ranks[end] = len(self.closes)
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """The worker's tokenizer for this file, loaded once."""
        if path not in cls._of_file:
            cls._of_file[path] = cls(path)
        return cls._of_file[path]

    @classmethod
    def forget(cls) -> None:
        """Free the worker's tokenizers for a step that needs the memory itself."""
        cls._of_file.clear()

    def _encode_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words one after another, in any order, with each word's first place and number of ids."""
        western = pc.match_substring_regex(vocabulary, _WESTERN)
        pieces = pc.replace_substring_regex(pc.utf8_lower(vocabulary.filter(western)), _PIECES, rf"\1{_END}")
        ids = np.array(self.merges.encode_ordinary("".join(as_list(pieces))), dtype=np.uint32)
        last = np.cumsum(pc.count_substring(pieces, _END).to_numpy(zero_copy_only=False)) - 1
        ends = np.flatnonzero(self.closes[ids])[last] + 1
        other = [e.ids for e in self.tokenizer.encode_batch_fast(
            as_list(vocabulary.filter(pc.invert(western))), add_special_tokens=False)]
        length, own = np.empty(len(vocabulary), dtype=np.int64), western.to_numpy(zero_copy_only=False)
        length[own], length[~own] = np.diff(ends, prepend=0), [len(found) for found in other]
        first = np.empty_like(length)
        for part in (own, ~own):
            first[part] = np.cumsum(length[part]) - length[part]
        first[~own] += len(ids)
        return np.concatenate([ids, np.fromiter(itertools.chain(*other), dtype=np.uint32)]), first, length

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, each text closed by ``end_id``, and where each text starts."""
        words = split_words(texts, lower=True)
        known, first, length = self._encode_words(words.vocabulary)
        known, first, length = np.append(known, np.uint32(end_id)), np.append(first, len(known)), np.append(length, 1)
        # the end is one more word after each text's own
        codes = np.insert(words.codes, words.starts[1:], len(words.vocabulary))
        n = length[codes]
        offset = np.cumsum(n) - n
        ids = known[np.repeat(first[codes] - offset, n) + np.arange(n.sum())]
        text_starts = np.append(offset, n.sum())[words.starts + np.arange(len(words.starts))]
        return ids, text_starts


class Piece(NamedTuple):
    doc: int
    start: int
    length: int
    sequence: int
    offset: int


class Bm25Index:
    """An inverted index over the token ids of one shard of documents."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, k1: float = 1.2, b: float = 0.75):
        self.n = len(starts) - 1
        length = np.diff(starts)
        doc = np.repeat(np.arange(self.n), length)
        pair, tf = np.unique(ids.astype(np.int64) * self.n + doc, return_counts=True)
        term, self.docs = pair // self.n, pair % self.n
        _, self.first, place, self.df = np.unique(term, return_index=True, return_inverse=True, return_counts=True)
        df = self.df
        # terms that half of the documents have tell nothing: their weight is 0
        idf = np.maximum(np.log((self.n - df + 0.5) / (df + 0.5)), 0)
        norm = k1 * (1 - b + b * length / max(1.0, length.mean()))
        self.weight = np.repeat(idf, df) * tf * (k1 + 1) / (tf + norm[self.docs])
        useful = np.flatnonzero((idf > 0)[place])
        useful = useful[np.argsort(self.docs[useful], kind="stable")]
        self.terms_of = np.split(place[useful], np.searchsorted(self.docs[useful], np.arange(1, self.n)))

    def scores(self, doc: int) -> np.ndarray:
        """The BM25 score of each document of the shard for the distinct terms of ``doc``."""
        at = self.terms_of[doc]
        n = self.df[at]
        where = np.repeat(self.first[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(self.docs[where], weights=self.weight[where], minlength=self.n)


def pack_shard(ids: np.ndarray, starts: np.ndarray, window: int) -> Iterator[Piece]:
    """Lay out one shard's documents, without padding.

    Each window opens with a seed: what the last one left of a document, else the next unused
    document. Its unused neighbours follow by falling BM25 score, and the last is cut at the end of the
    window. What doesn't fill a last window goes into sequences whose lengths are powers of two.
    """
    index, length = Bm25Index(ids, starts), np.diff(starts)
    unused = np.ones(index.n, dtype=bool)
    left, sequence, size = int(length.sum()), 0, 0
    doc, done, following, used = -1, 0, 0, 0
    ranking: Iterator[int] = iter(())
    while left:
        if used == size:  # a new sequence
            sequence, used = sequence + (size > 0), 0
            size = window if left >= window else 1 << (left.bit_length() - 1)
            ranking = iter(())
            fresh = True
        if doc < 0:
            doc = next((d for d in ranking if unused[d]), -1)
            if doc < 0:
                while not unused[following]:
                    following += 1
                doc = following
            unused[doc], done = False, 0
        take = min(int(length[doc]) - done, size - used)
        yield Piece(doc, done, take, sequence, used)
        done, used, left = done + take, used + take, left - take
        if done == length[doc]:
            if fresh and used < size and unused.any():
                scores = index.scores(doc)
                ranking = iter(np.argsort(-np.where(unused, scores, -1), kind="stable").tolist())
            fresh = False
            doc = -1


def _stored(size: int) -> str:
    """The type in which ids below ``size`` are stored and shuffled."""
    return "<u2" if size <= 1 << 16 else "<u4"


def document_frequencies(tokens: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` token ids; each task sends one row per id that it met."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in as_list(batch.column(0)):
                found[np.unique(np.frombuffer(ids, dtype=_stored(size)))] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["token", "docs"])

    counts = tokens.select("ids").mapInArrow(count, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs"))
    found = np.zeros(size, dtype=np.int64)
    for row in counts.toLocalIterator():
        found[row["token"]] = row["docs"]
    return found


def draws(frequencies: np.ndarray, docs: int, seed: int = 0) -> np.ndarray:
    """A random number per token id, small ones likelier for rare tokens that several documents share.

    The token with a document's smallest number is then a draw weighted by rarity, and two documents draw the same one
    the more likely, the more of their rare tokens they share.
    """
    weight = np.log((docs + 1) / np.maximum(frequencies, 1))
    chance = np.random.default_rng(seed).exponential(size=len(frequencies))
    return np.where(frequencies > 1, chance / np.maximum(weight, 1e-9), np.inf)


def _places(order: np.ndarray, drawn: int = 4):
    """Add to each document the ``drawn`` first of its tokens in ``order``, as bytes that sort alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for ids in as_list(batch.column(1)):
                own = np.unique(order[np.frombuffer(ids, dtype=_stored(len(order)))])
                places.append(own[:drawn].astype(">u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], names=["id", "ids", "place"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 4096, end_id: int = 2, shard_tokens: int = 1 << 21) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``window`` tokens, similar documents together.

    Returns one row per piece of a document: the id, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` and ``offset`` there, and ``ids`` (32-bit little-endian). Each
    token lies in exactly one piece.

    Documents are first sorted by a few of their rare tokens, drawn so that similar documents draw the same. Those
    that share them come to lie in one shard of about ``shard_tokens`` tokens, wherever they lay in the input. Each shard
    has an inverted index of its own, which bounds memory, and a seed's neighbours come from its shard. The more
    documents there are, the more of the drawn tokens decide. Copies of one text may fill many shards.

    Null and empty texts consist of ``end_id`` alone. Ids may be null or repeat, each row is packed on its
    own. Other columns are ignored. ``window`` is a power of two.
    """
    name = _shipped(docs, tokenizer_path)
    size = max(end_id + 1, WordTokenizer.of(tokenizer_path).tokenizer.get_vocab_size())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(SparkFiles.get(name))
        for batch in slices(batches, 1000):
            ids, starts = tokenizer.encode(batch.column(1), end_id)
            ids = ids.astype(_stored(size))
            own = [ids[a:b].tobytes() for a, b in itertools.pairwise(starts.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())], names=["id", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WordTokenizer.forget()
        sequence = TaskContext.get().partitionId() << 33
        names, tokens, lengths, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            ids, length = np.concatenate(tokens), np.concatenate(lengths)
            starts = np.concatenate([[0], np.cumsum(length)])
            pieces = np.array(list(pack_shard(ids, starts, window)), dtype=np.int64)
            own = pa.concat_arrays(names)
            for start in range(0, len(pieces), 2000):
                doc, at, n, seq, offset = pieces[start:start + 2000].T
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(doc)), pa.array(at), pa.array(n), pa.array(length[doc]),
                     pa.array(seq + sequence), pa.array(offset),
                     pa.array([ids[a:a + k].astype("<u4").tobytes() for a, k in zip(starts[doc] + at, n)], pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += int(pieces[-1, 3]) + 1
            held = 0
            for part in (names, tokens, lengths):
                part.clear()

        for batch in slices(batches, 1000):
            own = as_list(batch.column(1))
            names.append(batch.column(0))
            tokens.append(np.frombuffer(b"".join(own), dtype=_stored(size)))
            lengths.append(np.fromiter(map(len, own), dtype=np.int64, count=len(own)) // tokens[-1].itemsize)
            held += len(tokens[-1])
            if held >= shard_tokens:
                yield from packed()
        if names:
            yield from packed()

    tokens = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, schema_of(docs, id_col, "ids binary")), "tokens")
    order = np.empty(size, dtype=np.uint32)
    order[np.argsort(draws(document_frequencies(tokens, size), tokens.count()), kind="stable")] = np.arange(size)
    placed = tokens.mapInArrow(_places(order), schema_of(docs, id_col, "ids binary, place binary"))
    # the running number splits many documents with the same place
    sorted_docs = placed.withColumn("number", F.monotonically_increasing_id()).repartitionByRange(
        "place", "number").sortWithinPartitions("place", "number")
    return sorted_docs.select("id", "ids").mapInArrow(
        run, schema_of(docs, id_col, "start long, length long, doc_tokens long, sequence_id long, offset long, "
                                     "ids binary")).withColumnRenamed("id", id_col)


def _shipped(docs: DataFrame, path: str) -> str:
    """Send a tokenizer's file to the executors and return its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]
