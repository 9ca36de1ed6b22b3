"""Quality rules: how far a document's characters and common words are from its language's."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm.storage import schema_of
from claimrisk.llm.words import Words, as_list, mix, slices, split_words, with_text

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: Character classes of the histogram; bytes of no class (continuations of a character) don't count.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", SPACES,
           b".,;:'\"-?()", b"!", SYMBOLS, bytes(range(0xC0, 0x100)))


@dataclass
class References:
    """What is usual in each language: ``chars`` and ``words`` are shares that sum to 1.

    ``common`` lists the common words of all languages. In ``words`` each language has a share for
    each of its own common words, 0 for those of others, and last the share of the other words.
    """

    languages: list[str]
    common: list[str]
    chars: np.ndarray
    words: np.ndarray


def _byte_counts(texts: pa.Array) -> np.ndarray:
    """How often each byte occurs in each text."""
    own = pc.fill_null(texts, "").cast(pa.binary())
    counts = np.zeros((len(own), 256), dtype=np.int64)
    for i, text in enumerate(own):
        counts[i] = np.bincount(np.frombuffer(text.as_buffer(), dtype=np.uint8), minlength=256)
    return counts


def _class_counts(counts: np.ndarray) -> np.ndarray:
    return np.stack([counts[:, list(chars)].sum(axis=1) for chars in CLASSES], axis=1)


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, class, n): counts of words and of character classes in a slice of documents."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("class", pa.int32()), ("n", pa.int64())])
    for batch in slices(batches, 4000):
        langs = batch.column(0).dictionary_encode()
        which = langs.indices.to_numpy(zero_copy_only=False)
        words = split_words(batch.column(1), lower=True)
        size = max(1, len(words.vocabulary))
        keys, n = np.unique(which[words.owner] * size + words.codes, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(keys // size)), words.vocabulary.take(pa.array(keys % size)),
             pa.nulls(len(keys), pa.int32()), pa.array(n)], schema=schema)
        classes = _class_counts(_byte_counts(batch.column(1)))
        for k in range(len(langs.dictionary)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs.dictionary[k].as_py()] * len(CLASSES), pa.string()),
                 pa.nulls(len(CLASSES), pa.string()), pa.array(range(len(CLASSES)), pa.int32()),
                 pa.array(classes[which == k].sum(axis=0))], schema=schema)


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        common_words: int = 60, least_chars: int = 10_000) -> References:
    """Learn the usual characters and common words of each language from all documents.

    A language counts if it has ``least_chars`` characters, however much text there is in others. Texts without
    a language are one more group ('').
    """
    usage = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                        F.col(text_col).cast("string").alias("text")).mapInArrow(
        _usage, "lang string, word string, class int, n long")
    counts = usage.groupBy("lang", "word", "class").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", F.col("class").isNull()).orderBy(F.desc("n"), "word", "class")
    # all words of a language form one more row, so that the rest gets its share
    totals = usage.where("word is not null").groupBy("lang").agg(F.sum("n").alias("n")).select(
        "lang", F.lit(None).cast("string").alias("word"), F.lit(-1).alias("class"), "n")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= common_words)
    rows = top.drop("place").unionByName(totals).collect()
    sizes: dict[str, int] = {}
    for r in rows:
        if r["class"] is not None and r["class"] >= 0:
            sizes[r["lang"]] = sizes.get(r["lang"], 0) + r["n"]
    languages = sorted(k for k, n in sizes.items() if n and n >= least_chars)
    common = sorted({r["word"] for r in rows if r["word"] is not None and r["lang"] in languages})
    at, lang = {w: i for i, w in enumerate(common)}, {k: i for i, k in enumerate(languages)}
    chars, words = np.zeros((len(languages), len(CLASSES))), np.zeros((len(languages), len(common) + 1))
    for r in rows:
        if r["lang"] not in lang:
            continue
        if r["word"] is not None:
            words[lang[r["lang"]], at[r["word"]]] = r["n"]
        elif r["class"] == -1:
            words[lang[r["lang"]], -1] += r["n"]
        else:
            chars[lang[r["lang"]], r["class"]] = r["n"]
    words[:, -1] -= words[:, :-1].sum(axis=1)
    return References(languages, common, chars / np.maximum(chars.sum(axis=1, keepdims=True), 1),
                      words / np.maximum(words.sum(axis=1, keepdims=True), 1))


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance from 0 (equal) to 1 (nothing in common) of each row of ``p`` from ``q``."""
    m = (p + q) / 2

    def against(x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / m), 0).sum(axis=1)

    return np.sqrt(np.clip((against(p) + against(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _divergences(refs: References, classes: np.ndarray, words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances of characters and of common words, from the language that is nearest in both together."""
    if not refs.languages:
        return np.zeros(n), np.zeros(n)
    at = {w: i for i, w in enumerate(refs.common)}
    place = np.array([at.get(w, len(at)) for w in as_list(words.vocabulary)] or [0])
    width = len(at) + 1
    used = np.bincount(words.owner * width + place[words.codes], minlength=n * width).reshape(n, width)
    chars, own = [], []
    for k in range(len(refs.languages)):
        mine = refs.words[k] > 0
        mine[-1] = True
        rest = used[:, ~mine].sum(axis=1)
        hist = used[:, mine].astype(float)
        hist[:, -1] += rest
        chars.append(jensen_shannon_distance(_shares(classes), refs.chars[k]))
        own.append(jensen_shannon_distance(_shares(hist), refs.words[k][mine]))
    chars, own = np.array(chars), np.array(own)
    best = (chars + own).argmin(axis=0)
    return chars[best, np.arange(n)], own[best, np.arange(n)]


def _repeated_words(words: Words, n: int, width: int = 3) -> np.ndarray:
    """Words per row that lie in a run of ``width`` words which the row has twice or more."""
    last = len(words.codes) - width + 1
    if last <= 0:
        return np.zeros(n, dtype=np.int64)
    key = mix(words.owner[:last].astype(np.uint64) + np.uint64(1))
    for k in range(width):
        key = mix(key + words.codes[k:last + k].astype(np.uint64))
    inside = np.flatnonzero(words.owner[:last] == words.owner[width - 1:])
    _, which, count = np.unique(key[inside], return_inverse=True, return_counts=True)
    twice = inside[count[which] > 1]
    covered = np.zeros(len(words.codes), dtype=bool)
    for k in range(width):
        covered[twice + k] = True
    return np.bincount(words.owner[covered], minlength=n)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measured(refs: References, texts_of: Callable[[pa.RecordBatch], pa.Array]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, texts = batch.num_rows, pc.fill_null(texts_of(batch), "")
            counts = _byte_counts(texts)
            exact = split_words(texts)
            code_points = counts.sum(axis=1) - counts[:, 0x80:0xC0].sum(axis=1)
            chars, own = _divergences(refs, _class_counts(counts), split_words(texts, lower=True), n)
            unknown = ~batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(exact.starts).astype(np.int64)),
                 pa.array(code_points - counts[:, list(SPACES)].sum(axis=1)),
                 pa.array(counts[:, list(SYMBOLS)].sum(axis=1)),
                 pa.array([_repeated_lines(t) for t in as_list(texts.cast(pa.binary()))], pa.int64()),
                 pa.array(_repeated_words(exact, n).astype(np.int64)), pa.array(chars, mask=unknown),
                 pa.array(own, mask=unknown)],
                names=["id", *MEASURES, "char_distance", "word_distance"])
    return run


def judge_quality(docs: DataFrame, references: References, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", least_words: int = 50, most_repeated: int = 50, char_limit: float = 0.28,
                  word_limit: float = 0.40, noise: float = 0.4) -> DataFrame:
    """Measure every document and decide whether it reads like running text of a known language.

    Returns the id, the measures, ``char_distance`` and ``word_distance`` (Jensen-Shannon
    distances from the nearest language), ``base_failed`` and ``kept``, one row per input row.
    The distances are null if the document's own language has no reference: others say nothing about it.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` percent of them in
    repeated runs of three. Of the others, a document is kept if no distance exceeds its
    limit. Few words give uneven histograms, so the word limit is raised by ``noise`` over the root of
    the number of words. Null and empty texts have measures of 0 and fail. Other columns are ignored.
    """
    known = F.coalesce(F.col(lang_col).cast("string"), F.lit("")).isin(references.languages)
    rows, texts_of = with_text(docs, id_col, text_col, known.alias("known"))
    measured = rows.mapInArrow(
        _measured(references, texts_of), schema_of(docs, id_col, ", ".join(f"{m} long" for m in MEASURES)
                                         + ", char_distance double, word_distance double"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    usual = (F.col("char_distance") <= char_limit) & (
        F.col("word_distance") <= word_limit + noise / F.sqrt(F.greatest("n_words", F.lit(1))))
    return (measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(usual, F.lit(True)))
            .withColumnRenamed("id", id_col))
