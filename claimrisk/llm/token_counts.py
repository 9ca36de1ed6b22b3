"""Token counts of whole texts: common pieces from a shared table, the others through a cache.

Texts are cut at ASCII white space. The tokenizer never joins characters across it, so the tokens of a text are
those of its pieces. Only small summaries of common pieces are shuffled; the pieces themselves never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrisk.llm.storage import schema_of
from claimrisk.llm.words import as_list, slices, split_words

#: A task reports pieces that make up at least this share of its own, so at most 5,000 of them.
COMMON_SHARE = 1 / 5000
#: Pieces that a worker remembers beside the common ones. Longer ones than ``LONGEST_KEPT`` bytes are always encoded.
CACHED_PIECES = 200_000
LONGEST_KEPT = 100


def _add_up(pieces: pa.Array, counts: pa.Array) -> tuple[pa.Array, pa.Array]:
    table = pa.table({"piece": pieces, "n": counts}).group_by("piece").aggregate([("n", "sum")]).combine_chunks()
    return table["piece"].combine_chunks(), table["n_sum"].combine_chunks()


def _common_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(piece, n) for the common pieces of all texts in a task.

    Rare pieces are dropped on the way, once they pile up: each time those that are below half the share so far.
    """
    pieces, counts, seen = pa.array([], pa.string()), pa.array([], pa.int64()), 0
    for batch in slices(batches):
        words = split_words(batch.column(0))
        seen += len(words.codes)
        short = pc.less_equal(pc.binary_length(words.vocabulary), LONGEST_KEPT)
        own = pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)))
        pieces, counts = _add_up(pa.concat_arrays([pieces, words.vocabulary.filter(short)]),
                                 pa.concat_arrays([counts, own.filter(short)]))
        if len(pieces) > 20 / COMMON_SHARE:
            keep = pc.greater_equal(counts, seen * COMMON_SHARE / 2)
            pieces, counts = pieces.filter(keep), counts.filter(keep)
    keep = pc.greater_equal(counts, max(2, seen * COMMON_SHARE))
    yield pa.RecordBatch.from_arrays([pieces.filter(keep), counts.filter(keep)], names=["piece", "n"])


def _load(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer: Tokenizer, pieces: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def common_lengths(docs: DataFrame, tokenizer_file: str, text_col: str = "text", most: int = 32_768) -> pa.Table:
    """The most common pieces of all texts, at most ``most`` of at most 100 bytes each, with their token counts."""
    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_common_in_task, "piece string, n long")
    rows = (found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(most)
            .select("piece").toArrow())
    pieces = pa.concat_arrays([pa.array([], pa.string()), *[c.cast(pa.string()) for c in rows["piece"].chunks]])
    return pa.table({"piece": pieces, "tokens": pa.array(_lengths(_load(tokenizer_file), as_list(pieces)), pa.int64())})


def _counted(tokenizer_file: str, common: pa.Table):
    known = common["piece"].combine_chunks()
    # one more entry for pieces that are not common: their count follows from the cache
    common_tokens = np.append(common["tokens"].to_numpy(), 0).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = _load(tokenizer_file), {}
        for batch in slices(batches):
            texts = pc.fill_null(batch.column(1), "")
            words = split_words(texts)
            at = pc.fill_null(pc.index_in(words.vocabulary, value_set=known), len(known)).to_numpy(zero_copy_only=False)
            tokens = common_tokens[at]
            rare = np.flatnonzero(at == len(known))
            pieces = as_list(words.vocabulary.take(pa.array(rare)))
            new = [p for p in pieces if p not in cache]
            fresh = dict(zip(new, _lengths(tokenizer, new)))
            tokens[rare] = [fresh[p] if p in fresh else cache[p] for p in pieces]
            if len(cache) + len(fresh) > CACHED_PIECES:
                cache.clear()
            cache.update((p, n) for p, n in fresh.items() if len(p) <= LONGEST_KEPT)
            total = np.bincount(words.owner, weights=tokens[words.codes], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(total.astype(np.int64))],
                names=["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit), one row per input row, for a tokenizer that drops white space.

    ``n_tokens`` is what the tokenizers library gives for the whole text, without tokens added around it. Its special
    strings count as one token each where a text holds them. ``over_limit`` marks texts of more than ``limit`` tokens.

    Null and empty texts have 0 bytes and tokens. Ids may be null or repeat. Other columns are ignored. Which pieces are
    common changes the running time only. ``tokenizer_file`` must be readable on every executor.
    """
    common = common_lengths(docs, tokenizer_file, text_col)
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _counted(tokenizer_file, common), schema_of(docs, id_col, "n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)
