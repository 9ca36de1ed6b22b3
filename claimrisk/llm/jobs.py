"""Corpus jobs: each applies an operator to a whole table of a folder, ``job(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.bytepairs import decoded_bytes, encode_texts
from claimrisk.llm.html import extract_text
from claimrisk.llm.language_model import score_texts
from claimrisk.llm.neardup import near_duplicates
from claimrisk.llm.neighbours import nearest_neighbours
from claimrisk.llm.packing import pack_documents
from claimrisk.llm.quality import judge_quality, language_references
from claimrisk.llm.ranked_search import search
from claimrisk.llm.storage import shared_path
from claimrisk.llm.token_counts import count_tokens
from claimrisk.llm.toxicity import fit_chain, score_toxicity
from claimrisk.llm.urls import Rule, judge_urls
from claimrisk.llm.warc import read_warc, write_warc
from claimrisk.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document, and whether it reads like its language."""
    docs = table(spark, source_dir, "documents")
    return judge_quality(docs, language_references(docs))


def toxicity_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled harms as columns of 0 or 1: text that nobody can read, and toxic text."""
    return table(spark, source_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("unreadable"), "toxic")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability and verdict per document for each labelled harm."""
    docs = table(spark, source_dir, "documents")
    return score_toxicity(docs, fit_chain(docs, toxicity_labels(spark, source_dir), ["unreadable", "toxic"]))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates(table(spark, source_dir, "documents"), width=2)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack_documents(table(spark, source_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts and comments."""
    pages = table(spark, source_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return extract_text(pages, id_col="page").select("page.*", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder, and list the records as read back."""
    folder = shared_path(spark, "warc")
    write_warc(table(spark, source_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to fetch or keep by their URL."""
    return judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and checksums of every document's byte-pair ids, and of the text that they decode to."""
    ranks = tokenizer_file(BYTE_RANKS)
    ids = F.col("ids")
    return encode_texts(table(spark, source_dir, "documents"), ranks).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(ids, ranks), 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of them, by their ids' checksum, is held out of training."""
    return score_texts(table(spark, source_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


def item_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return search(table(spark, source_dir, "benchmark"), table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context window."""
    return count_tokens(table(spark, source_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
