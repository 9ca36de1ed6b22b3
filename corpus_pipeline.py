"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, source_dir)``. What it returns is written as Parquet and
reread as the next stage's ``docs``, so a failed run can go on from the last written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.jobs import WORD_TOKENIZER, table, tokenizer_file, toxicity_labels
from claimrisk.llm.neardup import near_duplicates
from claimrisk.llm.packing import pack_documents
from claimrisk.llm.quality import judge_quality, language_references
from claimrisk.llm.storage import saved
from claimrisk.llm.toxicity import fit_chain, score_toxicity


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Rows as one column, which operators hand on: that saves a join by id."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def keep_readable(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike running text of their language."""
    rows = _whole_rows(docs).withColumn("lang", F.col("row.lang"))
    judged = judge_quality(rows, language_references(docs), id_col="row", text_col="row.text")
    return judged.where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic."""
    chain = fit_chain(docs, toxicity_labels(spark, source_dir), ["unreadable", "toxic"])
    return score_toxicity(_whole_rows(docs), chain, id_col="row", text_col="row.text").where("not is_toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows that repeat both id and text count as one document. If texts differ under one id, all of them stay
    when any is kept. Rows without an id all stay.
    """
    copies = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Fill training sequences with the documents' tokens, similar documents side by side."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_readable),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
