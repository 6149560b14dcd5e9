"""From raw documents to training sequences: drop toxic texts, keep one of each group of
near duplicates, mask personal data, and pack what remains.

Every stage takes (spark, docs, tables_dir) and works on all rows that its predecessor
kept.  ``run`` writes each stage's result as a table and reads it for the next one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm import near_text, packing, personal_data, toxicity
from relkit.llm.joins import join_listed
from relkit.sources.store import write_and_read
from relkit.sources.tables import table_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose expected language is not toxic, by a model fitted on the table labels."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_severity(spark, docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows that repeat a doc_id are judged each by its own text, and of those with equal texts
    one stays; documents without a doc_id all stay."""
    docs, text = near_text.with_text_hash(docs), near_text.TEXT
    report = write_and_read(spark, near_text.judge_texts(spark, docs).select(*text, "kept"), "near-report")
    kept = join_listed(spark, docs, report.where("not kept").select(*text).distinct(), "left_anti", text)
    repeated = report.where("kept and doc_id is not null").groupBy(*text).count().where("count > 1").select(*text)
    if not repeated.isEmpty():
        kept = (join_listed(spark, kept, repeated, "left_anti", text)
                .unionByName(join_listed(spark, kept, repeated, "left_semi", text).dropDuplicates(text)))
    return kept.drop("_text_hash")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    masked = personal_data.redact_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
