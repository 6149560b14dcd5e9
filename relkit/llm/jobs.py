"""Ready jobs over a folder with the tables documents, embeddings and labels.

Each takes (spark, tables_dir), reads its whole table and reports one row per document,
vector or piece.  Token ids and spans are reported as checksums, which two runs or two
engines can compare.  Tokenizer files come from ``tokenizers``, by default the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm import (byte_pairs, near_text, near_vectors, nearest_vectors, packing, personal_data, phrases,
                        secret_scan, sharding, token_counts, top_scores, toxicity)
from relkit.sources.tables import table_path

TOKEN_LIMIT = 4096


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _span_digests() -> list[Column]:
    base = F.filter("spans", lambda s: s["base"])
    return [F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans")]


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_read(spark, tables_dir, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = _tokenizer(tokenizers, "byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(_read(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents with near equal bytes."""
    placed = sharding.assign_shards(spark, _read(spark, tables_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector by integer inner product."""
    return top_scores.top_scores(spark, _read(spark, tables_dir, "embeddings"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.detect_personal_data(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(_count, personal_data.ALWAYS_KEPT), *_span_digests())


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's limit."""
    counts = token_counts.count_tokens(spark, _read(spark, tables_dir, "documents"),
                                       _tokenizer(tokenizers, "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether it is rejected."""
    documents = _read(spark, tables_dir, "documents")
    model = toxicity.fit_severity(spark, documents, _read(spark, tables_dir, "labels"))
    return toxicity.grade_severity(documents, model).withColumn("rejected", F.col("grade") > 0)


def near_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_vectors(spark, _read(spark, tables_dir, "embeddings"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    found = secret_scan.find_secrets(spark, _read(spark, tables_dir, "documents"))
    return found.select("doc_id", *[_count(r.kind) for r in secret_scan.RULES if r.base], *_span_digests())


def near_document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group to keep."""
    return near_text.near_duplicates(spark, _read(spark, tables_dir, "documents"))


def nearest_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    return nearest_vectors.nearest_vectors(spark, _read(spark, tables_dir, "embeddings"))


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(spark, _read(spark, tables_dir, "documents"))
