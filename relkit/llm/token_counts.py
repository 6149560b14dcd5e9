"""Count tokens of whole texts, huge ones in overlapping pieces spread over tasks.

A text longer than a piece is cut into pieces that overlap.  Two neighbouring
pieces are joined at a boundary in their overlap that no merge of the tokenizer
can cross, because no vocabulary entry holds the two characters side by side:
left of it the one piece is right, right of it the other.  Texts without such a
boundary in some overlap are tried again with a wider one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.arrays import slices_by_size, text_sizes
from relkit.session import ship_package
from relkit.sources.store import write_and_read

SPACE = "▁"  # how the vocabulary writes a space
SLICE_BYTES = 500_000


@lru_cache(maxsize=2)
def _processor(model_file: str):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=2)
def _joined_pairs(model_file: str) -> frozenset[str]:
    """Every two characters that stand side by side in some vocabulary entry."""
    model = _processor(model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size())
              if not model.is_control(i) and not model.is_byte(i) and not model.is_unknown(i))
    return frozenset(p[i:i + 2] for p in pieces for i in range(len(p) - 1))


def stable_boundaries(text: str, start: int, end: int, joined: frozenset[str]):
    """Positions in [start, end) that no merge crosses, ascending."""
    zone = text[start - 1:end].replace(" ", SPACE)
    return (start + i for i in range(len(zone) - 1) if zone[i:i + 2] not in joined)


def count_between(model_file: str, text: str, first: bool, last: bool, step: int,
                  overlap: int) -> tuple[int, int, int] | None:
    """(where this piece begins to count, where it ends, tokens between) for one
    piece of ``step`` + ``overlap`` characters; None if an overlap has no boundary
    shared by both encodings."""
    joined, result = _joined_pairs(model_file), _processor(model_file).encode(text, return_type="proto")
    starts = np.fromiter((p.begin for p in result.pieces), np.int64, len(result.pieces))

    def shared(begin: int, end: int) -> tuple[int, int] | None:
        for at in stable_boundaries(text, begin, min(end, len(text)), joined):
            byte = len(text[:at].encode())
            if (i := int(np.searchsorted(starts, byte))) < len(starts) and starts[i] == byte:
                return at, i
        return None

    head = (0, 0) if first else shared(1, overlap)
    tail = (len(text), len(starts)) if last else shared(step + 1, step + overlap)
    return head and tail and (head[0], tail[0], tail[1] - head[1])


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str, piece_chars: int = 50_000,
                 overlap: int = 1_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of docs (doc_id, text).

    model_file: a byte-fallback BPE model of the sentencepiece library without
    normalization.  Null and empty texts have 0 bytes and 0 tokens; further
    columns are ignored; repeated doc_ids are counted apart."""
    ship_package(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_huge = F.length("text") > piece_chars + overlap

    @F.arrow_udf("long")
    def whole(column: pa.Array) -> pa.Array:
        model, counts = _processor(model_file), []
        for a, b in slices_by_size(text_sizes(column), SLICE_BYTES):
            counts += map(len, model.encode(column.slice(a, b - a).to_pylist(), num_threads=1))
        return pa.array(counts, pa.int64())

    short = texts.where(~is_huge).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                         whole("text").alias("n_tokens"))
    huge = write_and_read(spark, texts.where(is_huge).withColumn("row", F.monotonically_increasing_id()), "huge-texts")
    results, waiting = [short], huge
    while not waiting.isEmpty():
        counted = write_and_read(spark, _count_pieces(waiting, model_file, piece_chars, overlap), "piece-counts")
        results.append(waiting.join(counted.where("whole"), "row")
                       .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens"))
        waiting = waiting.join(counted.where("not whole").select("row"), "row", "left_semi")
        overlap *= 4
        piece_chars = max(piece_chars, overlap)
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def _count_pieces(huge: DataFrame, model_file: str, step: int, overlap: int) -> DataFrame:
    """(row, n_tokens, whole): ``whole`` tells whether all pieces of the text could be joined."""

    @F.arrow_udf("struct<head:long,tail:long,tokens:long>")
    def count(pieces: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        found = [count_between(model_file, *row, step, overlap)
                 for row in zip(pieces.to_pylist(), first.to_pylist(), last.to_pylist(), strict=True)]
        return pa.array([f and dict(zip(("head", "tail", "tokens"), f, strict=True)) for f in found],
                        pa.struct([("head", pa.int64()), ("tail", pa.int64()), ("tokens", pa.int64())]))

    length = F.length("text")
    begins = F.sequence(F.lit(0), F.greatest(length - overlap - 1, F.lit(0)), F.lit(step))
    # the text is cut once, into blocks of ``step`` characters; a piece is a block and the beginning of the next one
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{step}}}+"), F.lit(0))
    block = lambda blocks, i: F.coalesce(F.get(blocks, i.cast("int")), F.lit(""))
    cut = F.transform(F.array(blocks), lambda blocks: F.transform(begins, lambda begin: F.struct(
        begin.alias("begin"), F.concat(block(blocks, begin / step), F.substring(block(blocks, begin / step + 1), 1, overlap)).alias("piece"))))
    pieces = (huge.select("row", length.alias("size"), F.explode(cut[0]).alias("cut")).select("row", "size", "cut.*")
              .select("row", "begin", (F.col("begin") == 0).alias("first"),
                      (F.col("begin") + step + overlap >= F.col("size")).alias("last"), "piece")
              .repartition("row", "begin"))
    counted = pieces.select("row", "begin", "last", count("piece", "first", "last").alias("c"))
    following = F.lead(F.col("begin") + F.col("c.head")).over(Window.partitionBy("row").orderBy("begin"))
    met = F.col("c").isNotNull() & (F.col("last") | (following == F.col("begin") + F.col("c.tail")))
    return (counted.withColumn("met", F.coalesce(met, F.lit(False)))
            .groupBy("row").agg(F.sum("c.tokens").alias("n_tokens"), F.min("met").alias("whole")))
