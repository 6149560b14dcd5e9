"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts with equal shingle sets are merged first.  Banding of MinHash signatures
brings likely pairs into common buckets.  Inside a bucket, signatures are compared
batch by batch; a pair is dropped as soon as the posterior probability that it is
similar enough falls below the chosen miss probability.  What survives joins the
documents into families, and only there the full shingle sets are fetched, once for
each document, and verified.  Pairs that are already connected are skipped, so a
group yields links in proportion to its members, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.arrays import binary_array, returning_memory, slices_by_size, text_sizes
from relkit.llm.components import connected_components
from relkit.llm.hashing import BASE, MIX1, MIX2, RunHasher, mix
from relkit.llm.joins import join_listed
from relkit.session import ship_package
from relkit.sources.store import write_and_read

WORDS = 5  # of a shingle
HASHES, ROWS = 128, 4  # signature length; hashes in a band
BATCH = 32  # signature entries compared between two prunings
_random = np.random.default_rng(20150812)
FACTORS = _random.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, HASHES, np.uint32)

TEXT = ["doc_id", "_text_hash"]  # tell a text apart from others, also from those with the same doc_id
SKETCH = "doc_id long, _text_hash long, n_shingles long, set_a long, set_b long, signature binary"


class Shingler:
    """Distinct shingles of texts as 64-bit hashes, computed on whole buffers.

    Words are runs of bytes other than white space, with A-Z in lower case."""

    def __init__(self):
        self.hasher = RunHasher()

    def words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and the number of words before each text's end."""
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
        low = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = ends[ends < len(data)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        stops = ~inside
        stops[edges] = True
        stops[0] = False
        stop_at = np.flatnonzero(stops)
        stop_at = stop_at[np.searchsorted(stop_at, starts, side="right")] if len(starts) else starts
        return self.hasher.hash(low, starts, stop_at), np.searchsorted(starts, ends)

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        """The sorted distinct shingle hashes of each text; none for null or no words."""
        sizes = text_sizes(column)
        data = np.frombuffer(b"".join(t.as_py().encode() for t in column if t.is_valid), np.uint8)
        ends = np.cumsum(sizes)
        words, until = self.words(data, ends)
        fold = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            fold = fold * BASE + words[k:k + len(fold)]
        fold, out, start = mix(fold), [], 0
        for end in until.tolist():
            if end - start >= WORDS:
                out.append(np.unique(fold[start:end - WORDS + 1]))
            elif end > start:
                whole = np.array([end - start], np.uint64)
                for at in range(start, end):
                    whole = whole * BASE + words[at:at + 1]
                out.append(mix(whole ^ MIX1))
            else:
                out.append(fold[:0])
            start = end
        return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, one row per set; sets must not be empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * a + b, starts) for a, b in zip(FACTORS, SHIFTS, strict=True)], axis=1)


def least_matches(threshold: float, miss: float) -> list[int]:
    """After each batch, the fewest equal entries that keep a pair alive.

    With a uniform prior, m matches in n give the similarity a Beta(m+1, n-m+1)
    posterior, whose mass above the threshold is the chance of at most m successes
    in n+1 trials."""
    def above(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(m + 1))
    return [next(m for m in range(n + 1) if above(m, n) >= miss) for n in range(BATCH, HASHES + 1, BATCH)]


def link_similar(ids: np.ndarray, labels: np.ndarray, signature: np.ndarray, sizes: np.ndarray,
                 sets: list[np.ndarray] | None, percent: int, least: list[int]) -> list[tuple[int, int]]:
    """Links that connect all members with similar partners here; members with equal
    labels are connected already.  Without ``sets``, every pair that is not pruned is linked."""
    links, labels = [], labels.copy()
    for i in range(len(ids) - 1):
        near = np.flatnonzero(labels[i + 1:] != labels[i]) + i + 1
        near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
        equal = np.zeros(len(near), np.int64)
        for batch, need in enumerate(least):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            equal += (signature[near, part] == signature[i, part]).sum(axis=1)
            near, equal = near[equal >= need], equal[equal >= need]
            if not len(near):
                break
        for j in near[np.argsort(-equal, kind="stable")].tolist():
            if labels[j] != labels[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True)) if sets else sizes[i]
                if sets is None or 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((int(ids[i]), int(ids[j])))
                    labels[labels == labels[j]] = labels[i]
    return links


def _sketch(docs: DataFrame, slice_bytes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for a, b in slices_by_size(text_sizes(batch.column(2)), slice_bytes):
                sets = shingler.sets(batch.column(2).slice(a, b - a))
                sizes = np.array([len(s) for s in sets], np.int64)
                keys, offsets = np.zeros((2, b - a), np.int64), np.zeros(b - a + 1, np.int64)
                data = b""
                if full := [s for s in sets if len(s)]:
                    flat, starts = np.concatenate(full), np.cumsum([0, *map(len, full[:-1])])
                    for k, salt in enumerate((MIX1, MIX2)):
                        keys[k][sizes > 0] = np.add.reduceat(mix(flat ^ salt), starts).view(np.int64)
                    data = signatures(full).tobytes()
                offsets[1:] = np.cumsum(4 * HASHES * (sizes > 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(sizes), pa.array(keys[0]),
                     pa.array(keys[1]), binary_array(data, offsets)],
                    names=[*TEXT, "n_shingles", "set_a", "set_b", "signature"])

    return docs.select(*TEXT, "text").mapInArrow(returning_memory(run), SKETCH)


def _bands(column: pa.Array) -> pa.Array:
    """Bucket keys of a signature, one per band."""
    n, width = len(column), HASHES // ROWS
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.uint64).reshape(n * width, ROWS)
    key = np.tile(np.arange(width, dtype=np.uint64), n)
    for k in range(ROWS):
        key = mix(key * BASE + rows[:, k])
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(key.view(np.int64)))


def _shingle_sets(docs: DataFrame, slice_bytes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for a, b in slices_by_size(text_sizes(batch.column(2)), slice_bytes):
                sets = shingler.sets(batch.column(2).slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 names=[*TEXT, "shingles"])

    return docs.select(*TEXT, "text").mapInArrow(returning_memory(run), "doc_id long, _text_hash long, shingles binary")


def _links_in_cells(cells: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links found in cells (bucket, cell, node, label, size, signature, shingles)."""
    least = least_matches(percent / 100, miss)

    def link(rows: list[dict]) -> list[tuple[int, int]]:
        ids = np.array([r["node"] for r in rows])
        sets = None if rows[0]["shingles"] is None else [np.frombuffer(r["shingles"], np.uint64) for r in rows]
        return link_similar(ids, np.array([r["label"] for r in rows]),
                            np.frombuffer(b"".join(r["signature"] for r in rows), np.uint32).reshape(-1, HASHES),
                            np.array([r["size"] for r in rows]), sets, percent, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, links = None, [], []
        for batch in batches:
            for row in (r for a in range(0, len(batch), 256) for r in batch.slice(a, 256).to_pylist()):
                if (row["bucket"], row["cell"]) != key:
                    links += link(held) if held else []
                    key, held = (row["bucket"], row["cell"]), []
                held.append(row)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)],
                                                 names=["a", "b"])
                links = []
        if held and (links := link(held)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)],
                                             names=["a", "b"])

    return (cells.select("bucket", "cell", "node", "label", "size", "signature", "shingles")
            .repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "node")
            .mapInArrow(returning_memory(run), "a long, b long"))


def _connect(spark: SparkSession, members: DataFrame, profiles: DataFrame, percent: int, miss: float, cell_rows: int) -> DataFrame:
    """(node, component) of the nodes linked to others, for members (bucket, node, lead, cells)
    and profiles (node, size, signature, shingles) of them.

    A bucket has ``cells`` of about ``cell_rows`` members, each compared with one another and
    with the bucket's lead.  In a bucket of more than one, every member that is not connected
    to the lead then meets all others."""
    members = members.withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), F.col("cells")))
    every_cell = F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)
    cells = (members.withColumn("cell", F.explode(F.when(F.col("node") == F.col("lead"), every_cell)
                                                  .otherwise(F.array("own"))))
             .withColumn("label", F.col("node")).join(profiles, "node"))
    links = write_and_read(spark, _links_in_cells(cells, percent, miss), "near-links")
    labels = connected_components(spark, links)
    large = members.where("cells > 1")
    if large.isEmpty():
        return labels
    labelled = (large.join(labels.toDF("node", "label"), "node", "left")
                .withColumn("label", F.coalesce("label", "node")))
    leads = labelled.where("node = lead").select("bucket", F.col("label").alias("lead_label"))
    labelled = write_and_read(spark, labelled.join(leads, "bucket").withColumn("apart", F.expr("label != lead_label")),
                              "large-buckets")
    apart = labelled.where("apart")
    parts = write_and_read(spark, apart.groupBy("bucket").agg(F.ceil(F.count("*") / cell_rows).alias("parts")),
                           "bucket-parts")
    part = F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts"))
    left = (apart.join(parts, "bucket").withColumn("own", F.explode(every_cell)).withColumn("part", part))
    right = (labelled.join(parts, "bucket")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    pairs = (left.unionByName(right).select("bucket", (F.col("part") * F.col("cells") + F.col("own")).alias("cell"),
                                            "node", "label").distinct().join(profiles, "node"))
    more = write_and_read(spark, _links_in_cells(pairs, percent, miss), "near-links")
    return labels if more.isEmpty() else connected_components(spark, links.unionByName(more))


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 75, miss: float = 1e-4,
                    cell_rows: int = 500, slice_bytes: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs (doc_id, text).

    Two documents are linked if their sets of distinct five-word shingles share at
    least ``percent`` of their union; component_id is the smallest doc_id reachable
    over links, and of each such group one text is kept, under that doc_id.  A text with fewer than
    five words has its whole word sequence as its one shingle.  Null texts and texts
    without words have no shingles and are linked with nothing.  Further columns are
    ignored.  Rows that repeat a doc_id are judged each by its own text; equal ones alike.
    Rows without a doc_id are linked with nothing, kept, and have no component_id.

    ``miss`` is the probability of pruning a pair that is exactly at the threshold.
    Buckets and families of more than ``cell_rows`` documents are compared in cells of about
    that size."""
    return judge_texts(spark, with_text_hash(docs), percent, miss, cell_rows, slice_bytes).drop("_text_hash")


def with_text_hash(docs: DataFrame) -> DataFrame:
    """docs with the column _text_hash, which with doc_id names a text."""
    return docs.withColumn("_text_hash", F.xxhash64("text"))


def judge_texts(spark: SparkSession, docs: DataFrame, percent: int = 75, miss: float = 1e-4,
                cell_rows: int = 500, slice_bytes: int = 1_000_000) -> DataFrame:
    """What near_duplicates tells, with _text_hash, for docs (doc_id, _text_hash, text)."""
    docs = docs.select(F.col("doc_id").cast("long"), "_text_hash", "text")
    ship_package(spark)
    sketch = write_and_read(spark, _sketch(docs, slice_bytes), "sketches")
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    classes = write_and_read(spark, sketch.where(takes_part).groupBy("set_a", "set_b")
                             .agg(F.min(F.struct(*TEXT, F.col("n_shingles").alias("size"), "signature")).alias("first"))
                             .select("set_a", "set_b", "first.*", F.monotonically_increasing_id().alias("node")), "equal-sets")
    bands = F.arrow_udf(_bands, "array<long>")
    banded = classes.select("node", F.explode(bands("signature")).alias("bucket"))
    member = F.xxhash64("node")
    buckets = (banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("lead"),
                                            F.bit_xor(member).alias("x"), F.sum(member % 2**40).alias("y"))
               .where("size > 1").groupBy("size", "lead", "x", "y").agg(F.min("bucket").alias("bucket")))
    buckets = write_and_read(spark, buckets.select("bucket", "lead", F.ceil(F.col("size") / cell_rows).alias("cells")),
                             "buckets")
    members = write_and_read(spark, banded.join(buckets, "bucket"), "bucket-members")
    likely = _connect(spark, members, classes.select("node", "size", "signature", F.lit(None).cast("binary").alias("shingles")),
                      percent, miss, cell_rows)

    likely = write_and_read(spark, likely.join(classes, "node"), "likely-families")
    wanted = join_listed(spark, docs, likely.select(*TEXT), "left_semi", TEXT)
    sets = _shingle_sets(wanted, slice_bytes)
    if not sketch.where(takes_part).groupBy(*TEXT).count().where("count > 1").isEmpty():
        sets = sets.dropDuplicates(TEXT)
    profiles = sets.join(likely.select(*TEXT, "node", "size", "signature"), TEXT).drop(*TEXT)
    families = likely.groupBy("component").agg(F.ceil(F.count("*") / cell_rows).alias("cells"))
    in_families = likely.select("node", "component").join(families, "component").select(
        F.col("component").alias("bucket"), "node", F.col("component").alias("lead"), "cells")
    labels = _connect(spark, in_families, write_and_read(spark, profiles, "profiles"), percent, miss, cell_rows)

    texts = labels.join(classes.select("node", *TEXT), "node")
    first = texts.groupBy("component").agg(F.min(F.struct(*TEXT)).alias("first"))
    grouped = labels.join(first, "component").select("node", "first")
    named = write_and_read(spark, classes.join(grouped, "node", "left").select(
        "set_a", "set_b", F.coalesce("first", F.struct(*TEXT)).alias("first")), "set-labels")
    own = sketch.where(takes_part).join(named, ["set_a", "set_b"]).select(
        *TEXT, "n_shingles", F.col("first.doc_id").alias("component_id"), (F.struct(*TEXT) == F.col("first")).alias("kept"))
    alone = sketch.where(~takes_part).select(*TEXT, "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return own.unionByName(alone)
