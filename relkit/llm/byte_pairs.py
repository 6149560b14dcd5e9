"""Byte-level BPE encoding and decoding of whole tables.

Texts are split into pre-tokens; every pre-token goes, with its positions, to
the task that owns its hash bucket, where each distinct pre-token is encoded
once; the ids come back and are put in place by position.  Positions travel
packed per block of documents, so the shuffle moves few, compact rows.  Very
frequent pre-tokens are split over several buckets.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.arrays import binary_array, gather_runs, slices_by_size, text_sizes
from relkit.session import ship_package

#: The split pattern that the published rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ROUTED = "bucket int, block long, kind string, words binary, counts binary, places binary"
RESOLVED = "block long, kind string, ids binary, lengths binary, counts binary, places binary"
ENCODED = "doc_id long, ids binary"
#: Encoded words that one Python worker remembers before it starts afresh.
MAX_WORDS = 300_000


def read_ranks(spark: SparkSession, rank_file: str) -> dict[bytes, int]:
    """Token bytes and their ids from a .tiktoken file (one vocabulary, some 50,000 entries)."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _splitter(pattern: str):
    """A function from a text to its pre-tokens, cut as the tiktoken library cuts.

    The two regular-expression libraries follow different Unicode versions.
    Texts with a letter or digit on which they differ take a slower pattern that
    states the difference."""
    import regex
    import tiktoken
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    exact, differing = pattern, set()
    for name in (r"\p{L}", r"\p{N}"):
        probe = tiktoken.Encoding("probe", pat_str=name, special_tokens={},
                                  mergeable_ranks={bytes([i]): i for i in range(256)})
        theirs = set(bytes(probe.encode_ordinary(every)).decode())
        ours = set(regex.findall(name, every))
        more, less = _ranges(theirs - ours), _ranges(ours - theirs)
        exact = exact.replace(name, f"[[{name}{more}]" + f"--[{less}]" * bool(less) + "]")
        differing |= ours ^ theirs
    plain, careful = regex.compile(pattern).findall, regex.compile(exact, regex.V1).findall
    if not differing:
        return plain
    needs_care, lead = re.compile(f"[{_ranges(differing)}]").search, min(differing).encode()[0]

    def split(text: str) -> list[str]:
        if np.frombuffer(text.encode(), np.uint8).max(initial=0) >= lead and needs_care(text):
            return careful(text)
        return plain(text)

    return split


def _ranges(chars: set[str]) -> str:
    codes, out = sorted(map(ord, chars)), []
    for c in codes:
        if out and out[-1][1] == c - 1:
            out[-1][1] = c
        else:
            out.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in out)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(data: bytes, kind: str, n: int) -> np.ndarray:
    size = n * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), kind) if n else np.empty(0, kind)


def _pack_gaps(values: np.ndarray) -> bytes:
    """Integers modulo 2**32 with their bytes in four planes, which compress well."""
    return np.int64(len(values)).tobytes() + _pack(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)


def _unpack_gaps(data: bytes) -> np.ndarray:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    return np.ascontiguousarray(_unpack(data[8:], "u1", 4 * n).reshape(4, n).T).view("<u4").ravel().astype(np.int64)


def _routed_rows(block: int, words: list[str], codes: np.ndarray, hot: int, buckets: int):
    """One row per bucket with its words of this block, how often each occurs and where.

    A word with more than ``hot`` places is cut into entries that go to
    different buckets."""
    import xxhash
    order = np.argsort(codes, kind="stable")
    total = np.bincount(codes, minlength=len(words))
    cuts = -(-total // hot)
    word = np.repeat(np.arange(len(words)), cuts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    size = np.minimum(hot, total[word] - part * hot)
    start = (np.cumsum(total) - total)[word] + part * hot
    home = np.fromiter((xxhash.xxh32_intdigest(w) for w in words), np.int64, len(words))[word]
    bucket = (home + part * 7919) % buckets
    by_bucket = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)):
        own = by_bucket[edges[b]:edges[b + 1]]
        places = gather_runs(order, start[own], size[own])
        firsts = np.cumsum(size[own]) - size[own]
        gaps = np.diff(places, prepend=0)
        gaps[firsts] = np.diff(places[firsts], prepend=0)  # words come in the order in which they first occur
        yield int(b), block, "words", _write_words([words[w] for w in word[own]]), _pack_gaps(size[own]), \
            _pack_gaps(gaps)


def _write_words(words: list[str]) -> bytes:
    """Words in one compressed blob: parted by NUL, or led by their lengths if one holds a NUL."""
    if (text := "\0".join(words)).count("\0") == len(words) - 1:
        data = b"\0" + text.encode()
    else:
        blobs = [w.encode() for w in words]
        data = b"\1" + np.array([len(blobs), *map(len, blobs)], "<i8").tobytes() + b"".join(blobs)
    return np.int64(len(data)).tobytes() + _pack(np.frombuffer(data, np.uint8))


def _read_words(data: bytes) -> list[bytes]:
    data = _unpack(data[8:], "u1", int(np.frombuffer(data, np.int64, 1)[0])).tobytes()
    if data[0] == 0:
        return data[1:].split(b"\0")
    n = int(np.frombuffer(data, "<i8", 1, 1)[0])
    ends = 9 + 8 * n + np.cumsum(np.frombuffer(data, "<i8", n, 9))
    starts = [9 + 8 * n, *ends[:-1].tolist()]
    return [data[a:b] for a, b in zip(starts, ends.tolist(), strict=True)]


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, buckets: int | None = None,
                     block_bytes: int = 16_000_000, hot_places: int = 5_000) -> DataFrame:
    """(doc_id, ids): the token ids of every text of docs (doc_id, text), as packed
    little-endian 32-bit integers, equal to tiktoken's ``encode_ordinary``.

    Null and empty texts have no ids; further columns are ignored; repeated rows
    and rows without a doc_id are encoded apart.  Memory per task is bounded by ``block_bytes`` of text (or
    the longest text).  docs must give the same rows when a part of it is computed
    again, as a table does."""
    spark = docs.sparkSession
    ship_package(spark)
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_file))  # one vocabulary: a fixed size

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, block = _splitter(pattern), TaskContext.get().partitionId() << 32
        for names, texts in _blocks(batches, block_bytes):
            seen = defaultdict(count().__next__)
            lookup, codes, sizes = seen.__getitem__, [], []
            for text in texts:
                words = find(text) if text else []
                codes.append(np.fromiter(map(lookup, words), np.int32, len(words)))
                sizes.append(len(words))
            rows = [(block % buckets, block, "documents", np.array([n or 0 for n in names], "<i8").tobytes(),
                     np.array(sizes, "<i8").tobytes(), np.array([n is None for n in names]).tobytes())]
            rows += _routed_rows(block, list(seen), np.concatenate(codes), hot_places, buckets) if seen else []
            yield pa.RecordBatch.from_pylist([dict(zip(BATCH_ROUTED.names, r, strict=True)) for r in rows],
                                             BATCH_ROUTED)
            block += 1

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encode = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks.value,
                                   special_tokens={})._encode_single_piece
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["kind"] == "documents":
                    out = {"ids": row["words"], "lengths": b""}
                else:
                    words = _read_words(row["words"])
                    if len(known) > MAX_WORDS:
                        known = {}
                    for w in words:
                        if w not in known:
                            known[w] = encode(w)
                    pieces = [known[w] for w in words]
                    lengths = np.fromiter(map(len, pieces), "<u4", len(pieces))
                    ids = np.fromiter((i for p in pieces for i in p), "<u4", int(lengths.sum()))
                    out = {"ids": _pack_gaps(ids), "lengths": _pack_gaps(lengths)}
                row = {k: row[k] for k in ("block", "kind", "counts", "places")} | out
                yield pa.RecordBatch.from_pylist([row], BATCH_RESOLVED)

    def reassemble(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["kind"] == "documents")
        names, sizes = (np.frombuffer(head[k], "<i8") for k in ("ids", "counts"))
        names = pa.array(names, mask=np.frombuffer(head["places"], bool))
        flat, (starts, lengths) = [], np.zeros((2, int(sizes.sum())), np.int32)
        used = 0
        for r in rows:
            if r["kind"] == "words":
                counts, gaps, own = (_unpack_gaps(r[k]) for k in ("counts", "places", "lengths"))
                firsts = np.cumsum(counts) - counts
                begin = np.cumsum(gaps[firsts]) % 2**32
                gaps[firsts] = 0
                run = np.cumsum(gaps)
                places = run + np.repeat(begin - run[firsts], counts)
                ids = _unpack_gaps(r["ids"]).astype("<u4")
                starts[places] = np.repeat(used + np.cumsum(own) - own, counts)
                lengths[places] = np.repeat(own, counts)
                flat.append(ids)
                used += len(ids)
        ids = gather_runs(np.concatenate(flat) if flat else np.empty(0, "<u4"), starts, lengths)
        before = np.concatenate([[0], np.cumsum(lengths)])
        edges = 4 * before[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.table({"doc_id": names, "ids": binary_array(ids, edges)})

    routed = docs.select("doc_id", "text").mapInArrow(split, ROUTED)
    resolved = routed.repartition("bucket").mapInArrow(resolve, RESOLVED)
    return resolved.groupBy("block").applyInArrow(reassemble, ENCODED)


BATCH_ROUTED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("kind", pa.string()),
                          ("words", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])
BATCH_RESOLVED = pa.schema([("block", pa.int64()), ("kind", pa.string()), ("ids", pa.binary()),
                            ("lengths", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int):
    """(doc ids, texts) in blocks of about ``block_bytes`` of text."""
    names, texts, held = [], [], 0
    for batch in batches:
        sizes = text_sizes(batch.column(1))
        for a, b in slices_by_size(sizes, max(1, block_bytes // 8)):
            names += batch.column(0).slice(a, b - a).to_pylist()
            texts += batch.column(1).slice(a, b - a).to_pylist()
            held += int(sizes[a:b].sum())
            if held >= block_bytes:
                yield names, texts
                names, texts, held = [], [], 0
    if names:
        yield names, texts


def decode_documents(encoded: DataFrame, rank_file: str, slice_ids: int = 200_000) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the ids of ``encode_documents`` stand for.

    The token-byte table has one entry per vocabulary item, a fixed size, so it is
    broadcast and each task joins its ids to it."""
    spark = encoded.sparkSession
    ship_package(spark)
    tokens = {rank: token for token, rank in read_ranks(spark, rank_file).items()}
    width = max(tokens) + 1
    lengths = np.array([len(tokens.get(i, b"")) for i in range(width)], np.int64)
    table = spark.sparkContext.broadcast(
        (np.frombuffer(b"".join(tokens.get(i, b"") for i in range(width)), np.uint8), lengths))

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        flat, lengths = table.value
        starts, out = np.cumsum(lengths) - lengths, []
        for row in column:
            ids = np.frombuffer(row.as_py() or b"", "<u4")
            out.append(b"".join(gather_runs(flat, starts[part], lengths[part]).tobytes()
                                for part in np.split(ids, range(slice_ids, len(ids), slice_ids))))
        return pa.array(out, pa.binary())

    return encoded.select("doc_id", "ids", decoded("ids").alias("decoded"))
