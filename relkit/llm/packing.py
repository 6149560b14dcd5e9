"""Pack tokenized documents into fixed training windows, keeping their order.

Each task lays its documents end to end as one token stream and chooses the
window cuts by dynamic programming: a cut costs the padding it leaves plus a
penalty for splitting a document (small at a sentence end, larger inside a
sentence).  Because padding is linear in the window length, the best
predecessor of a cut is a sliding-window minimum, kept in a monotone queue, so
the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from relkit.llm.arrays import binary_array, gather_runs, returning_memory, slices_by_size, text_sizes
from relkit.session import ship_package

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")

#: A control character that str.split() treats as white space and the tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


CLOSING_MARKS = ".,;:!?"
WORD_END = b"\xff"  # stands for the mark </w>; no UTF-8 text holds this byte


def merge_table(vocabulary: dict[str, int]):
    """A function from a word's bytes and WORD_END to its ids, for a byte-level vocabulary.

    Such vocabularies write printable Latin-1 bytes as themselves and the others, in
    order, as the characters from 256 on."""
    import tiktoken
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte[c] for c in t.removesuffix("</w>")) + WORD_END * t.endswith("</w>"): i
             for t, i in vocabulary.items() if set(t.removesuffix("</w>")) <= byte.keys()}
    ranks.setdefault(WORD_END, max(ranks.values()) + 1)
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece


class WordEncoder:
    """Token ids of whole texts through a cache of white-space separated words.

    Right for byte-level BPE tokenizers with word ends whose ids follow the order of
    their merges, which drop white space and leave a word of lower-case letters whole.
    Such words need the merges alone, which tiktoken applies in a third of the time.
    ``max_words`` bounds the cache."""

    def __init__(self, tokenizer_file: str, max_words: int = 400_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = merge_table(self.tokenizer.get_vocab(with_added_tokens=False))
        self.max_words = max_words
        self._reset()

    def _reset(self):
        self.words = defaultdict(count().__next__)
        self.flat = np.empty(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.zeros(1, np.int64)

    def _letters(self, word: str) -> list[int] | None:
        """Ids of a word of letters, closing marks allowed; None for any other."""
        core = word.rstrip(CLOSING_MARKS)
        if not (low := core.lower()).isalpha() or "Σ" in core or not is_normalized("NFC", core):
            return None
        ids = self.merge(low.encode() + WORD_END)
        return ids if core is word else ids + self.merge(word[len(core):].encode() + WORD_END)

    def _learn(self, known: int):
        new = list(islice(reversed(self.words), len(self.words) - known))[::-1]
        pieces = [self._letters(w) for w in new]
        others = [i for i, p in enumerate(pieces) if p is None]
        encoded = self.tokenizer.encode_batch_fast([new[i] for i in others], add_special_tokens=False)
        for i, e in zip(others, encoded, strict=True):
            pieces[i] = e.ids
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        end = self.used + int(lengths.sum())
        if end > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty(max(end, len(self.flat)), np.uint32)])
        self.flat[self.used:end] = np.fromiter(chain.from_iterable(pieces), np.uint32, end - self.used)
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths)])
        self.used = end

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text (null: none)."""
        if len(self.words) > self.max_words:
            self._reset()
        known, lookup = len(self.words), self.words.__getitem__
        codes, sizes = [], []
        for text in texts:
            words = (re.split(r"[ \t\n\r]+", text) if SEPARATORS.search(text) else text.split()) if text else []
            codes.append(np.fromiter(map(lookup, words), np.int64, len(words)))
            sizes.append(len(words))
        if len(self.words) > known:
            self._learn(known)
        codes = np.concatenate(codes) if codes else np.empty(0, np.int64)
        lengths = self.starts[codes + 1] - self.starts[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(sizes, dtype=np.int64)
        return (gather_runs(self.flat, self.starts[codes], lengths),
                before[ends] - before[ends - np.asarray(sizes, np.int64)])

    def sentence_ends(self) -> np.ndarray:
        """Ids of the tokens that close a sentence."""
        ends = re.compile(r"[.!?]+[\"')\]]*(</w>)?")
        return np.array([i for t, i in self.tokenizer.get_vocab().items() if ends.fullmatch(t)], np.uint32)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The Python worker's encoder, so that later tasks find its words."""
    return WordEncoder(tokenizer_file)


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, total: int, sentence_penalty: float,
                  inside_penalty: float, longest_gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Token positions at which a window may end, ascending, with their penalties.

    A stretch longer than ``longest_gap`` without a document or sentence end
    also offers cuts inside it, so that no sentence can exceed a window."""
    penalty = np.full(total + 1, np.inf)
    penalty[sentence_ends] = sentence_penalty
    penalty[doc_ends] = penalty[[0, total]] = 0.0
    marks = np.flatnonzero(penalty < np.inf)
    for i in np.flatnonzero(np.diff(marks) > longest_gap):
        penalty[marks[i] + longest_gap:marks[i + 1]:longest_gap] = inside_penalty
    cuts = np.flatnonzero(penalty < np.inf)
    return cuts, penalty[cuts]


def choose_windows(cuts: np.ndarray, penalty: np.ndarray, window: int) -> list[int]:
    """The cheapest cuts that cover the stream with windows of at most ``window``
    tokens; the last window stays open and costs no padding.

    cost[j] = penalty[j] + window - cuts[j] + min(cost[i] + cuts[i]) over the i
    with cuts[j] - cuts[i] <= window: a sliding minimum kept in a monotone queue."""
    at, fee = cuts.tolist(), penalty.tolist()
    last = len(at) - 1
    came, queue, start = [0] * len(at), deque([(0.0, 0)]), at[0]
    queue[0] = (float(start), 0)
    for j in range(1, last + 1):
        here = at[j]
        while here - at[queue[0][1]] > window:
            queue.popleft()
        key, came[j] = queue[0]
        if j == last:
            # the open end: any predecessor within reach, without the padding term
            break
        key += fee[j] + window  # cost[j] + cuts[j]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    best, reach = came[last], []
    while best:
        reach.append(at[best])
        best = came[best]
    return reach[::-1]


class _Stream:
    """Tokens of one task not yet written, with the documents they belong to."""

    def __init__(self, window: int, sequence_base: int):
        self.window, self.next_sequence = window, sequence_base
        self.ids = np.empty(0, np.uint32)
        self.docs: list[tuple[int, int, int]] = []  # doc id, its first token here (may be negative), its tokens

    def add(self, doc_ids: list[int], ids: np.ndarray, sizes: np.ndarray):
        begin = len(self.ids) + np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.docs += zip(doc_ids, begin.tolist(), sizes.tolist(), strict=True)
        self.ids = np.concatenate([self.ids, ids])

    def write(self, ends: list[int]) -> pa.RecordBatch:
        """Close windows at ``ends`` and keep what follows the last of them."""
        total = ends[-1]
        begins = np.array([d[1] for d in self.docs], np.int64)
        sizes = np.array([d[2] for d in self.docs], np.int64)
        doc_ends = begins + sizes
        edges = np.unique(np.concatenate([[0], ends, doc_ends[doc_ends <= total]])).astype(np.int64)
        first, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(doc_ends, first, side="right")
        starts = np.concatenate([[0], ends]).astype(np.int64)
        sequence = np.searchsorted(starts, first, side="right") - 1
        names = np.array([d[0] for d in self.docs], object)  # None for a missing id
        batch = pa.RecordBatch.from_arrays([
            pa.array(names[doc], pa.int64()), pa.array(first - begins[doc]), pa.array(length),
            binary_array(self.ids[:total].astype("<u4"), 4 * edges), pa.array(sizes[doc]),
            pa.array(self.next_sequence + sequence), pa.array(first - starts[sequence]),
            pa.array(np.diff(starts)[sequence])], names=[f.split()[0] for f in SCHEMA.split(", ")])
        self.next_sequence += len(ends)
        self.ids = self.ids[total:]
        self.docs = [(d, b - total, n) for d, b, n in self.docs if b + n > total]
        return batch


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
                   sentence_penalty: float = 8.0, inside_penalty: float = 32.0, longest_gap: int = 64,
                   block_bytes: int = 4_000_000) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``window`` tokens.

    docs: (doc_id long, text string); further columns are ignored.  A document
    is its token ids followed by ``end_id``; null or empty text gives that one id.
    Returns one row per piece of a document in a sequence: its first token in the
    document (start), its length, the ids as packed little-endian 32-bit integers,
    the document's tokens, the sequence, the offset there and the sequence's tokens.

    Rows keep the order in which a task reads them.  Memory per task is bounded
    by ``block_bytes`` of text (or the longest text): windows are settled block by
    block, and the open last window is carried on.  What a task has left at its
    end is written as sequences whose lengths are powers of two, which need no
    padding.  An empty table gives no rows; repeated and null doc_ids are packed apart."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        closing = encoder.sentence_ends()
        stream = _Stream(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            names, column = batch.column(0).to_pylist(), batch.column(1)
            for a, b in slices_by_size(text_sizes(column), block_bytes):
                ids, sizes = encoder.encode(column.slice(a, b - a).to_pylist())
                full = np.full(len(ids) + b - a, end_id, np.uint32)
                ends = np.cumsum(sizes + 1)
                keep = np.ones(len(full), bool)
                keep[ends - 1] = False
                full[keep] = ids
                stream.add(names[a:b], full, sizes + 1)
                marks = np.flatnonzero(np.isin(stream.ids, closing)) + 1
                doc_ends = np.array([d[1] + d[2] for d in stream.docs], np.int64)
                cuts, penalty = possible_cuts(doc_ends, marks, len(stream.ids), sentence_penalty,
                                              inside_penalty, longest_gap)
                if done := choose_windows(cuts, penalty, window):
                    yield stream.write(done)
        rest, at, tail = len(stream.ids), 0, []
        while rest:
            size = min(window, 1 << (rest.bit_length() - 1))
            at, rest = at + size, rest - size
            tail.append(at)
        if tail:
            yield stream.write(tail)

    return docs.select("doc_id", "text").mapInArrow(returning_memory(run), SCHEMA)
