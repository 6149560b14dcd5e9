"""Phrases whose words go together more often than chance would have it.

A phrase can only be frequent if all its parts are.  Hashes of words, then of pairs, then
of longer phrases are counted level by level, each level only where the one below is
frequent.  Equal hashes of different phrases can only raise a count, so no frequent phrase
is missed.  From every word of a text, the longest phrase that may be frequent is then
reported, its run.  Runs that begin alike are put into one double-array trie; numpy moves
their states forward together, word by word, and adds up how many runs pass each state.
These sums are the exact frequencies.  The texts are read four times, however many phrases
are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.arrays import gather_runs, returning_memory, slices_by_size, text_sizes
from relkit.llm.hashing import BASE, RunHasher, mix
from relkit.session import ship_package
from relkit.sources.store import write_and_read

LONGEST = 5  # words of a phrase
FILTER_BITS = 26  # a filter has 2**26 bits, 8 MB, whatever the size of the corpus
DIGIT = 4  # bits of a word's number that one step through a trie reads; a state has 2**4 children at most
SLICE_BYTES = 1_000_000
MOST_HELD = 4_000_000  # hashes that a task holds before it counts them
MOST_RUNS = 1_000_000  # different runs that a task holds before it reports them
SPAN = 16  # partitions read by one task at most, where its result grows little with its text
KIND = np.zeros(256, np.uint8)  # of bytes: 0 in a word, 1 between words, 2 between pieces
KIND[[32, 9]] = 1
KIND[[*b".,;:!?", *range(10, 14)]] = 2


@dataclass
class Words:
    """The words of some texts: their places in the lower-case bytes, hashes that also tell
    the language, and the text and piece that each lies in."""
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def split_words(texts: pa.Array, languages: np.ndarray, hasher: RunHasher) -> Words:
    """``languages`` holds a 64-bit key for each text."""
    parts = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    kind = KIND[data]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    ends = np.cumsum([len(p) + 1 for p in parts])
    text = np.repeat(np.arange(len(parts)), np.diff(np.searchsorted(starts, ends), prepend=0))
    keys = mix(hasher.hash(data, starts, stops) ^ languages.view(np.uint64)[text])
    return Words(data, starts, stops, keys, text, np.cumsum(kind == 2, dtype=np.int32)[starts])


def phrases_by_length(words: Words, known: np.ndarray | None, until: int, longest: int):
    """(length, whether a phrase starts here, its hash) for every length up to ``longest``.

    Phrases that the filter ``known`` does not hold are left out, and so are longer ones
    around them; it knows lengths up to ``until``."""
    key, here = words.keys, np.ones(len(words.keys), bool)
    for k in range(1, longest + 1):
        if k > 1:
            key = mix(key[:-1] * BASE + words.keys[k - 1:])
            here = here[:-1] & here[1:] & (words.piece[:len(key)] == words.piece[k - 1:])
        if k <= until:
            bit = key >> np.uint64(64 - FILTER_BITS)
            here = here & (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        yield k, here, key


def make_filter(frequent: list[DataFrame]) -> np.ndarray:
    """A bit for every hash (column key) of the given tables."""
    bits = np.zeros(2**FILTER_BITS // 8, np.uint8)
    for keys in frequent:
        place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
        for number, part in (keys.groupBy(F.bitmap_bucket_number(place)).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect()):  # bounded by the filter's 8 MB
            own = np.frombuffer(part, np.uint8)
            bits[(number - 1) * len(own):number * len(own)] |= own
    return bits


class Trie:
    """A double-array trie of phrases.  Each word has a number, read in digits of a few bits:
    from state s, digit d leads to slot base[s] + d if that slot's check is s."""

    def __init__(self, words: Words, ids: np.ndarray):
        self.words, number = np.unique(words.keys, return_inverse=True)
        self.digits = max(1, -(-(len(self.words) - 1).bit_length() // DIGIT))
        length, first = np.bincount(words.text, minlength=len(ids)), np.searchsorted(words.text, np.arange(len(ids)))
        node, nodes, parents, steps = np.zeros(len(ids), np.int64), 1, [], []
        for k in range(LONGEST):
            on = np.flatnonzero(length > k)
            for d in reversed(range(self.digits)):
                edge, at = np.unique(node[on] << DIGIT | self._digit(number[first[on] + k], d), return_inverse=True)
                parents.append(edge >> DIGIT)
                steps.append(edge & (2**DIGIT - 1))
                node[on] = nodes + at
                nodes += len(edge)
        parent, step = np.concatenate(parents), np.concatenate(steps)
        base, size = self._pack(parent, step, nodes)
        slot = np.concatenate([[0], base[parent] + step])  # the root has slot 0
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[slot], self.check[slot[1:]] = base, slot[parent]
        self.accepting, self.ids = slot[node], ids

    @staticmethod
    def _digit(numbers: np.ndarray, d: int) -> np.ndarray:
        return numbers >> DIGIT * d & (2**DIGIT - 1)

    @staticmethod
    def _pack(parent: np.ndarray, step: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
        """A base for every node, by chance, until all children have slots of their own."""
        draw, used = np.random.default_rng(nodes), np.zeros(2 * len(parent) + 2**DIGIT + 2, bool)
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        children, base = np.diff(first, append=len(parent)), np.zeros(nodes, np.int64)
        waiting = np.argsort(-children, kind="stable")
        while len(waiting):
            tried = waiting[:max(1, len(used) >> 2 * DIGIT)]
            edges = gather_runs(np.arange(len(parent)), first[tried], children[tried])
            owner = np.repeat(np.arange(len(tried)), children[tried])
            at = draw.integers(1, len(used) - 2**DIGIT, len(tried))
            slot = at[owner] + step[edges]
            _, same, times = np.unique(slot, return_inverse=True, return_counts=True)
            clash = np.bincount(owner, (times[same] > 1) | used[slot], len(tried)) > 0
            used[slot[~clash[owner]]] = True
            base[parent[first[tried[~clash]]]] = at[~clash]
            waiting = np.concatenate([tried[clash], waiting[len(tried):]])
            if clash.mean() > 0.75:
                used = np.concatenate([used, np.zeros(len(used) // 4 + 1, bool)])
        return base, len(used) + 2**DIGIT

    def count(self, words: Words) -> np.ndarray:
        """How often each slot's state is reached at the end of a word."""
        counts = np.zeros(len(self.base), np.int64)
        for _, _, state in self.walk(words, np.arange(len(words.keys))):
            counts += np.bincount(state, minlength=len(counts))
        return counts

    def walk(self, words: Words, place: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(k, places, states): for every number k of words, where of the given places a path of
        the trie begins that is so long, and the states it reaches."""
        number = np.searchsorted(self.words, words.keys)
        known = self.words[np.minimum(number, len(self.words) - 1)] == words.keys
        state = np.zeros(len(place), np.int32)
        for k in range(LONGEST):
            end = np.minimum(place + k, len(known) - 1)
            on = (end == place + k) & known[end] & (words.piece[end] == words.piece[place])
            place, state = place[on], state[on]
            for d in reversed(range(self.digits)):
                slot = self.base[state] + self._digit(number[place + k], d)
                on = self.check[slot] == state
                place, state = place[on], slot[on]
            yield k + 1, place, state


def _over_texts(docs: DataFrame, work: Callable[[Iterator[tuple]], Iterator[list[pa.Array]]], schema: str) -> DataFrame:
    """The columns that ``work`` makes, in each task, of the slices of docs (lang, language, text).
    A slice is given as its Words, lang and language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()

        def slices():
            for batch in batches:
                languages = batch.column(1).to_numpy()
                for a, b in slices_by_size(text_sizes(batch.column(2)), SLICE_BYTES):
                    words = split_words(batch.column(2).slice(a, b - a), languages[a:b], hasher)
                    yield words, batch.column(0).slice(a, b - a), languages[a:b]

        for columns in work(slices()):
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return docs.mapInArrow(returning_memory(run), schema)


def _count_hashes(docs: DataFrame, known, until: int, longest: int) -> DataFrame:
    """(key, f): upper bounds of the frequencies of phrases with until + 1 to ``longest`` words."""
    def work(slices: Iterator[tuple]) -> Iterator[list[pa.Array]]:
        held: list[np.ndarray] = []

        def counted() -> list[pa.Array]:
            keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            held.clear()
            return [pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())]

        for words, _, _ in slices:
            held += [key[here] for k, here, key in phrases_by_length(words, known and known.value, until, longest) if k > until]
            if sum(map(len, held)) > MOST_HELD:
                yield counted()
        yield counted()

    return _over_texts(docs, work, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))


def _in_long_tasks(docs: DataFrame) -> DataFrame:
    """The same rows in fewer partitions, each of up to SPAN old ones.  Every task reports
    most of the runs, so it should see much text before it does."""
    sc = docs.sparkSession.sparkContext
    return docs.coalesce(max(2 * sc.defaultParallelism, docs.rdd.getNumPartitions() // SPAN))


class _Tally:
    """Numbers of runs, found by their hashes, with the language and text of each."""

    def __init__(self):
        self.keys, self.row, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.langs, self.phrases = [pa.array([], pa.string())], [pa.array([], pa.string())]

    def add(self, words: Words, lang: pa.Array, run: np.ndarray, length: np.ndarray) -> None:
        """Count the run at every word, given by its hash and number of words."""
        keys, at, times = np.unique(run, return_index=True, return_counts=True)
        place = np.searchsorted(self.keys, keys)
        old = np.append(self.keys, np.uint64(0))[place] == keys
        old &= place < len(self.keys)
        self.counts[place[old]] += times[old]
        place, keys, at, times = place[~old], keys[~old], at[~old], times[~old]
        self.row = np.insert(self.row, place, len(self.keys) + np.arange(len(keys)))
        self.keys, self.counts = np.insert(self.keys, place, keys), np.insert(self.counts, place, times)
        starts = words.starts[at]
        stops = np.where(length[at] > 0, words.stops[at + np.maximum(length[at], 1) - 1], starts)
        data = words.data.tobytes()
        texts = [b" ".join(data[a:b].split()) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        self.langs.append(lang.take(pa.array(words.text[at])))
        self.phrases.append(pa.array(texts, pa.binary()).cast(pa.string()))

    def columns(self) -> list[pa.Array]:
        counts = np.empty(len(self.counts), np.int64)
        counts[self.row] = self.counts
        return [pa.concat_arrays(self.langs), pa.concat_arrays(self.phrases), pa.array(counts)]


def _count_runs(docs: DataFrame, known) -> DataFrame:
    """(lang, phrase, f): for every word of docs, the longest phrase from there on that the filter
    holds with all its parts, and how many words have the same one.  It is empty where the filter
    lacks the word itself."""
    def work(slices: Iterator[tuple]) -> Iterator[list[pa.Array]]:
        tally = _Tally()
        for words, lang, languages in slices:
            run, length = languages.view(np.uint64)[words.text], np.zeros(len(words.keys), np.int64)
            for k, here, key in phrases_by_length(words, known.value, LONGEST, LONGEST):
                at = np.flatnonzero(here)
                run[at], length[at] = key[at], k
            tally.add(words, lang, run, length)
            if len(tally.keys) > MOST_RUNS:
                yield tally.columns()
                tally = _Tally()
        yield tally.columns()

    return (_over_texts(_in_long_tasks(docs), work, "lang string, phrase string, f long")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def _runs(spark: SparkSession, docs: DataFrame, least: int) -> DataFrame:
    """_count_runs for all phrases that may have a frequency of ``least``."""
    ship_package(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    frequent, known = [], None
    for until, longest in ((0, 1), (1, 2), (2, LONGEST)):
        counts = _count_hashes(docs, known, until, longest).where(F.col("f") >= least).select("key")
        frequent.append(write_and_read(spark, counts, "frequent-hashes"))
        known = spark.sparkContext.broadcast(make_filter(frequent))
    return write_and_read(spark, _count_runs(docs, known), "runs")


def _add_up(spark: SparkSession, runs: DataFrame, least: int, trie_phrases: int) -> DataFrame:
    """frequent_phrases from the runs: a phrase is as frequent as all runs together that begin with it.

    Runs with the same first two words go into one trie, in which each adds its number to all
    states on its path."""
    def count(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        words = split_words(rows["phrase"].chunk(0), rows["language"].to_numpy(), RunHasher())
        trie, f = Trie(words, np.arange(len(rows))), rows["f"].to_numpy()
        found = []
        for k, place, state in trie.walk(words, np.flatnonzero(np.diff(words.text, prepend=-1))):
            state, first, same = np.unique(state, return_index=True, return_inverse=True)
            sums = np.zeros(len(state), np.int64)
            np.add.at(sums, same, f[words.text[place]])
            kept = (sums >= least) | (k == 1)  # other tries may count the same word
            found.append((words.text[place[first[kept]]], np.full(kept.sum(), k, np.int32), sums[kept]))
        row, length, sums = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"lang": rows["lang"].take(row), "phrase": rows["phrase"].take(row), "length": length, "f": sums})

    runs = runs.where("phrase != ''")
    parts = max(spark.sparkContext.defaultParallelism, -(-runs.count() // trie_phrases))
    part = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 2)), F.lit(parts)).cast("int")
    counted = (runs.select("lang", F.xxhash64("lang").alias("language"), "phrase", "f", part.alias("part"))
               .repartition(parts, "part").groupBy("part").applyInArrow(count, "lang string, phrase string, length int, f long"))
    words = F.slice(F.split("phrase", " "), F.lit(1), F.col("length"))
    frequent = (counted.select("lang", F.array_join(words, " ").alias("phrase"), "f")
                .groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    return write_and_read(spark, frequent.select("lang", "phrase", F.split("phrase", " ").alias("words"), "f"), "frequent-phrases")


def frequent_phrases(spark: SparkSession, docs: DataFrame, least: int = 100, trie_phrases: int = 1_000_000) -> DataFrame:
    """(lang, phrase, words, f): phrases of one to five words with an exact frequency of at least
    ``least``, for docs (lang, text).  See collocations for what counts as a phrase."""
    return _add_up(spark, _runs(spark, docs, least), least, trie_phrases)


def collocations(spark: SparkSession, docs: DataFrame, least: int = 100, most: int = 2000, trie_phrases: int = 1_000_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of two to five words
    of every language of docs (lang, text).

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and the pieces
    into words at blanks and tabs.  A phrase lies within a piece.  n is the number of words of the
    language, a the frequency of the phrase, l and r those of the two parts it is cut into; the
    cut with the lowest score counts, the first of equal ones.  score = floor(1000 a n / (l r))
    tells how many thousandths as often the parts meet as they would by chance.  A phrase that
    (nearly) always stands in one longer phrase is left out for it.  Ties go to the larger a, then
    by the phrase's bytes.  A null lang is ``und``, a null text is empty; further columns are
    ignored, and every row counts, repeated or not."""
    runs = _runs(spark, docs, least)
    frequent = _add_up(spark, runs, least, trie_phrases)
    sizes = runs.groupBy("lang").agg(F.sum("f").alias("n"))  # every word begins one run
    phrases = frequent.where(F.size("words") > 1)
    part = lambda a, n: F.array_join(F.slice("words", a, n), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    by_part = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (cuts.join(by_part("left", "l"), ["lang", "left"]).join(by_part("right", "r"), ["lang", "right"])
              .join(sizes, "lang")
              .withColumn("over", (F.col("a") * 1000).cast("decimal(18,0)") * wide("n")).withColumn("under", wide("l") * wide("r"))
              .withColumn("cut", F.struct(F.expr("over div under").alias("score"), "k", "l", "r"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut")))
    inner = phrases.where(F.size("words") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))).select(
        "lang", part(F.col("start"), F.col("length")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left").where("around IS NULL OR around < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
