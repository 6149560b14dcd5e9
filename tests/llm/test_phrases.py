"""Phrase mining against a count of every phrase of small texts."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from relkit.llm import phrases


def count_phrases(texts):
    counts, totals = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts, totals


def best_phrases(texts, least, most):
    counts, totals = count_phrases(texts)
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang, words] = (a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score)
    inner = {(lang, words[i:j]) for (lang, words), row in found.items() for i, j in combinations(range(len(words) + 1), 2)
             if j - i < len(words) and counts[lang, words[i:j]] <= row[0]}
    by_lang = {}
    for (lang, words), row in found.items():
        if (lang, words) not in inner:
            by_lang.setdefault(lang, []).append((-row[-1], -row[0], " ".join(words).encode(), row))
    return {(lang, rank, phrase.decode(), *row) for lang, rows in by_lang.items()
            for rank, (_, _, phrase, row) in enumerate(sorted(rows)[:most], 1)}


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(3)
    vocabulary = ["new", "York", "new york", "été", "of the", "the", "a", "B", "grand  central\tstation", "x.", "no,", "\r", "!"]
    rows = [(rng.choice(["en", "en", "de", None]), " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for _ in range(300)]
    return rows + [("en", r.text) for r in odd_texts.collect()] + [("", "one two"), ("fr", None)]


@pytest.mark.parametrize("trie_phrases", [50, 1_000_000])
def test_collocations(spark, texts, trie_phrases):
    docs = spark.createDataFrame([(t, lang, "clash", 0) for lang, t in texts], "text string, lang string, phrase string, n int")
    got = [tuple(r) for r in phrases.collocations(spark, docs.repartition(3), 20, 40, trie_phrases).collect()]
    want = best_phrases(texts, 20, 40)
    assert len(got) == len(want) > 50 and set(got) == want


def test_texts_are_read_four_times(spark, texts):
    """However many tries the phrases take."""
    seen = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(texts, "lang string, text string").coalesce(2).mapInArrow(note, "lang string, text string")
    phrases.collocations(spark, docs, 20, 40, trie_phrases=20)
    assert seen.value == 4 * len(texts)


def test_no_frequent_phrases(spark, odd_texts):
    docs = odd_texts.withColumnRenamed("spans", "lang")
    assert phrases.collocations(spark, docs.limit(0)).count() == 0
    assert phrases.collocations(spark, docs.where("doc_id < 7"), least=3).count() == 0


def test_large_counts_stay_exact(spark):
    """Products of counts above 64 bits, made up for the test."""
    wide = spark.sql("SELECT CAST(999999999999 * 1000 AS DECIMAL(18,0)) * CAST(7000000000001 AS DECIMAL(18,0)) AS over, "
                     "CAST(3000000001 AS DECIMAL(18,0)) * CAST(70001 AS DECIMAL(18,0)) AS under")
    assert wide.selectExpr("over div under").first()[0] == 999999999999000 * 7000000000001 // (3000000001 * 70001)


def test_trie_packs_every_phrase():
    import pyarrow as pa
    rng = np.random.default_rng(4)
    listed = sorted({" ".join(f"w{n}" for n in rng.zipf(1.3, rng.integers(1, 6)) % 5000) for _ in range(20_000)})
    hasher = phrases.RunHasher()
    words = phrases.split_words(pa.array(listed), np.zeros(len(listed), np.int64), hasher)
    trie = phrases.Trie(words, np.arange(len(listed)))
    assert len(np.unique(trie.accepting)) == len(listed)
    counts, _ = count_phrases([("", t) for t in listed])
    assert trie.count(words)[trie.accepting].tolist() == [counts["", tuple(p.split())] for p in listed]
