"""Packing, byte-pair coding and token counts against the tokenizers' own libraries."""

import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from relkit.llm import byte_pairs, packing, token_counts


def test_packing_keeps_every_token_once(odd_texts, tokenizers):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_texts, file, window=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, r.sequence_tokens))
    for row in odd_texts.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        got = sorted(pieces[row.doc_id])
        assert [i for _, part, _ in got for i in part] == ids
        assert [s for s, _, _ in got] == np.cumsum([0, *(len(p) for _, p, _ in got)])[:-1].tolist()
        assert {n for _, _, n in got} == {len(ids)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts)])[:-1].tolist()
        assert sum(n for _, n, _ in parts) == parts[0][2] <= 256


def test_window_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(50):
        cuts = np.unique(np.concatenate([[0], rng.integers(1, 60, 12), [60]]))
        if np.diff(cuts).max() > 16:
            continue
        fee = rng.choice([0.0, 3.0, 9.0], len(cuts))
        fee[[0, -1]] = 0
        best = {0: 0.0}
        for j in range(1, len(cuts)):
            best[j] = min(best[i] + 16 - (cuts[j] - cuts[i]) + fee[j] for i in range(j) if cuts[j] - cuts[i] <= 16)
        at = [0, *packing.choose_windows(cuts, fee, 16), 60]
        cost = sum(16 - (b - a) + fee[np.searchsorted(cuts, b)] for a, b in zip(at, at[1:], strict=False))
        assert cost == pytest.approx(best[len(cuts) - 1])


@pytest.mark.parametrize("block_bytes", [10, 16_000_000])
def test_byte_pairs_round_trip(spark, odd_texts, tokenizers, block_bytes):
    file = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.read_ranks(spark, file))
    texts = {r.doc_id: r.text or "" for r in odd_texts.collect()}
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(odd_texts, file, block_bytes=block_bytes, hot_places=50), file)
    rows = got.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


@pytest.mark.parametrize("piece, overlap", [(50_000, 1_000), (300, 4)])
def test_token_counts(spark, odd_texts, tokenizers, piece, overlap):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {r.doc_id: r.text or "" for r in odd_texts.collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(spark, odd_texts, file, piece, overlap).collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t))) for i, t in texts.items()}


def test_empty_tables(spark, no_texts, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    assert packing.pack_documents(no_texts, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(no_texts, ranks), ranks).count() == 0
    assert token_counts.count_tokens(spark, no_texts, os.path.join(tokenizers, "piece_bpe_32k.model")).count() == 0
