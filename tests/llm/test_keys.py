"""Rows that lack or repeat their key, made up for the tests."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from relkit.llm import byte_pairs, near_text, near_vectors, packing, personal_data, secret_scan, sharding, token_counts, top_scores

COPY = "one two three four five six seven"


@pytest.fixture(scope="module")
def loose(spark):
    """Null and repeated ids, some with other texts; the secret is invented."""
    rows = [(None, COPY), (None, "password = hunter2x"), (3, COPY), (3, COPY), (4, COPY + " "), (5, "password = hunter2x"),
            (5, "password = hunter2x"), (5, "nothing"), (6, None), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


def test_every_row_is_reported(spark, loose, tokenizers):
    ids = Counter(r.doc_id for r in loose.collect())
    file = lambda name: os.path.join(tokenizers, name)
    packed = packing.pack_documents(loose, file("word_bpe_49k.json"))
    ranks = file("byte_bpe_multi_50k.tiktoken")
    for rows in (packed.where("start = 0"), byte_pairs.decode_documents(byte_pairs.encode_documents(loose, ranks), ranks),
                 token_counts.count_tokens(spark, loose, file("piece_bpe_32k.model")), sharding.assign_shards(spark, loose, 2),
                 personal_data.detect_personal_data(loose), secret_scan.find_secrets(spark, loose),
                 near_text.near_duplicates(spark, loose)):
        assert Counter(r.doc_id for r in rows.collect()) == ids


def test_secrets_of_rows_without_a_key_of_their_own(spark, loose):
    found = Counter(r.doc_id for r in secret_scan.find_secrets(spark, loose).collect() if r.spans)
    assert found == {None: 1, 5: 2}


def test_near_duplicates_of_rows_without_a_key_of_their_own(spark, loose):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_text.near_duplicates(spark, loose).collect()}
    assert got == {(None, None, True), (3, 3, True), (4, 3, False), (5, 5, True), (6, 6, True)}
    kept = corpus_pipeline.drop_near_duplicates(spark, loose, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, COPY), (None, "password = hunter2x"), (None, None), (3, COPY),
                                                 (5, "password = hunter2x"), (5, "nothing"), (6, None)])


def test_texts_that_share_a_key_are_judged_each(spark):
    other, third = "eight nine ten eleven twelve", "red green blue black white"
    rows = [(0, COPY), (5, other), (5, COPY), (5, third), (5, third.upper()), (7, third), (7, "alone"), (7, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = Counter((r.doc_id, r.component_id, r.kept) for r in near_text.near_duplicates(spark, docs).collect())
    assert judged == {(0, 0, True): 1, (5, 5, True): 2, (5, 0, False): 1, (5, 5, False): 1, (7, 5, False): 1, (7, 7, True): 2}
    kept = Counter((r.doc_id, r.text.lower()) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == {(0, COPY): 1, (5, other): 1, (5, third): 1, (7, "alone"): 1}


def test_vectors_without_a_key_of_their_own(spark):
    rows = [(None, [1.0, 0.0]), (20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [1.0, 0.0]), (22, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    near = Counter(map(tuple, near_vectors.near_vectors(spark, vectors, least_shards=2).collect()))
    assert near == {(None, 0, None, True): 1, (20, 2, 20, True): 2, (21, 2, 20, False): 1, (22, 0, 22, True): 1}
    assert sorted(map(tuple, top_scores.top_scores(spark, vectors).collect())) == [(20, 1, 21, 4096), (20, 2, 22, 0)]
