"""The reports of the corpus jobs against plain versions that read one text at a time.  All
addresses, numbers and credentials are random strings made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken

from relkit.llm import byte_pairs, jobs

PERSONAL = ["a", "B7", "@", "x.org", "-", ".", " ", "  ", "1", "25", "256", "10.0.0.7", "4111111111111111", "4111 1111 1111 ",
            "1111", "+", "+49", "(30)", "é", "\n", "_", "%", "\U0001F600"]
SECRET = ["secret", "ToKeN", "password", "passwd", "api_key", "APIKEY", "\"", "'", " ", "=", ":", "hunter2", "ab/+", "AKIA", "akia",
          "A1B2C3D4E5F6G7H8", "0123456789ab", "cdef01", "G", "é", "\n", "\U0001F600", "."]


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}
SECRET_RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def spans(text, rules):
    return [(kind, m.start(), m.end()) for kind, (pattern, passes) in rules.items()
            for m in re.finditer(pattern, text) if passes(m)]


@pytest.fixture
def stored(spark, tmp_path):
    def store(texts):
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return store


@pytest.mark.parametrize("job, parts, rules, by_place", [(jobs.personal_data_report, PERSONAL, PERSONAL_RULES, False),
                                                         (jobs.secret_report, SECRET, SECRET_RULES, True)])
def test_spans_of_random_texts(spark, stored, job, parts, rules, by_place):
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(5000)] + [None, "", "".join(rng.choices(parts, k=20_000))]
    seen = dict.fromkeys(rules, 0)
    for r in job(spark, stored(texts)).collect():
        want = spans(texts[r.doc_id] or "", rules)
        if by_place:
            want.sort(key=lambda s: s[1])
        listed = [":".join(map(str, s)) for s in want]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), texts[r.doc_id]
        assert set(listed) <= set(r.spans.split(",")) | {""}
        for kind in rules:
            assert r[f"n_{kind}"] == sum(s[0] == kind for s in want)
            seen[kind] += r[f"n_{kind}"]
    assert min(seen.values()) > 50


def test_token_reports(spark, stored, tokenizers, odd_texts):
    texts = [r.text for r in odd_texts.collect()]
    tables = stored(texts)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    for r in jobs.document_token_counts(spark, tables, tokenizers).collect():
        n = len(pieces.encode(texts[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 4096)
    ranks = byte_pairs.read_ranks(spark, os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    for r in jobs.byte_pair_round_trip(spark, tables, tokenizers).collect():
        text = texts[r.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_shard_report(spark, stored, odd_texts):
    texts = [r.text for r in odd_texts.collect()]
    for r in jobs.document_shards(spark, stored(texts)).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        assert 0 <= r.shard < 8
