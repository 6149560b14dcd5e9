"""Find and mask personal data in text.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for IBANs)
and range checks confirm them, and words near a span raise or lower its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.session import ship_package

#: Kinds in the order in which spans are listed.  The first four are always kept
#: when their check passes; the others need a score of at least KEEP_SCORE.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card")
ALWAYS_KEPT = KINDS[:4]
KEEP_SCORE = 0.7

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits begins, which the look-behind states.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: These two match at every word that may begin a number; group 1 is the longest one from there.
SHORT_CARD = re.compile(r"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){12,14})(?![0-9]))")
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")

#: Words that make a kind likelier when they stand within CONTEXT characters before the span.
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "tel", "call", "mobile"),
    "iban": ("iban", "bank", "account", "transfer"), "short_card": ("card", "visa", "credit", "amex", "payment"),
}
#: Words that make any kind less likely.
DOUBT_WORDS = ("example", "sample", "version", "isbn", "order no")
CONTEXT = 40
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "short_card": 0.5}

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double,base:boolean>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("score", pa.float64()), ("base", pa.bool_())]))


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn checksum."""
    values = [ord(c) - 48 for c in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces passes the mod-97 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = EMAIL_DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _among_words(pattern: re.Pattern, text: str, start: int, end: int, least: int,
                 passes: Callable[[str], bool]) -> Iterator[tuple[int, int]]:
    """Spans of numbers that may have other words or numbers beside them: each match is cut
    back word by word, to ``least`` characters without separators, until it passes."""
    free = start
    for m in pattern.finditer(text, start, end):
        first, last = m.span(1)
        while first >= free and last > first:
            compact = text[first:last].replace(" ", "").replace("-", "")
            if len(compact) >= least and passes(compact):
                yield first, last
                free = last
            last = max(text.rfind(" ", first, last), text.rfind("-", first, last))


def _candidates(text: str):
    """(kind, start, end) of every proposal that passes its kind's check."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups()):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() < 13:
            continue
        if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
        else:
            for span in _among_words(SHORT_CARD, text, *m.span(), 13, luhn):
                yield "short_card", *span
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for span in _among_words(IBAN, text, 0, len(text), 15, mod97):
        yield "iban", *span


def find_personal_data(text: str | None) -> list[dict]:
    """Spans of personal data (code points, end exclusive), by kind and start."""
    if not text:
        return []
    spans = []
    for kind, start, end in _candidates(text):
        before = text[max(0, start - CONTEXT):start].lower()
        score = BASE_SCORE[kind] + 0.2 * any(w in before for w in CONTEXT_WORDS[kind])
        score = round(min(1.0, score) - 0.3 * any(w in before for w in DOUBT_WORDS), 2)
        base = kind in ALWAYS_KEPT
        if base or score >= KEEP_SCORE:
            spans.append({"kind": kind, "start": start, "end": end, "score": score, "base": base})
    return sorted(spans, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def mask_personal_data(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping
    spans are replaced once, by the kind of the one that starts first."""
    if not spans:
        return text
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end:span["start"]], f"[{span['kind'].upper()}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def detect_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of docs (doc_id, text); further columns are ignored.

    Whole texts are read.  Null and empty texts have no spans; repeated rows are
    judged alike.  Each span tells its kind, place, score and whether its kind is
    kept whatever its score."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_personal_data(t.as_py()) for t in texts], ARROW_SPANS)

    return docs.select("doc_id", spans("text").alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """docs with every span of personal data in ``text`` masked; all rows and all
    other columns stay as they are."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask_personal_data(text, find_personal_data(text))
                         for text in (t.as_py() for t in texts)], pa.string())

    return docs.withColumn("text", masked("text"))
