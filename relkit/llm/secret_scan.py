"""Find secrets in text through a trigram index.

Every rule is a regular expression.  From it a Boolean query over trigrams is
derived: strings that each match must contain.  The postings of those trigrams are
intersected, and only the documents that remain are matched against the rule.
Rules without a mandatory trigram read every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.joins import join_listed


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int
    least: int
    base: bool = True


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, base=False),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40, base=False),
)
MOST_FORMS = 64  # alternatives of one part of a pattern; a part with more counts as unknown text
GAP = None  # text of which nothing is known


def _forms(parsed) -> list[tuple]:
    """Alternatives of a parsed pattern, each a sequence of known characters and gaps."""
    forms = [()]
    for kind, value in parsed:
        if kind is op.LITERAL:
            own = [(chr(value).lower(),)]
        elif kind is op.SUBPATTERN:
            own = _forms(value[-1])
        elif kind is op.BRANCH:
            own = [f for branch in value[1] for f in _forms(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            own = [(), *_forms(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            own = [(*f, GAP) for f in _forms(value[2])]
        else:
            own = [(GAP,)]
        own = own if len(own) * len(forms) <= MOST_FORMS else [(GAP,)]
        forms = [a + b for a, b in product(forms, own)]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams of which every match that takes
    it holds all; an empty set means that the rule has to read every document."""
    found = set()
    for form in _forms(_parser.parse(pattern)):
        runs = "".join("\0" if c is GAP else c for c in form).split("\0")
        found.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    return [frozenset()] if frozenset() in found else sorted(found, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc): which of the given trigrams each text holds, whatever the case."""
    asked = F.array(*map(F.lit, trigrams))
    held = F.transform(F.array(F.lower("text")), lambda low: F.filter(asked, lambda t: F.contains(low, t)))
    return docs.select("doc", F.explode(held[0]).alias("trigram"))


def candidates(spark: SparkSession, docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc, kinds): the rules whose trigram query a document answers.

    Rows that share a document's key are judged together, which can only add rules."""
    terms = [(r.kind, i, t, len(grams)) for r in rules for i, grams in enumerate(trigram_query(r.pattern)) for t in grams]
    if not terms:
        return docs.select("doc", F.array(F.lit("")).alias("kinds")).limit(0)
    query = spark.createDataFrame(terms, "kind string, form int, trigram string, needed long")
    postings = trigram_postings(docs, sorted({t[2] for t in terms}))
    return (postings.join(F.broadcast(query), "trigram")  # a few rows for each rule
            .groupBy("doc", "kind", "form").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
            .where("n >= needed").groupBy("doc").agg(F.collect_set("kind").alias("kinds")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column) -> Column:
    """The sum of all earlier entries before each entry of an integer array.

    Appending copies an array, so sums run within blocks of about as many entries as
    there are blocks, and each block starts from the sum of those before it."""
    def before(entries: Column) -> Column:  # one entry more than given: the last is the total
        return F.aggregate(entries, F.array(F.lit(0)), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))

    def by_blocks(entries: Column, width: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(entries), width)
        blocks = F.transform(firsts, lambda first: before(F.slice(entries, first, width)))
        totals = lambda blocks: F.transform(blocks, lambda sums: F.element_at(sums, -1))
        shifted = lambda blocks, starts: F.transform(blocks, lambda sums, i: F.transform(
            F.slice(sums, 1, F.size(sums) - 1), lambda s: s + starts[i]))
        return _once(blocks, lambda blocks: _once(before(totals(blocks)), lambda starts: F.flatten(shifted(blocks, starts))))

    return _once(values, lambda entries: F.when(F.size(entries) > 0, _once(
        F.ceil(F.sqrt(F.size(entries))).cast("int"), lambda width: by_blocks(entries, width))).otherwise(entries))


def rule_spans(text: Column, rule: Rule) -> Column:
    """Matches of one rule as an array of (start, end, kind, base), in code points.

    The text between matches and the matches themselves alternate, so their lengths
    add up to the places."""
    pattern = F.lit(rule.pattern)
    lengths = lambda parts: F.transform(parts, F.length)
    whole = lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    part = lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group)))
    match = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), whole.alias("whole"), part.alias("part"))

    def placed(match: Column) -> Column:
        before = running_sums(F.transform(match, lambda m: m["gap"] + m["whole"]))
        return F.transform(F.arrays_zip(match.alias("m"), before.alias("before")), lambda p: F.struct(
            (p["before"] + p["m"]["gap"]).alias("start"), (p["before"] + p["m"]["gap"] + p["m"]["whole"]).alias("end"),
            F.lit(rule.kind).alias("kind"), F.lit(rule.base).alias("base"), (p["m"]["part"] >= rule.least).alias("counts")))

    # the text after the last match is a gap without a match
    spans = _once(F.filter(match, lambda m: m["whole"].isNotNull()), placed)
    kept = F.transform(F.filter(spans, lambda s: s["counts"]),
                       lambda s: F.struct(s["start"], s["end"], s["kind"], s["base"]))
    return F.when(F.regexp_like(text, pattern), kept)


def find_secrets(spark: SparkSession, docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of docs (doc_id, text): where each rule matches.

    spans: (start, end, kind, base) by start, then by the order of the rules; base
    tells the rules that are always part of a report.  Whole texts are read; null and
    empty texts have no spans; further columns are ignored; rows with a repeated or null
    doc_id are each reported."""
    # as a struct, a missing doc_id equals another one
    docs = docs.select("doc_id", F.struct("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    indexed = tuple(r for r in rules if trigram_query(r.pattern) != [frozenset()])
    asked = join_listed(spark, docs, candidates(spark, docs, indexed), "left", "doc")
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,base:boolean>>")
    found = lambda r: F.when(F.array_contains("kinds", r.kind), rule_spans(F.col("text"), r)) if r in indexed \
        else rule_spans(F.col("text"), r)
    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"),
                                                                   s.alias("span"))))
    return (asked.select("doc_id", F.concat(empty, *[F.coalesce(found(r), empty) for r in rules]).alias("spans"))
            .select("doc_id", F.transform(ordered, lambda s: s["span"]).alias("spans")))
