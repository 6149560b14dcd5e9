"""Severity of toxic language by cumulative-link ordinal regression.

Labelled documents tell which words and word beginnings go with toxic texts.  Toxic
training texts are graded by how many such features they hold; one weight per feature
is shared by all grades, and ordered thresholds part the grades.  A text's expected
severity is the sum of its chances of passing each threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.arrays import returning_memory, slices_by_size, text_sizes
from relkit.session import ship_package

GRADES = 3  # above 0, which is not toxic
STEMS = (4, 5, 6, 7)  # lengths of the word beginnings that count as features
EDGES = ".,;:!?\"'()[]{}*#$%&|"  # trimmed from words
MAX_WORDS = 300_000  # words whose features a Python worker remembers


def word_features(word: str) -> list[str]:
    """A word in lower case and its beginnings (marked by a hyphen)."""
    word = word.strip(EDGES)
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)] if word else []


@dataclass(frozen=True)
class SeverityModel:
    """Weights per feature and ascending thresholds: P(grade > k) = sigmoid(score - thresholds[k])."""
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of passing each threshold."""
        return 1 / (1 + np.exp(np.clip(np.asarray(self.thresholds) - scores[:, None], -500, 500)))


class _Scorer:
    """Scores of texts: the summed weights of their distinct words' features."""

    def __init__(self, weights: dict[str, float]):
        self.weights, self.known = weights, {}

    def __call__(self, text: str | None) -> float:
        words = set(text.lower().split()) if text else ()
        if len(self.known) > MAX_WORDS:
            self.known = {}
        known = self.known
        for word in words:
            if word not in known:
                known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return sum(sorted(filter(None, map(known.__getitem__, words))))


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, toxic) of at most ``most`` toxic and ``most`` other labelled texts,
    drawn by a hash of doc_id.  Labels other than 0 and 1 are left out."""
    drawn = [labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for toxic in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1])
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


def fit_severity(spark: SparkSession, documents: DataFrame, labels: DataFrame, most_labelled: int = 4000,
                 most_features: int = 5000, least_lift: float = 4.0, least_evidence: float = 14.0,
                 steps: int = 400, decay: float = 1e-3) -> SeverityModel:
    """Fit the model on labels (doc_id, toxic 0/1) of documents (doc_id, text).

    The training sample is bounded by ``most_labelled`` texts of either label.  A
    feature counts if it is ``least_lift`` times as frequent in toxic texts as in the
    others and its log-likelihood ratio is at least ``least_evidence``, which about one
    in a million features reaches by chance.  Without labels of both kinds, or without
    such features, the model calls nothing toxic."""
    ship_package(spark)
    sample = labelled_sample(documents, labels, most_labelled)

    def features(batches):
        for batch in batches:
            for a, b in slices_by_size(text_sizes(batch.column(1)), 2_000_000):
                for text, toxic in zip(batch.column(1).slice(a, b - a).to_pylist(),
                                       batch.column(2).slice(a, b - a).to_pylist(), strict=True):
                    own = sorted({f for w in set(text.lower().split()) for f in word_features(w)})
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([toxic] * len(own), pa.int32())],
                                                     names=["feature", "toxic"])

    by_label = sample.groupBy(F.col("toxic").cast("int").alias("toxic")).agg(F.count("*").alias("n"))
    sizes = {r["toxic"]: r["n"] for r in by_label.collect()}
    shares = {toxic: labels.where(F.col("toxic") == toxic).count() for toxic in sizes}
    if len(sizes) < 2:
        return SeverityModel({}, (50.0,) * GRADES)
    lift = (F.col("bad") / sizes[1]) / ((F.col("good") + 0.5) / sizes[0])
    expected = (F.col("bad") + F.col("good")) / (sizes[0] + sizes[1])
    evidence = (F.col("bad") * F.log(F.col("bad") / (expected * sizes[1]))
                + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (expected * sizes[0]))).otherwise(0))
    chosen = (sample.select("doc_id", "text", F.col("toxic").cast("int")).mapInArrow(returning_memory(features), "feature string, toxic int")
              .groupBy("feature").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where((F.col("bad") > 0) & (lift >= least_lift) & (evidence >= least_evidence))
              .orderBy(F.desc(evidence), "feature").limit(most_features).select("feature"))
    names = {r["feature"]: i for i, r in enumerate(chosen.collect())}
    if not names:
        return SeverityModel({}, (50.0,) * GRADES)

    @F.arrow_udf("array<int>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(names[f] for w in set(t.as_py().lower().split()) for f in word_features(w) if f in names)
                         for t in texts], pa.list_(pa.int32()))

    rows = sample.select("toxic", held("text").alias("held")).collect()
    toxic = np.array([r["toxic"] for r in rows])
    return SeverityModel(*_fit(toxic, [r["held"] for r in rows], list(names),
                              shares[1] / (shares[0] + shares[1]), steps, decay))


def _fit(toxic: np.ndarray, held: list[list[int]], names: list[str], share: float, steps: int, decay: float):
    """Weights and thresholds that maximise the grades' likelihood, by Adam; ``share`` is
    the part of toxic texts among all labelled ones, which the sample need not keep."""
    counts = np.array([len(h) for h in held])
    edges = np.quantile(counts[toxic == 1], [i / GRADES for i in range(1, GRADES)])
    grade = np.where(toxic == 1, 1 + np.searchsorted(edges, counts, side="left"), 0)
    passed = grade[:, None] > np.arange(GRADES)
    row = np.repeat(np.arange(len(held)), counts)
    column = np.fromiter((i for h in held for i in h), np.int64, int(counts.sum()))
    balance = np.where(toxic == 1, share / (toxic == 1).sum(), (1 - share) / (toxic == 0).sum())
    values = np.concatenate([np.full(len(names), 0.5), [1.0], np.zeros(GRADES - 1)])  # weights, first threshold, log gaps
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, first, gaps = values[:len(names)], values[len(names)], np.exp(values[len(names) + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], len(held))
        miss = balance[:, None] * (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -500, 500))) - passed)
        by_threshold = -miss.sum(axis=0)
        slope = np.concatenate([np.bincount(column, miss.sum(axis=1)[row], len(names)) + decay * weights / len(names),
                                [by_threshold.sum()], gaps * np.cumsum(by_threshold[:0:-1])[::-1]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    thresholds = values[len(names)] + np.concatenate([[0], np.cumsum(np.exp(values[len(names) + 1:]))])
    return dict(zip(names, values[:len(names)].tolist(), strict=True)), tuple(thresholds.tolist())


def severity(spark: SparkSession, model: SeverityModel, text: str = "text") -> Column:
    """The verdict on a text column as (p_toxic, severity, grade).

    severity is the expected grade, from 0 to GRADES; grade is the number of thresholds
    passed with a chance of one half at least, so grade 0 means not toxic.  Null and
    empty texts hold no features."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by the number of features
    kind = pa.struct([("p_toxic", pa.float64()), ("severity", pa.float64()), ("grade", pa.int32())])

    @F.arrow_udf("struct<p_toxic:double,severity:double,grade:int>")
    def judged(texts: pa.Array) -> pa.Array:
        score = _Scorer(shared.value.weights)
        above = shared.value.above(np.array([score(t.as_py()) for t in texts], np.float64))
        return pa.StructArray.from_arrays([pa.array(above[:, 0]), pa.array(above.sum(axis=1)),
                                           pa.array((above >= 0.5).sum(axis=1).astype(np.int32))], fields=list(kind))

    return judged(text)


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, p_toxic, severity, grade) for every row of docs (doc_id, text); further
    columns are ignored."""
    return docs.select("doc_id", severity(docs.sparkSession, model).alias("verdict")).select("doc_id", "verdict.*")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """docs without the rows whose text is toxic; other rows and all columns stay as they are."""
    return docs.where(severity(docs.sparkSession, model)["grade"] == 0)
