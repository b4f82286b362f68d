"""Grade how toxic documents are with a cumulative-link ordinal regression.

Severity has ordered grades 0, 1, ..., K.  One weight per text feature is
shared by all thresholds: P(grade > j) = sigmoid(score - threshold_j).  The
features of a text are its words and their first letters (which catch
inflected and compound forms), each counted once.  The expected severity is
the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.llm.tables import save, without

WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """A word and its first 4 and 5 letters."""
    return [word, *([word[:4] + "*"] if len(word) > 4 else []), *([word[:5] + "*"] if len(word) > 5 else [])]


class FeatureFinder:
    """Finds the features of texts that a model knows, remembering words already looked up."""

    def __init__(self, known: dict[str, int] | None, remember: int = 1_000_000):
        self.known, self.remember, self.seen = known, remember, {}

    def look_up(self, word: str) -> list:
        found = word_features(word)
        if self.known is not None:
            found = [self.known[f] for f in found if f in self.known]
        if len(self.seen) >= self.remember:
            self.seen.clear()
        self.seen[word] = found
        return found

    def __call__(self, text: str | None) -> set:
        """Distinct features of a text; their numbers if the known features are given."""
        found: set = set()
        for word in set(WORD.findall((text or "").lower())):
            features = self.seen.get(word)
            if features is None:
                features = self.look_up(word)
            if features:
                found.update(features)
        return found


@dataclass
class SeverityModel:
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, width: int, penalty: float = 2e-5, steps: int = 400):
    """Weights and thresholds by gradient descent with momentum.

    `rows` lists each document's feature numbers.  The loss is the mean over
    documents and thresholds of the logistic loss of "grade above threshold".
    Without documents, no text gets above grade 0.
    """
    if not rows:
        return np.zeros(width), np.array([50.0])
    top = max(1, int(grades.max(initial=0)))
    above = (grades[:, None] > np.arange(top)[None, :]).astype(float)
    counts = np.array([len(r) for r in rows])
    owner, feature = np.repeat(np.arange(len(rows)), counts), np.concatenate([*rows, np.empty(0, int)]).astype(int)
    weights, thresholds = np.zeros(width), np.log((1 - above.mean(0) + 1e-3) / (above.mean(0) + 1e-3))
    ahead_w, ahead_t = weights, thresholds
    for step in range(steps):
        score = np.bincount(owner, ahead_w[feature], len(rows))
        error = 1 / (1 + np.exp(np.clip(ahead_t - score[:, None], -50, 50))) - above
        slope_w = np.bincount(feature, error.sum(1)[owner], width) / len(rows) + penalty * ahead_w
        new_w, new_t = ahead_w - 2.0 * slope_w, ahead_t + 2.0 * error.mean(0)
        push = step / (step + 3)
        ahead_w, ahead_t = new_w + push * (new_w - weights), new_t + push * (new_t - thresholds)
        weights, thresholds = new_w, new_t
    return weights, np.maximum.accumulate(thresholds)


def fit_severity(
    docs: DataFrame, graded: DataFrame, max_rows: int = 20_000, max_features: int = 4096, min_docs: int = 3, text: str = "text"
) -> SeverityModel:
    """Fits the model on at most `max_rows` graded documents.

    `graded` has doc_id and an integer `grade`; rows with a null in either
    are left out.  Features are counted in Spark, and the `max_features` most
    telling ones (chi-square of "grade above 0") go into the model, so the
    driver holds a few numbers per graded document and no texts.
    """
    chosen = graded.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # bounded by max_rows
    sample = save(docs.select("doc_id", text).join(F.broadcast(chosen.select("doc_id", "grade")), "doc_id"), "graded-texts")

    @F.arrow_udf("array<string>")
    def spelled(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = FeatureFinder(None)
        for batch in texts:
            yield pa.array([list(find(t)) for t in batch.to_pylist()], pa.list_(pa.string()))

    size = sample.agg(F.count("*"), F.count_if(F.col("grade") > 0)).first()
    share = (size[1] or 0) / max(1, size[0])
    expected = F.col("n") * share
    telling = (
        sample.select(F.explode(spelled(text)).alias("feature"), (F.col("grade") > 0).cast("int").alias("bad"))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
        .where(F.col("n") >= min_docs)
        .orderBy(F.desc(F.pow(F.col("bad") - expected, 2) / (expected + 1e-9)), "feature")
        .limit(max_features)
    )
    features = {r["feature"]: i for i, r in enumerate(telling.collect())}

    @F.arrow_udf("array<int>")
    def numbered(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = FeatureFinder(features)
        for batch in texts:
            yield pa.array([sorted(find(t)) for t in batch.to_pylist()], pa.list_(pa.int32()))

    rows = sample.select("grade", numbered(text).alias("found")).collect()
    weights, thresholds = fit_ordinal([np.array(r["found"], int) for r in rows], np.array([r["grade"] for r in rows], int), len(features))
    return SeverityModel(features, weights, thresholds)


def grade_toxicity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Adds `severity` (expected grade), `grade` (thresholds more likely passed than not) and `toxic` (grade above 0).

    Whole texts are read; null and empty ones have no features and get the
    severity of an average text without any telling word.  Columns named like
    the added ones are replaced.
    """
    features, weights, thresholds = model.features, model.weights, model.thresholds

    @F.arrow_udf("array<double>")
    def exceeds(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = FeatureFinder(features)
        for batch in texts:
            scores = np.array([sum(weights[i] for i in sorted(find(t))) for t in batch.to_pylist()], float)
            chances = 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -50, 50)))
            yield pa.array(list(chances), pa.list_(pa.float64()))

    docs = without(docs, "severity", "grade", "toxic", "_above")
    return (
        docs.withColumn("_above", exceeds(text))
        .withColumns(
            {
                "severity": F.aggregate("_above", F.lit(0.0), lambda a, p: a + p),
                "grade": F.size(F.filter("_above", lambda p: p > 0.5)),
            }
        )
        .withColumn("toxic", F.col("grade") > 0)
        .drop("_above")
    )
