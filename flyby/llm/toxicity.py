"""Toxicity grades by cumulative-link ordinal regression on words.

Grades are ordered: 0 is harmless, higher is worse.  The model has one weight
per feature, shared by all grades, and one threshold between neighbouring
grades: P(grade > k) = sigmoid(sum of weights - threshold k).

A text's features are its words, the beginnings of longer words (so that
inflected forms count together), and which of these occur more than once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.llm.storage import stored
from flyby.llm.words import letter_words

BEGINNINGS = (5, 6, 7)
AGAIN = "++"
MAX_REMEMBERED = 500_000
TEXTS_AT_ONCE = 500


def parts_of(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def features_of(words: Iterable[str]) -> set[str]:
    """The features of a text with these words."""
    counts: Counter[str] = Counter()
    for word, n in Counter(words).items():
        for part in parts_of(word):
            counts[part] += n
    return counts.keys() | {part + AGAIN for part, n in counts.items() if n > 1}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class SeverityModel:
    """Weight of each feature and the thresholds between the grades, ascending."""

    weights: dict[str, float]
    thresholds: np.ndarray


class TextScores:
    """Sums of weights; remembers the words that have none."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.weighted = {feature.removesuffix(AGAIN) for feature in weights}
        self.without: set[str] = set()

    def score(self, text: str | None) -> float:
        words = letter_words(text)
        open_words = set(words) - self.without
        marked = {word for word in open_words if not self.weighted.isdisjoint(parts_of(word))}
        if len(self.without) > MAX_REMEMBERED:
            self.without.clear()
        self.without |= open_words - marked
        if not marked:
            return 0.0
        features = features_of(word for word in words if word in marked)
        return sum(self.weights[feature] for feature in sorted(features & self.weights.keys()))


def fit_thresholds_and_weights(rows: list[np.ndarray], grades: np.ndarray, n_features: int, n_grades: int,
                               penalty: float = 1e-4, steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a squared penalty on the weights, by Adam.

    ``rows`` holds the feature numbers of each text.  The thresholds are the
    first one and positive gaps, so they stay in order.
    """
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-4, 1 - 1e-4)
    cuts = np.log(1 / above - 1)
    params = np.concatenate([np.zeros(n_features), cuts[:1], np.log(np.diff(cuts).clip(1e-2))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    rank = np.arange(len(rows))
    for step in range(1, steps + 1):
        weights, first, gaps = params[:n_features], params[n_features], np.exp(params[n_features + 1:])
        theta = np.concatenate([[first], first + np.cumsum(gaps)])
        over = sigmoid(np.bincount(doc, weights[feature], len(rows))[:, None] - theta)
        edge = np.hstack([np.ones((len(rows), 1)), over, np.zeros((len(rows), 1))])
        slope = edge * (1 - edge)
        p = (edge[rank, grades] - edge[rank, grades + 1]).clip(1e-12)
        d_score = -(slope[rank, grades] - slope[rank, grades + 1]) / p / len(rows)
        d_theta = np.zeros((len(rows), n_grades + 1))
        d_theta[rank, grades] += slope[rank, grades] / p
        d_theta[rank, grades + 1] -= slope[rank, grades + 1] / p
        d_theta = d_theta[:, 1:-1].mean(axis=0)
        tail = np.cumsum(d_theta[::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, d_score[doc], n_features) + penalty * weights,
                                   tail[:1], tail[1:] * gaps])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        params = params - 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
    first, gaps = params[n_features], np.exp(params[n_features + 1:])
    return params[:n_features], np.concatenate([[first], first + np.cumsum(gaps)])


def fit_severity(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 grade_col: str = "grade", max_docs: int = 10_000, max_features: int = 10_000,
                 min_docs: int = 2, min_association: float = 20.0) -> SeverityModel:
    """Fit a model to documents with a known grade (0, 1, 2, ...).

    The fit uses at most ``max_docs`` graded documents, taken by a hash of
    their id, with their whole texts.  Its features are those of at least
    ``min_docs`` of them whose presence goes with the grade: the squared
    correlation times the number of documents (a chi-squared value with one
    degree of freedom) is at least ``min_association``, or a tenth of the number
    of documents if that is less, since a rare feature can't reach more in a
    small sample; of more than ``max_features`` the strongest are taken.  Documents without a grade are
    ignored.  If no graded document is found, every text gets grade 0.
    """
    known = (grades.where(F.col(grade_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(grade_col).cast("int").alias("grade"))
             .orderBy(F.xxhash64("id"), "id").limit(max_docs))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                grade, text = batch.slice(start, TEXTS_AT_ONCE).columns
                found = pa.array([sorted(features_of(letter_words(t.as_py()))) for t in text], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([grade, found], names=["grade", "features"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(known), "id").select("grade", "text")
                    .mapInArrow(features, "grade int, features array<string>"), "graded-features")
    total = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("s"),
                       F.sum(F.col("grade") * F.col("grade")).alias("q")).first()
    if not total.n:
        return SeverityModel({}, np.array([500.0]))
    df, n = F.col("df"), float(total.n)
    spread = df * (1 - df / n) * (total.q - total.s * total.s / n)
    chosen = [row.feature for row in
              sample.select("grade", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count(F.lit(1)).alias("df"), F.sum("grade").alias("s"))
              .where(df >= min_docs)
              .withColumn("association", F.try_divide(n * F.pow(F.col("s") - df * total.s / n, F.lit(2)), spread))
              .where(F.col("association") >= min(min_association, n / 10))
              .orderBy(F.desc("association"), "feature").limit(max_features).select("feature").collect()]
    number = {feature: i for i, feature in enumerate(chosen)}

    @F.arrow_udf("array<int>")
    def numbered(lists: pa.Array) -> pa.Array:
        return pa.array([[number[x] for x in row.as_py() if x in number] for row in lists], pa.list_(pa.int32()))

    rows = sample.select("grade", numbered("features").alias("features")).collect()
    weights, thresholds = fit_thresholds_and_weights(
        [np.array(r.features, np.int64) for r in rows],
        np.array([r.grade for r in rows]), len(chosen), max(2, max(r.grade for r in rows) + 1))
    return SeverityModel(dict(zip(chosen, weights.tolist())), thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity`` and ``toxic_probability``, replacing columns of those names.

    ``severity`` is the expected grade, the sum of P(grade > k) over k;
    ``toxic_probability`` is P(grade > 0).  NULL and empty texts are graded by
    the thresholds alone, as texts without any weighted feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity:double, toxic_probability:double>")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        scorer = TextScores(model.weights)
        for texts in batches:
            scores = [scorer.score(t.as_py()) for t in texts]
            over = sigmoid(np.array(scores, float)[:, None] - model.thresholds)
            yield pa.StructArray.from_arrays([pa.array(over.sum(axis=1)), pa.array(over[:, 0])],
                                             names=["severity", "toxic_probability"])

    return (docs.withColumn("_graded", graded.asNondeterministic()(text_col))
            .withColumns({c: F.col("_graded")[c] for c in ("severity", "toxic_probability")}).drop("_graded"))
