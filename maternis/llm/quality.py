"""Quality classifier for web text, learnt from trusted positives and unlabelled text.

Known good documents are the positives; all other text is unlabelled, a mixture of
good and bad.  With the share of good text (the class prior) estimated from the
labels, the risk of a classifier can be written without any negative example: the
risk on positives, plus the risk of calling unlabelled text bad minus the part of
it that is due to good text.  That difference can't be negative in truth, so
training keeps it from falling below zero, which would mean overfitting.

A text is described by what its characters and words look like, never by its
language, source or id, so a score says how clean a text is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.llm.work import full_text, read_table

#: Most documents of either kind that the classifier is fitted on.
TRAINING_ROWS = 10_000
THRESHOLD = 0.3
#: One fifth of all documents never takes part in training.
FOLDS = 5
STEPS = 800
STEP_SIZE = 0.05
PENALTY = 1e-3
PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
FEATURES = len(PUNCTUATION) + 10


def describe(text: str) -> np.ndarray:
    """Features of a whole text; all but the length are shares, on a logarithmic scale."""
    data = text.encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, n_words = max(len(data), 1), max(len(words), 1)
    repeats = [sum(map(eq, words, words[gap:])) / n_words for gap in (1, 2)]
    groups = [counts[97:123].sum(), counts[65:91].sum(), counts[48:58].sum(), counts[32], counts[10], counts[128:].sum()]
    shares = np.concatenate([counts[PUNCTUATION] / n, np.array(groups) / n, repeats])
    return np.concatenate([np.log1p(100 * shares), [np.log1p(len(data)), np.log1p(n / n_words)]])


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over standardised features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scaled(features) @ self.weights + self.bias)

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.spread, -4, 4)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk of the logistic loss by gradient steps with momentum.

    Without positives or unlabelled rows every text gets the prior as its score.
    """
    if not len(positives) or not len(unlabelled):
        share = min(max(prior, 0.01), 0.99)
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), float(np.log(share / (1 - share))))
    model = QualityModel(unlabelled.mean(0), np.maximum(unlabelled.std(0), 0.1), np.zeros(FEATURES), 0.0)
    add_one = lambda x: np.column_stack([model.scaled(x), np.ones(len(x))])
    good, mixed = add_one(positives), add_one(unlabelled)
    w, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    loss_if_bad = lambda x: np.logaddexp(0, x @ w).mean()
    for step in range(1, STEPS + 1):
        p_good, p_mixed = sigmoid(good @ w), sigmoid(mixed @ w)
        called_bad = p_mixed @ mixed / len(mixed) - prior * (p_good @ good) / len(good)
        if loss_if_bad(mixed) - prior * loss_if_bad(good) >= 0:
            gradient = prior * ((p_good - 1) @ good) / len(good) + called_bad
        else:
            gradient = -called_bad
        gradient += PENALTY * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w = w - STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(model.centre, model.spread, w[:-1], float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; null ids are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def sample_features(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of at most ``rows`` documents, those with the smallest hashes of their ids."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [describe(t.as_py()).tolist() for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"features": pa.array(features, pa.list_(pa.float64()))})

    picked = docs.select("doc_id", full_text().alias("text")).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = picked.select("text").mapInArrow(described, "features array<double>").toArrow()
    return np.array(found["features"].to_pylist()).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the classifier on documents that are not held out.

    ``labels`` has ``quality`` 1 for trusted good documents.  At most ``rows``
    positives and ``rows`` unlabelled documents are used; the class prior comes from
    all labels that are not held out.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    ids = docs.select(F.col("doc_id")).where(~held_out(F.col("doc_id")))
    positives = sample_features(docs, known.where("quality = 1"), rows)
    return fit(positives, sample_features(docs, ids, rows), 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` as the struct ``document``, with ``score`` and ``predicted`` (1 from ``threshold`` on).

    One row per input row; null texts are scored as empty ones.
    """

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        features = np.array([describe(t) for t in texts]).reshape(-1, FEATURES)
        return pd.Series(model.scores(features), dtype=float)

    return docs.select(F.struct(*docs.columns).alias("document"), score(full_text()).alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    doc_id = F.col("document.doc_id")
    return score_quality(docs, model).select(doc_id.cast("long").alias("doc_id"), held_out(doc_id).alias("held_out"),
                                             "score", "predicted")
