"""A learned quality classifier: regularised quadratic discriminant analysis.

Every document becomes a short vector of text statistics. The labelled
documents give a mean and a covariance for each class; low-quality text comes
in many forms and spreads wide, while good text keeps close together. A
document's score compares its density under both classes, from the
Mahalanobis distances to their means.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.texts import SPACES, Block, blocks, mix
from feedroute.session import ship_package

FEATURES = (
    "log_words",
    "log_word_length",
    "symbols",
    "punctuation",
    "digits",
    "capitals",
    "repeated_windows",
    "repeated_neighbours",
    "line_breaks",
)

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]\\^~_=@+", dtype=np.uint8))
_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?'\"()-/", dtype=np.uint8))
_DIGITS = np.isin(np.arange(256), np.frombuffer(b"0123456789", dtype=np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def text_features(block: Block) -> np.ndarray:
    """One row of :data:`FEATURES` per text; shares are arcsine-transformed to steady their variance."""
    codes = block.codes
    starts, ends = block.runs(~SPACES[codes])
    ranges = block.row_ranges(starts)
    n_words = np.diff(ranges)
    row = np.repeat(np.arange(len(block)), n_words)
    words = block.hashes(starts, ends)

    def of_words(mask: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows[mask], minlength=len(block))

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))

    neighbours = (words[1:] == words[:-1]) & (row[1:] == row[:-1]) if len(words) else np.zeros(0, dtype=bool)
    inside = row[2:] == row[:-2]
    windows = mix(words[:-2] ^ mix(words[1:-1] ^ mix(words[2:])))[inside] if len(words) > 2 else words[:0]
    window_row = row[:-2][inside] if len(words) > 2 else row[:0]
    order = np.argsort(mix(windows ^ mix(window_row.astype(np.uint64))), kind="stable")
    again = np.zeros(len(windows), dtype=bool)
    again[1:] = (windows[order][1:] == windows[order][:-1]) & (window_row[order][1:] == window_row[order][:-1])
    chars = block.per_row((codes & 0xC0) != 0x80) - block.per_row(SPACES[codes])
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(chars / np.maximum(n_words, 1)),
            share(block.per_row(_SYMBOLS[codes]), chars),
            share(block.per_row(_PUNCTUATION[codes]), chars),
            share(block.per_row(_DIGITS[codes]), chars),
            share(block.per_row(_CAPITALS[codes]), chars),
            share(of_words(again, window_row[order]), n_words - 2),
            share(of_words(neighbours, row[1:]), n_words),
            share(block.per_row(codes == 10), n_words),
        ]
    ).astype(np.float64)


def with_features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, features`` of every document; null and empty texts count as texts without words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1)):
                values = text_features(block)
                ends = np.arange(len(block) + 1, dtype=np.int32) * len(FEATURES)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
                ids = batch.column(0).slice(first, len(block))
                yield pa.RecordBatch.from_arrays([ids, lists], names=["doc_id", "features"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, features array<double>"
    )


@dataclass
class ClassDensity:
    """A normal density with its Cholesky factor inverted once, for all documents."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    @classmethod
    def fit(cls, mean: np.ndarray, covariance: np.ndarray, share: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share."""
        return self.log_scale - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def fit_classes(features: DataFrame, labels: DataFrame, shrink: float = 0.1, ridge: float = 1e-3) -> list[ClassDensity]:
    """The densities of labels 0 and 1, from all labelled rows.

    Each class covariance is shrunk by ``shrink`` towards the pooled one, and
    ``ridge`` is added to its diagonal, so that statistics which never vary
    within a class don't rule out a document by themselves. Spark sums the
    moments; the driver gets one number per class and pair of features. While
    a class has no labelled rows, both densities are flat and every document
    scores the smoothed share of label 1, which is a half without any labels.
    """
    d = len(FEATURES)
    vector = F.concat(F.array(F.lit(1.0)), F.col("features"))
    products = F.flatten(F.transform(vector, lambda a: F.transform(vector, lambda b: a * b)))
    sums = (
        features.join(labels.withColumnRenamed("doc_id", "_labelled"), F.col("doc_id") == F.col("_labelled"))
        .filter(F.col("label").isin(0, 1))
        .select("label", F.posexplode(products).alias("place", "value"))
        .groupBy("label", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    moments = np.zeros((2, d + 1, d + 1))
    for label, place, value in sums:
        moments[int(label), place // (d + 1), place % (d + 1)] = value
    n = moments[:, 0, 0]
    if not n.all():
        return [ClassDensity(np.zeros(d), np.zeros((d, d)), float(np.log((n[c] + 1) / (n.sum() + 2)))) for c in (0, 1)]
    means = moments[:, 0, 1:] / n[:, None]
    scatter = moments[:, 1:, 1:] - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / n.sum()
    return [
        ClassDensity.fit(means[c], (1 - shrink) * scatter[c] / n[c] + shrink * pooled + ridge * np.eye(d), n[c] / n.sum())
        for c in (0, 1)
    ]


def score_quality(features: DataFrame, classes: list[ClassDensity]) -> DataFrame:
    """``doc_id, score``: how likely each document has label 1; 0 for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(FEATURES))
            odds = classes[1].log_density(x) - classes[0].log_density(x)
            score = np.where(x[:, 0] > 0, 1 / (1 + np.exp(-np.clip(odds, -500, 500))), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every document, learned from ``labels`` (``doc_id, label`` with 1 for good text).

    The texts are read once; learning and scoring use the kept statistics.
    Labels that are null or neither 0 nor 1 are left out; repeated documents
    get equal scores and an empty table of documents gives no rows. While a
    class has no labelled documents, all texts with a word score alike.
    """
    features = with_features(docs).checkpoint()
    if features.isEmpty():
        return features.select("doc_id", F.lit(0.0).alias("score"))
    return score_quality(features, fit_classes(features, labels))
