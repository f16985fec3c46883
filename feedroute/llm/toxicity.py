"""Toxic passages: maximum-scoring segments over word log-odds.

Words and their stems get log-odds of standing in toxic rather than other
text, with a Dirichlet prior that keeps rare ones near zero. A word counts by
its best-scoring form, so inflected and compound words need not be known
themselves. A linear scan over a text
finds every segment whose summed score can't be raised by making it longer or
shorter. Extreme-value statistics tell how often ordinary text of the same
length would hold a segment that good; a logistic curve turns the evidence of
all significant segments into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.texts import Block, blocks, letters, mix
from feedroute.session import ship_package

# Documents per label that the model is fitted on, at most.
SAMPLE_PER_LABEL = 3000
# Toxic words and stems that the model holds, at most; the ones with the highest scores.
MAX_WORDS = 5000
# What a word that is not toxic takes from a segment's score.
DRIFT = 0.25
# Segments that ordinary texts hold more often than this are no evidence.
SIGNIFICANT = 0.5

# Lengths of the word beginnings that serve as stems; 0 is the whole word.
STEMS = (0, 3, 4, 5, 6, 7)


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, Block]:
    """Starts and ends of the runs of letters, and the block in lower case."""
    letter, lower = letters()
    small = Block(lower[block.codes], block.offsets)
    return *small.runs(letter[small.codes]), small


def _forms(small: Block, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length the words that have such a stem, and the stems' hashes."""
    for n in STEMS:
        long = np.flatnonzero(ends - starts > n) if n else np.arange(len(starts))
        stems = small.hashes(starts[long], starts[long] + n if n else ends[long])
        yield long, mix(stems + np.uint64(n))


def segments(places: np.ndarray, scores: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a text, in one pass.

    ``places`` and ``scores`` are the positions and scores of the scoring
    words; each other word scores ``-drift``. Candidates are kept with the
    running total before and after them. A new candidate joins all earlier
    ones from the last that began lower, if it also ends higher than that one.
    """
    kept: list[tuple[int, int, float, float]] = []
    total, position = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= drift * (place - position - 1)
        first, left, right = place, total, total + score
        total, position = right, place
        j = len(kept) - 1
        while j >= 0:
            if kept[j][2] >= left:
                j -= 1
            elif kept[j][3] >= right:
                break
            else:
                first, left = kept[j][0], kept[j][2]
                del kept[j:]
                j -= 1
        kept.append((first, place, left, right))
    return [(first, last, right - left) for first, last, left, right in kept]


@dataclass
class ToxicityModel:
    """Scores of toxic words by hash, the tail of chance segments, and the calibration."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, block: Block) -> Iterator[list[tuple[int, int, float]]]:
        """For each text its significant passages: ``(begin, end, evidence)`` in codes of the block."""
        starts, ends, small = _words(block)
        ranges = block.row_ranges(starts)
        best = np.zeros(len(starts))
        for long, stems in _forms(small, starts, ends) if len(self.words) else ():
            at = np.minimum(np.searchsorted(self.words, stems), len(self.words) - 1)
            known = self.words[at] == stems
            best[long[known]] = np.maximum(best[long[known]], self.scores[at[known]])
        hits = np.flatnonzero(best)
        bounds = np.searchsorted(hits, ranges)
        for i in range(len(block)):
            mine = hits[bounds[i] : bounds[i + 1]]
            found = []
            for first, last, score in segments(mine, best[mine]) if len(mine) else ():
                evidence = self.decay * score - np.log(ranges[i + 1] - ranges[i])
                if evidence > -np.log(SIGNIFICANT):
                    found.append((int(starts[first]), int(ends[last]), float(evidence)))
            yield found

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.sqrt(evidence) + self.offset, -500, 500)))


def _word_contexts(sample: DataFrame) -> DataFrame:
    """``word, toxic, other``: in how many different contexts each word stands in either kind of text.

    A context is the word before. Counting contexts, not places, keeps copied
    texts from lending weight to words that happen to stand in them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for first, block in blocks(batch.column(1), characters=True):
                starts, ends, small = _words(block)
                row = np.repeat(np.arange(first, first + len(block)), np.diff(block.row_ranges(starts)))
                words = small.hashes(starts, ends)
                before = np.concatenate([words[:1], words[:-1]])
                for long, stems in _forms(small, starts, ends):
                    columns = [stems, before[long], labels[row[long]].astype(np.uint64)]
                    once = np.unique(mix(stems ^ mix(columns[1] ^ mix(columns[2]))), return_index=True)[1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c[once].view(np.int64)) for c in columns], names=["word", "before", "label"]
                    )

    contexts = sample.select(F.col("label").cast("long"), "text").mapInArrow(run, "word long, before long, label long")
    return (
        contexts.distinct()
        .groupBy("word")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))
    )


def fit_toxicity(sample: DataFrame, prior: float = 0.5, caution: float = 2.0) -> ToxicityModel:
    """Learn from ``label, text`` rows (1 for toxic), whose number is bounded.

    ``prior`` is the Dirichlet pseudo-count of every word in either kind of
    text. A word's score is its log-odds less ``caution`` standard errors;
    only words with a positive score count as toxic. If the sample has a
    ``weight``, the same for all rows of a label, the probabilities follow the
    weighted shares of the labels. Without a toxic text to learn from, or any
    text at all, every probability is 0.
    """
    ship_package(sample.sparkSession)
    counts = _word_contexts(sample).checkpoint()
    sums = counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    n_toxic, n_other, n_words = (float(x or 0) for x in sums)
    toxic, other = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(toxic / (n_toxic + prior * n_words + 1)) - F.log(other / (n_other + prior * n_words + 1))
    score = odds - caution * F.sqrt(1 / toxic + 1 / other)
    best = (
        counts.withColumn("score", score)
        .filter("score > 0")
        .orderBy(F.col("score").desc(), "word")
        .limit(MAX_WORDS)
        .select("word", "score", "other")
        .toPandas()
    )
    words = best["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    scores = best["score"].to_numpy(dtype=np.float64)[order]
    # The chance that an ordinary word scores; the decay solves sum(p * exp(decay * score)) = 1.
    chance = (best["other"].to_numpy(dtype=np.float64)[order] + prior) / (n_other + prior * n_words + 1)
    low, high = 1e-6, 50.0
    for _ in range(100):
        decay = (low + high) / 2
        total = (1 - chance.sum()) * np.exp(-decay * DRIFT) + (chance * np.exp(np.minimum(decay * scores, 600))).sum()
        low, high = (decay, high) if total < 1 else (low, decay)
    model = ToxicityModel(words[order], scores, low)
    rows = find_passages(sample.select(F.col("label").cast("long").alias("doc_id"), "text"), model).select("doc_id", "evidence").toPandas()
    toxic = rows["doc_id"].to_numpy(float)
    weights = np.ones(len(toxic))
    if "weight" in sample.columns:
        for label, weight in sample.groupBy("label").agg(F.max("weight")).collect():
            weights[toxic == label] = weight
    if toxic.any():
        model.slope, model.offset = _logistic(np.sqrt(rows["evidence"].to_numpy(float)), toxic, weights)
    else:
        model.slope, model.offset = 0.0, -500.0
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic curve through weighted 0/1 outcomes, by Newton's method with a small penalty."""
    design = np.column_stack([x, np.ones(len(x))])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (weights * (y - p)) - ridge * at
        step = np.linalg.solve((design * (weights * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), slope)
        at += np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def find_passages(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, evidence, passages`` of every document.

    ``passages`` lists the significant toxic passages with their begin and end
    in characters. Null and empty texts have none, and the score
    of texts without evidence. Repeated rows get equal results.
    """
    ship_package(docs.sparkSession)
    passage = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1), characters=True):
                found = [
                    [{"begin": b - at, "end": e - at, "evidence": v} for b, e, v in row]
                    for at, row in zip(block.offsets.tolist(), model.passages(block))
                ]
                evidence = np.array([sum(p["evidence"] for p in row) for row in found], dtype=np.float64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(block)),
                        pa.array(model.probability(evidence)),
                        pa.array(evidence),
                        pa.array(found, type=pa.list_(passage)),
                    ],
                    names=["doc_id", "score", "evidence", "passages"],
                )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run,
        "doc_id long, score double, evidence double, passages array<struct<begin:int,end:int,evidence:double>>",
    )
