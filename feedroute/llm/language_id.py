"""Language identification: known words first, then ever shorter character n-grams.

A word that the model knows scores by its log frequency in each language. Any
other word scores by its longest known character n-grams: those of four
letters, or if none is known three, then two, then one. A text's language is
the one with the highest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.texts import Block, blocks, letters
from feedroute.session import ship_package

# Documents per language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 1000
# Words, and n-grams of each length, that the model holds, at most; the most frequent ones.
MAX_ENTRIES = 50_000
LONGEST = 4
UNDETERMINED = "und"


def _words(block: Block) -> tuple[Block, np.ndarray, np.ndarray]:
    letter, lower = letters()
    small = Block(lower[block.codes], block.offsets)
    return small, *small.runs(letter[small.codes])


def _grams(starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all n-grams within the words, and the index of each one's word."""
    counts = np.maximum(ends - starts - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    return starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts), word


@dataclass
class LanguageModel:
    """Log frequencies by language of words (length 0) and of n-grams of each length."""

    languages: list[str]
    hashes: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]

    def _find(self, length: int, hashes: np.ndarray) -> np.ndarray:
        known = self.hashes[length]
        if not len(known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, at, -1)

    def word_scores(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row of scores, one per language, for each word."""
        hashes = block.hashes(starts, ends)
        _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        scores = np.zeros((len(first), len(self.languages)))
        at = self._find(0, hashes[first])
        scores[at >= 0] = self.logs[0][at[at >= 0]]
        open_words = np.flatnonzero(at < 0)
        for n in range(LONGEST, 0, -1):
            if not len(open_words):
                break
            begins, word = _grams(starts[open_words], ends[open_words], n)
            at = self._find(n, block.hashes(begins, begins + n))
            word, at = word[at >= 0], at[at >= 0]
            counts = np.bincount(word, minlength=len(open_words))
            sums = np.column_stack(
                [np.bincount(word, self.logs[n][at, k], len(open_words)) for k in range(len(self.languages))]
            )
            some = counts > 0
            scores[open_words[some]] = sums[some] / counts[some, None]
            open_words = open_words[~some]
        return scores[back]

    def predict(self, block: Block) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the probability."""
        small, starts, ends = _words(block)
        ranges = small.row_ranges(starts)
        if not self.languages:
            return [UNDETERMINED] * len(block), np.zeros(len(block))
        sums = np.concatenate(
            [np.zeros((1, len(self.languages))), np.cumsum(self.word_scores(small, starts, ends), axis=0)]
        )
        total = sums[ranges[1:]] - sums[ranges[:-1]]
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        some = np.diff(ranges) > 0
        names = [self.languages[b] if s else UNDETERMINED for b, s in zip(best, some)]
        return names, np.where(some, odds.max(axis=1) / odds.sum(axis=1), 0.0)


def fit_languages(sample: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``label, text`` rows, whose number is bounded; labels are the languages."""
    ship_package(sample.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes = np.unique(batch.column(0).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for first, block in blocks(batch.column(1), characters=True):
                small, starts, ends = _words(block)
                word_row = codes[first + np.repeat(np.arange(len(block)), np.diff(small.row_ranges(starts)))]
                for n in range(LONGEST + 1):
                    begins, word = _grams(starts, ends, n) if n else (starts, np.arange(len(starts)))
                    hashes = small.hashes(begins, begins + n if n else ends)
                    for k, name in enumerate(names):
                        found, counts = np.unique(hashes[word_row[word] == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(found), n, dtype=np.int32)),
                                pa.array(found.view(np.int64)),
                                pa.array([name] * len(found), type=pa.string()),
                                pa.array(counts.astype(np.int64)),
                            ],
                            names=["length", "hash", "language", "n"],
                        )

    counts = (
        sample.select("label", "text")
        .mapInArrow(run, "length int, hash long, language string, n long")
        .groupBy("length", "hash", "language")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = {(r[0], r[1]): r[2] for r in counts.groupBy("length", "language").agg(F.sum("n")).collect()}
    languages = sorted({language for _, language in totals})
    hashes, logs = {}, {}
    for n in range(LONGEST + 1):
        entries = (
            counts.filter(F.col("length") == n)
            .groupBy("hash")
            .agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("by"))
            .orderBy(F.col("all").desc(), "hash")
            .limit(MAX_ENTRIES)
            .select("hash", *[F.coalesce(F.try_element_at("by", F.lit(x)), F.lit(0)).alias(f"n{i}") for i, x in enumerate(languages)])
            .toPandas()
        )
        keys = entries["hash"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(keys)
        hashes[n] = keys[order]
        found = entries.drop(columns="hash").to_numpy(dtype=np.float64)[order]
        whole = np.array([totals.get((n, x), 0) for x in languages], dtype=np.float64)
        logs[n] = np.log((found + smoothing) / (whole + smoothing * max(len(keys), 1)))
    return LanguageModel(languages, hashes, logs)


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0. Ties go to
    the first language in order of names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1), characters=True):
                names, scores = shared.value.predict(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(block)), pa.array(names, type=pa.string()), pa.array(scores)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
