"""Drawing the documents that look most like a target collection.

Runs of one to three words are hashed into a fixed number of buckets. How much
more common a bucket is in the target than in the documents is its gain, and a
document's weight is the sum of the gains of all its runs. The sum is taken on
bits: a document's counts by bucket are cut into bit planes, and so are the
gains; the bits that two planes have in common, counted and multiplied by the
planes' powers of two, add up to the exact weight. A seeded draw without
replacement then prefers documents of high weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.linking import stored
from feedroute.session import ship_package

BUCKETS = 10_000
# Words are made of digits, letters a-z and everything beyond ASCII; A-Z count as lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# Texts whose runs are counted at once, and their length in bytes; a longer text is counted in pieces.
TEXTS = 128
PIECE = 1 << 19
# Words up to this many bytes are appended to a checksum in one step.
STEP = 64


@lru_cache(maxsize=1)
def _appended() -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a checksum becomes once ``n`` zero bytes are appended."""
    one_byte = np.array([crc32(bytes([255 ^ b])) ^ 0xFF000000 for b in range(256)], dtype=np.uint32)
    tables = np.empty((STEP + 1, 4, 256), dtype=np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for n in range(1, STEP + 1):
        tables[n] = (tables[n - 1] >> 8) ^ one_byte[tables[n - 1] & 255]
    return tables


def _joined(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of texts put together, from those of both parts and the length of the right ones in bytes."""
    tables = _appended().ravel()
    while True:
        step = np.minimum(length, STEP) * 1024
        left = (
            tables[step + (left & 255)]
            ^ tables[step + (left >> 8 & 255) + 256]
            ^ tables[step + (left >> 16 & 255) + 512]
            ^ tables[step + (left >> 24) + 768]
        )
        length = np.maximum(length - STEP, 0)
        if not length.any():
            return left ^ right


def count_runs(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and how many runs of one to three words fall into each bucket."""
    split = [text.translate(_WORD_BYTES).split() for text in texts]
    n_words = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    words = list(chain.from_iterable(split))
    row = np.repeat(np.arange(len(texts)), n_words)
    one = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    open_end = _joined(one[:-1], np.uint32(crc32(b" ")), np.ones_like(length[1:]))
    two = _joined(open_end, one[1:], length[1:])
    three = _joined(open_end[:-1], two[1:], length[1:-1] + 1 + length[2:])
    places = [row * buckets + one % buckets]
    for n, sums in ((1, two), (2, three)):
        together = row[n:] == row[: len(sums)]
        places.append((row[n:] * buckets + sums % buckets)[together])
    counts = np.bincount(np.concatenate(places), minlength=len(texts) * buckets)
    return n_words, counts.reshape(-1, buckets)


def _count_long(text: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`count_runs`, for one text in pieces.

    Each piece starts with the last two words of the one before, and what
    these hold by themselves is taken off again.
    """
    text = text.translate(_WORD_BYTES)
    n_words, counts = count_runs([b""], buckets)
    start, overlap = 0, b""
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        piece = overlap + text[start:end]
        (n, known), (both, twice) = count_runs([piece], buckets), count_runs([overlap], buckets)
        n_words, counts = n_words + n - both, counts + known - twice
        start, overlap = end, b" ".join(piece.rsplit(None, 2)[-2:])
    return n_words, counts


def counted(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The results of :func:`count_runs` for a column of texts, a bounded number at a time and in order."""
    waiting, size = [], 0
    for value in pc.fill_null(texts.cast(pa.large_binary()), b""):
        text = value.as_py()
        if waiting and (len(waiting) == TEXTS or size + len(text) > PIECE):
            yield count_runs(waiting, buckets)
            waiting, size = [], 0
        if len(text) > PIECE:
            yield _count_long(text, buckets)
        else:
            waiting.append(text)
            size += len(text)
    if waiting:
        yield count_runs(waiting, buckets)


def bit_planes(values: np.ndarray, signed: bool = False) -> tuple[np.ndarray, list[int]]:
    """Rows of numbers as planes of bits, one for each power of two, and what a bit in each plane is worth.

    If signed, the last plane marks negative numbers and has a negative worth.
    """
    bits = max(1, int(np.abs(values).max(initial=0)).bit_length()) + signed
    values = values.astype(np.uint8 if bits <= 8 and not signed else np.int64)
    planes = np.array([np.packbits(values & (1 << i) != 0, axis=-1) for i in range(bits)])
    worth = [1 << i for i in range(bits)]
    if signed:
        worth[-1] = -worth[-1]
    return np.pad(planes, [(0, 0)] * values.ndim + [(0, -planes.shape[-1] % 8)]).view(np.uint64), worth


def weigh(counts: np.ndarray, gains: tuple[np.ndarray, list[int]]) -> np.ndarray:
    """The sum of counts times gains of each row of counts, from the bits that their planes have in common."""
    weights = np.zeros(len(counts), dtype=np.int64)
    for plane, worth in zip(*bit_planes(counts)):
        some = np.flatnonzero(plane.any(axis=1))  # planes of high powers are mostly empty
        for gain, value in zip(*gains):
            weights[some] += worth * value * np.bitwise_count(plane[some] & gain).sum(axis=1, dtype=np.int64)
    return weights


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts (the one column) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, counts in counted(batch.column(0), buckets):
                total += counts.sum(axis=0)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    found = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths: the logarithm of its share in the target by that in the documents."""
    total, wanted = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(documents.tolist(), target.tolist())],
        dtype=np.int64,
    )


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    buckets: int = BUCKETS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``target`` has the column ``text`` as well. ``n_features`` counts a
    document's runs of one to three words, and ``weight`` sums their gains (0
    without words). ``score`` adds seeded noise to the weight, so that the
    highest scores are a draw without replacement in proportion to the
    weights' exponentials. ``percent`` % of the documents with ``min_words``
    words or more are drawn; ``rank`` numbers them from 1 by score, ties by
    smaller id, and is null for all others. A rerun draws the same.

    Null texts count as empty. A row without an id has no score and is never
    drawn; rows with equal ids are drawn separately. Empty tables give no rows
    or no gain. Other columns play no part.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs.select(text), buckets), bucket_counts(target.select(text), buckets))
    planes = docs.sparkSession.sparkContext.broadcast(bit_planes(gains, signed=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, c.sum(axis=1), weigh(c, planes.value)) for n, c in counted(batch.column(1), buckets)]
            numbers = [pa.array(np.concatenate(column)) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers], names=["id", "words", "n_features", "weight"])

    weighed = docs.select(F.col(doc_id).cast("long").alias("id"), text).mapInArrow(run, "id long, words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise))
    able = (F.col("words") >= min_words) & F.col("id").isNotNull()
    drawn = scored.filter(able).count() * percent // 100
    # Sorted over all tasks, a row's rank is its place in its own part plus the rows of the parts before.
    placed = stored(
        scored.orderBy(able.desc(), F.col("score").desc(), "id").withColumn("place", F.monotonically_increasing_id())
    )
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    before = np.concatenate([[0], np.cumsum([row["n"] for row in sizes], dtype=np.int64)])
    offsets = docs.sparkSession.createDataFrame(
        [(row["part"], int(start)) for row, start in zip(sizes, before)], "part long, start long"
    )
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
