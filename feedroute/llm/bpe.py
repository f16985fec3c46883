"""Byte-level byte-pair encoding (BPE) and decoding.

A text is split into pre-tokens, and each is encoded by itself. Most common
pre-tokens are in the vocabulary as they are: a minimal perfect hash over the
vocabulary finds them, for all pre-tokens of a batch at once. The others are
merged from their bytes: a heap yields the mergeable pair of lowest rank, and
the remaining parts form a linked list, so that a merge costs log n.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedroute.llm.texts import Block, mix
from feedroute.session import ship_package

# Pre-tokens of the public byte-level vocabularies: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts whose pre-tokens are looked up together hold about so many bytes.
BATCH_BYTES = 1 << 20
# Rows that are decoded together.
ROWS_DECODED = 500
# Merged pre-tokens that a worker remembers; beyond that it forgets them all and starts anew.
REMEMBERED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PerfectHash:
    """A minimal perfect hash: n keys have the slots 0 to n-1, without gaps or clashes.

    Keys are dealt to buckets by one part of their hash. Each bucket, the
    largest first, gets the first displacement that sends all its keys to
    free slots. A lookup is two array reads; the stored hash tells keys of
    the vocabulary from others.
    """

    def __init__(self, hashes: np.ndarray, per_bucket: int = 3):
        n = self.size = len(hashes)
        self.buckets = max(1, n // per_bucket)
        self.shifts = np.zeros(self.buckets, dtype=np.uint64)
        self.slots = np.zeros(n, dtype=np.int64)  # slot -> position in ``hashes``
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        begins = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        free = np.ones(n, dtype=bool)
        for b in np.argsort(-np.diff(begins), kind="stable"):
            keys = order[begins[b] : begins[b + 1]]
            if not len(keys):
                break
            first = 0
            while True:
                tries = np.arange(first, first + 64 * (1 + first // 64), dtype=np.uint64)
                places = self._place(hashes[keys][None, :], tries[:, None])
                fits = free[places].all(axis=1)
                if len(keys) > 1:
                    ordered = np.sort(places, axis=1)
                    fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    t = int(np.argmax(fits))
                    self.shifts[b] = tries[t]
                    free[places[t]] = False
                    self.slots[places[t]] = keys
                    break
                first = int(tries[-1]) + 1
        self.hashes = hashes[self.slots]

    def _place(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(hashes ^ mix(shifts)) % np.uint64(self.size)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash among the keys, or -1."""
        places = self._place(hashes, self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)])
        return np.where(self.hashes[places] == hashes, self.slots[places], -1)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: merge the adjacent pair of lowest rank until none is in the vocabulary."""
    n = len(word)
    after = list(range(1, n + 1))  # where the part that begins here ends, and the next one begins
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapify(heap)
    alive = bytearray(b"\1") * n
    while heap:
        _, i, end = heappop(heap)
        # An entry is stale if a part of it was merged since.
        if not alive[i] or (j := after[i]) >= n or after[j] != end:
            continue
        alive[j] = 0
        after[i] = end
        if end < n:
            before[end] = i
            if (r := ranks.get(word[i : after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
        if (p := before[i]) >= 0 and (r := ranks.get(word[p:end])) is not None:
            heappush(heap, (r, p, end))
    return [ranks[word[i : after[i]]] for i in range(n) if alive[i]]


class Encoder:
    """Both tiers of the lookup; one per worker process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.find_words = regex.compile(pattern).findall
        self.tokens = list(ranks)
        self.known = PerfectHash(_hashes(self.tokens))
        self.encoded: dict[str, bytes] = {}  # pre-token -> its ids as 32-bit integers

    def learn(self, words: list[str]) -> None:
        """Encode pre-tokens that were not met before: all at once by the hash, and the rest by merging."""
        raw = [word.encode("utf-8", "replace") for word in words]
        for word, data, place in zip(words, raw, self.known.find(_hashes(raw)).tolist()):
            if place >= 0 and self.tokens[place] == data:
                ids = (self.ranks[data],)
            else:
                ids = merge_bytes(data, self.ranks)
            self.encoded[word] = pack(f"{len(ids)}i", *ids)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        words = [self.find_words(text) for text in texts]
        met = set().union(*words)
        new = met.difference(self.encoded)
        if len(self.encoded) + len(new) > REMEMBERED:
            self.encoded.clear()
            new = met
        if new:
            self.learn(list(new))
        of = self.encoded.__getitem__
        ids = [b"".join(map(of, found)) for found in words]
        ends = np.cumsum([0, *map(len, ids)]) // np.dtype(np.int32).itemsize
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def _hashes(words: list[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    block = Block(np.frombuffer(b"".join(words), dtype=np.uint8), offsets)
    return block.hashes(offsets[:-1], offsets[1:])


@lru_cache(maxsize=2)
def _kept(key: str) -> list:
    """A place for what a worker process builds once and uses in all its tasks."""
    return []


def encode_texts(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to a column of its token ids (``array<int>``).

    Each match of ``pattern`` is encoded separately; there are no special
    tokens. Null and empty texts give an empty list. Equal texts get equal ids.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)
    key = f"{spark.sparkContext.applicationId}-{id(shared)}"

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cell = _kept(key)
        if not cell:
            cell.append(Encoder(shared.value, pattern))
        encoder = cell[0]
        for batch in batches:
            # A few texts at a time: their pre-tokens take much more room than the texts.
            for texts in _groups(batch):
                yield encoder.encode([text or "" for text in texts.to_pylist()])

    return encode


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in groups of about ``BATCH_BYTES`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
    begins = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for begin, end in zip(begins, begins[1:]):
        yield texts.slice(begin, end - begin)


def decode_ids(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a column of token ids to the bytes they stand for; an unknown id fails the job."""
    tokens = {i: token for token, i in ranks.items()}
    shared = spark.sparkContext.broadcast([tokens.get(i) for i in range(max(tokens, default=-1) + 1)])

    @F.arrow_udf(T.BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = pa.array(shared.value, pa.binary())
        for batch in batches:
            for first in range(0, len(batch), ROWS_DECODED):
                some = batch.slice(first, ROWS_DECODED)
                parts = token.take(some.flatten())
                if parts.null_count:
                    raise KeyError("a token id is not in the vocabulary")
                begins = pc.subtract(some.offsets, some.offsets[0])
                yield pc.binary_join(pa.ListArray.from_arrays(begins, parts), b"")

    return decode


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Add the token ids of each document's whole text."""
    return docs.withColumn(ids, encode_texts(docs.sparkSession, ranks)(F.col(text)))
