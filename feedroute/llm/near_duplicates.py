"""Near-duplicate documents: an exact Jaccard join over parity sketches.

A document is the set of its word shingles. Each shingle's hash falls into one
block of a sketch and is XORed into it, so a shingle that only one of two
documents has changes one block at most. Two documents whose similarity
reaches the threshold differ in a known number of shingles at most, so with
enough blocks some are the same in both. Documents are therefore joined on
single blocks, per band of sizes. There are a few blocks to spare, and each
document leaves out as many of its most common ones: strangers with a passage
in common then mostly share none, while similar documents still do. A finer
sketch of single bits bounds the difference from below, and what is left is
verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedroute.llm.linking import components, in_tiles, is_wanted, link_groups, stored, wanted_filter
from feedroute.llm.texts import SPACES, Block, blocks, lower_ascii, mix
from feedroute.session import ship_package

# Width of a size band: the largest set in it has so many times the shingles of the smallest.
BAND_RATIO = 1.4
# Blocks that up to so many documents share are not common.
FEW_DOCUMENTS = 60
# Documents of a larger group that are compared in one task with each other, or with so many others.
BLOCK_ROWS = 2048
# 64-bit words of the sketch whose bits are compared before shingles are.
SKETCH_WORDS = 16
# A document may leave out this share of its blocks if they are common.
COMMON_SHARE = 0.1
# Natural logarithm of the highest chance that two large sets just at the threshold share no block that both keep.
MISSED = -14


@dataclass(frozen=True)
class Band:
    """Sizes ``low`` to ``high`` of the larger document of a pair, and the blocks that such pairs need.

    ``empty`` of the blocks may be left out for being empty, and ``common`` for
    being shared by many documents.
    """

    number: int
    low: int
    high: int
    blocks: int
    empty: int
    common: int


@lru_cache(maxsize=256)
def bands(largest: int, percent: int) -> tuple[Band, ...]:
    """The size bands up to ``largest`` shingles for a similarity of ``percent``.

    A pair in a band differs in ``d`` shingles at most, so with ``d + 1`` blocks
    and the spare ones it always shares enough. Large sets need fewer: shingles
    fall on blocks at random, and it is all but certain that enough blocks hold
    some of those that both have and none of the others (see ``MISSED``).
    """
    found, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO) - 1)
        differ = 2 * high * (100 - percent) // (100 + percent)
        n, empty, common = 1, 0, 0
        if differ:
            sizes = np.unique(np.geomspace(2, 3 * differ + 20, 3000).astype(np.int64))
            leave = np.ceil(COMMON_SHARE * sizes)
            free = sizes * np.exp(-low * percent / 100 / sizes)
            spare = np.minimum(np.ceil(free + 2 * np.sqrt(free)), differ)
            chance = np.full(len(sizes), -np.inf)
            for d in np.linspace(differ * low / high, differ, 4):
                both = d * percent / (100 - percent)
                same = sizes * np.exp(-d / sizes) * -np.expm1(-both / sizes)
                bound = leave - same + leave * np.log(np.maximum(same, 1e-300) / leave)
                chance = np.maximum(chance, np.where(same > leave, bound, 0))
            likely = chance < MISSED
            first = int(np.flatnonzero(likely | (sizes > differ + spare + leave))[0])
            n, common = int(sizes[first]), int(leave[first])
            empty = n if likely[first] else int(spare[first])
        found.append(Band(len(found), low, high, n, empty, common))
        low = high + 1
    return tuple(found)


def shingle_sets(block: Block, words_per_shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in lower case.

    A text with fewer words has its whole sequence of words as one shingle; a
    text without words has none.
    """
    lower = Block(lower_ascii(block.codes), block.offsets)
    starts, ends = lower.runs(~SPACES[lower.codes])
    ranges = lower.row_ranges(starts)
    words = lower.hashes(starts, ends)
    whole = max(len(words) - words_per_shingle + 1, 0)
    shingles = np.full(whole, words_per_shingle, dtype=np.uint64)
    for k in range(words_per_shingle):
        shingles = mix(shingles ^ words[k : k + whole])
    for begin, end in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if end - begin >= words_per_shingle:
            yield np.unique(shingles[begin : end - words_per_shingle + 1])
        elif end > begin:
            value = np.full(1, end - begin, dtype=np.uint64)
            for k in range(begin, end):
                value = mix(value ^ words[k : k + 1])
            yield mix(~value)
        else:
            yield words[:0]


def block_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each sketch block of a set and its band: its own size band, and the next if partners can lie there.

    Empty blocks are left out, unless a set has more of them than the band has
    spare blocks: two such sets might have only empty blocks in common.
    """
    n = len(shingles)
    keys, numbers = [shingles[:0]], [np.zeros(0, dtype=np.int32)]
    spread = mix(shingles ^ np.uint64(0x51ED27))
    for band in bands(1 << (2 * n).bit_length(), percent):  # few different arguments, so the bands stay cached
        if not n or band.high < n or 100 * n < percent * band.low:
            continue
        place = ((spread >> np.uint64(32)) * np.uint64(band.blocks)) >> np.uint64(32)
        sums = np.zeros(band.blocks, dtype=np.uint64)
        np.bitwise_xor.at(sums, place.astype(np.int64), spread)
        filled = np.bincount(place.astype(np.int64), minlength=band.blocks) > 0
        chosen = np.arange(band.blocks) if band.blocks - filled.sum() > band.empty else np.flatnonzero(filled)
        keys.append(mix(sums[chosen] ^ mix(chosen.astype(np.uint64) + np.uint64(band.number << 32))))
        numbers.append(np.full(len(chosen), band.number, dtype=np.int32))
    return np.concatenate(keys), np.concatenate(numbers)


class ShingleJoin:
    """The passes over the texts of ``docs`` (``id, text``) that a join needs."""

    def __init__(self, docs: DataFrame, percent: int, words_per_shingle: int):
        ship_package(docs.sparkSession)
        self.docs, self.percent, self.width = docs, percent, words_per_shingle
        self.largest = 1  # size of the largest set, once it is known

    def summaries(self) -> DataFrame:
        """``id, n, total, sketch``: size of the set, a sum that tells sets apart, and the parity bits."""
        width, bits = self.width, SKETCH_WORDS * 64

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, block in blocks(batch.column(1)):
                    sets = list(shingle_sets(block, width))
                    total = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                    sketch = np.zeros((len(sets), bits), dtype=np.uint8)
                    for row, s in zip(sketch, sets):
                        row[:] = np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                    words = np.packbits(sketch, axis=1).view(np.int64).ravel()
                    ends = np.arange(len(sets) + 1, dtype=np.int32) * SKETCH_WORDS
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(first, len(sets)),
                            pa.array([len(s) for s in sets], type=pa.int64()),
                            pa.array(total.view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(words)),
                        ],
                        names=["id", "n", "total", "sketch"],
                    )

        return self.docs.mapInArrow(run, "id long, n long, total long, sketch array<long>")

    def keys(self, ids: DataFrame) -> DataFrame:
        """``key, id, band`` for each sketch block of the documents in ``ids``."""
        percent = self.percent
        return self._lists(lambda s: block_keys(s, percent), "key", ids)

    def less_common(self, entries: DataFrame) -> DataFrame:
        """The ``entries`` without the most common keys of each document, as many as its band can spare.

        ``n`` is the number of documents with the key. Two similar documents
        share more keys than either leaves out here, and both order them in the
        same way, so the least common one of these stays in both.
        """
        spare = F.get(F.array(*[F.lit(band.common) for band in bands(self.largest, self.percent)]), F.col("band"))
        order = Window.partitionBy("id", "band").orderBy(F.col("n").desc(), "key")
        common = F.col("n") > FEW_DOCUMENTS
        kept = entries.filter(common).withColumn("place", F.row_number().over(order)).filter(F.col("place") > spare)
        return stored(entries.filter(~common).unionByName(kept.drop("place")))

    def close_in_groups(self, summaries: DataFrame):
        """A function that returns the pairs ``a, b`` of a group whose sketches do not rule them out.

        The members of a group are compared in tiles, as arrays of bits, so
        only pairs that may be similar ever become rows.
        """
        percent = self.percent

        def compare(_: tuple, table: pa.Table) -> pa.Table:
            ids, n, part, block = (table.column(c).to_numpy() for c in ("id", "n", "part", "block"))
            sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
            row, column = table.column("row")[0].as_py(), table.column("column")[0].as_py()
            a, b = np.flatnonzero(block == row), np.flatnonzero(block == column)
            differ = np.zeros((len(a), len(b)), dtype=np.uint16)
            for word in range(SKETCH_WORDS):
                differ += np.bitwise_count(sketch[a, None, word] ^ sketch[None, b, word])
            n_a, n_b = n[a][:, None], n[b][None, :]
            near = (100 + percent) * differ.astype(np.int64) <= (100 - percent) * (n_a + n_b)
            near &= (100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)) & (part[a][:, None] != part[b][None, :])
            if row == column:
                near = np.triu(near, 1)
            i, j = np.nonzero(near)
            left, right = ids[a[i]], ids[b[j]]
            return pa.table({"a": np.minimum(left, right), "b": np.maximum(left, right)})

        def candidates(members: DataFrame) -> DataFrame:
            known = members.join(summaries.select("id", "n", "sketch"), "id")
            tiles = in_tiles(known, ["first"], BLOCK_ROWS)
            return tiles.groupBy("first", "row", "column").applyInArrow(compare, "a long, b long")

        return candidates

    def shingles(self, ids: DataFrame) -> DataFrame:
        """``id, shingles`` of the documents in ``ids``."""
        return self._lists(None, "shingles", ids).join(ids, "id", "left_semi")

    def _lists(self, make, name: str, ids: DataFrame | None) -> DataFrame:
        marks = None if ids is None else self.docs.sparkSession.sparkContext.broadcast(wanted_filter(ids))
        width = self.width

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column(0).is_valid()
                if marks is not None:
                    wanted = is_wanted(marks.value, batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
                    known = pa.array(known.to_numpy(zero_copy_only=False) & wanted)
                batch = batch.filter(known)
                for first, block in blocks(batch.column(1)):
                    mine = batch.column(0).slice(first, len(block))
                    lists = [make(s) if make else s for s in shingle_sets(block, width)]
                    if make:
                        keys, numbers = (np.concatenate(column) for column in zip(*lists))
                        repeated = np.repeat(mine.to_numpy(zero_copy_only=False), [len(found) for found, _ in lists])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys.view(np.int64)), pa.array(repeated), pa.array(numbers)], names=[name, "id", "band"]
                        )
                    else:
                        values = pa.array(np.concatenate(lists).view(np.int64))
                        ends = np.concatenate([[0], np.cumsum([len(found) for found in lists])]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [mine, pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", name]
                        )

        return self.docs.mapInArrow(run, "key long, id long, band int" if make else "id long, shingles array<long>")

    def compare(self, summaries: DataFrame):
        """A function that keeps the pairs ``a, b`` whose sets reach the similarity."""
        percent = self.percent

        def side(name: str) -> DataFrame:
            return summaries.select(*[F.col(c).alias(f"{c}_{name}") for c in summaries.columns])

        def similar(pairs: DataFrame) -> DataFrame:
            both = pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b"))
            same = (F.col("n_a") == F.col("n_b")) & (F.col("total_a") == F.col("total_b"))
            differ = sum(
                (F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_WORDS)),
                F.lit(0),
            )
            near = (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
            near &= 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
            both = both.filter(same | near).select("a", "b", "n_a", "n_b", same.alias("same"))
            both = stored(both)
            open_pairs = both.filter("not same")
            ids = open_pairs.select(F.col("a").alias("id")).union(open_pairs.select("b")).distinct()
            ids = stored(ids)
            if ids.isEmpty():
                return both.select("a", "b")
            sets = self.shingles(ids)
            common = F.size(F.array_intersect("shingles_a", "shingles_b"))
            verified = (
                open_pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
                .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
                .filter(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
            )
            return both.filter("same").select("a", "b").union(verified.select("a", "b"))

        return similar


def near_duplicates(
    docs: DataFrame, percent: int = 80, words_per_shingle: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    ``percent`` % or more; ``component_id`` is the smallest id that links lead
    to, the document's own included. Words are separated by ASCII white space
    and compared in lower case (A-Z). Texts that are null, empty or without
    words have no shingles and no links. Rows with equal ids are one document
    and should have equal texts; a row without an id has no component. An
    empty table gives no rows.
    """
    join = ShingleJoin(
        docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), percent, words_per_shingle
    )
    rows = stored(join.summaries())
    summaries = rows.filter("n > 0 and id is not null").dropDuplicates(["id"])
    # Equal sets are linked to their first document, and only first ones look for others.
    firsts = stored(summaries.groupBy("n", "total").agg(F.min("id").alias("first")))
    copies = summaries.join(firsts, ["n", "total"]).filter("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    entries = join.keys(firsts.select(F.col("first").alias("id")))
    # Sets of partners are up to twice as large.
    join.largest = 2 * (firsts.agg(F.max("n")).first()[0] or 1)
    links = link_groups(entries, join.compare(summaries), join.less_common, join.close_in_groups(summaries))
    roots = components(links.union(copies)).withColumnRenamed("id", "member")
    return rows.join(roots, F.col("id") == F.col("member"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")
    )
