"""Removing repeated lines across documents, also where copies differ by a few edits.

Two lines within ``k`` edits are found by segments: take ``k + 1`` segments of
one, and one of them stands unchanged in the other, near the same place. Lines
are joined on these segments, and lines of about the same length share the few
places to look at. A banded bit-parallel edit distance verifies the
pairs that share a segment. Longer lines may also differ in a few whole words,
the more the longer they are; the same search and the same distance over words
find those. Few lines share a segment with another one, so their texts are
stored once and all comparisons work on them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.linking import components, in_tiles, is_wanted, link_groups, stored, wanted_filter
from feedroute.llm.texts import SPACES, Block, blocks, mix
from feedroute.session import ship_package

MAX_EDITS = 2
# Characters of two sets of lines that are compared at once.
COMPARED = 1 << 21
# Shorter lines have to be equal: a few edits would make them another line.
SHORTEST = 20
# Lines of a large group that are compared in one task with each other, or with so many others.
BLOCK_ROWS = 2048
# Pairs for each line of a tile that are left to be compared with those of other groups.
PAIRS_PER_LINE = 8
# Bits that tell lines apart by their words before they are compared.
SKETCH_BITS = 256
# Lines with so many words or more may differ in so many of them, whatever the words' lengths.
WORD_EDITS = ((8, 1), (16, 2), (32, 3))


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, rows and numbers (from 0) of all lines; line feeds separate them."""
    breaks = np.flatnonzero(block.codes == 10)
    begins, stops = block.offsets[:-1], block.offsets[1:]
    starts = np.sort(np.concatenate([breaks + 1, begins]), kind="stable")
    ends = np.sort(np.concatenate([breaks, stops]), kind="stable")
    counts = 1 + np.searchsorted(breaks, stops) - np.searchsorted(breaks, begins)
    rows = np.repeat(np.arange(len(block)), counts)
    return starts, ends, rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _class_of(length: np.ndarray) -> np.ndarray:
    """Lengths rounded down, by a quarter or less and by 15 at most: lines of about the same length are cut alike."""
    width = 1 << np.clip(np.log2(np.maximum(length, 1)).astype(np.int64) - 2, 0, 4)
    return length - length % width


def segment_keys(
    block: Block, starts: np.ndarray, ends: np.ndarray, edits: int, low: int = 0, high: float = np.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and the indexes of their lines, so that lines within ``edits`` of each other share a key.

    The segments lie side by side from both ends of a line, as long as its
    class of lengths allows; what is left between them counts for no segment. A
    line gets keys for each place where it may hold a segment of a line that is
    as long or shorter. As many edits come before some unchanged segment as
    there are segments before it, and the others after it, so the segment has
    moved by no more than that from the nearer end. The shorter line of a pair
    has a length from ``low`` to below ``high``.
    """
    length = ends - starts
    parts = edits + 1
    low = max(low, parts)
    others = [length - shorter for shorter in range(parts)]
    sizes = [np.where((other >= low) & (other < high), _class_of(other), -1) for other in others]
    for i in range(parts):
        from_start = 2 * i <= edits
        moves: dict[int, list[int]] = {}
        for shorter in range(parts):
            lowest = max(-((edits - shorter) // 2), -i, shorter - (edits - i))
            highest = min((edits + shorter) // 2, i, shorter + (edits - i))
            for shift in range(lowest, highest + 1):
                moves.setdefault(shift if from_start else shorter - shift, []).append(shorter)
        for move, differences in moves.items():
            known = np.full(len(length), -1)
            for shorter in differences:
                size = sizes[shorter]
                fits = np.flatnonzero((size >= 0) & (size != known))
                known = size
                part = size[fits] // parts
                begin = starts[fits] + i * part + move if from_start else ends[fits] - (parts - i) * part - move
                segment = block.hashes(begin, begin + part)
                yield mix(segment ^ mix((size[fits] * parts + i).astype(np.uint64))), fits


def _as_words(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[Block, np.ndarray, np.ndarray]:
    """The block with a hash for each word, and where the lines start and end in it."""
    begins, stops = block.runs(~_blank(block.codes))
    words = block.hashes(begins, stops)
    return Block(words, np.array([0, len(words)])), np.searchsorted(begins, starts), np.searchsorted(begins, ends)


def word_edits(n: int) -> int:
    """In how many words a line of ``n`` words may differ from a longer one."""
    return max((edits for least, edits in WORD_EDITS if n >= least), default=0)


_TO_SPACE = {code: " " for code in np.flatnonzero(SPACES).tolist()}


def within_edits(a: list[np.ndarray], b: list[np.ndarray], edits: int) -> np.ndarray:
    """For each pair of lines whether its edit distance is ``edits`` at most.

    The band around the diagonal, ``2 * edits + 1`` cells wide, is one machine
    word per pair: bits tell where the distance rises or falls from cell to
    cell, and each character moves the band on by a few word operations. All
    pairs advance together.
    """
    width = 2 * edits + 1
    n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    # The band leaves room before and after the pattern; 0 and 1 stand for no character.
    pattern = np.zeros((len(a), max(n_a.max(initial=0), n_b.max(initial=0)) + width + 1), dtype=np.int64)
    text = np.ones((len(a), n_b.max(initial=0)), dtype=np.int64)
    for i, (x, y) in enumerate(zip(a, b)):
        pattern[i, edits : edits + len(x)] = x.astype(np.int64) + 2
        text[i, : len(y)] = y.astype(np.int64) + 2
    one, mask = np.uint64(1), np.uint64((1 << width) - 1)
    top = np.uint64(1 << (width - 1))
    # Bit t stands for the pattern's row that lies t - edits below the diagonal. At first the distance rises by one
    # from each row to the next; there are no rows above the pattern.
    rises = np.full(len(a), ((1 << width) - 1) ^ ((1 << edits) - 1), dtype=np.uint64)
    falls = np.zeros(len(a), dtype=np.uint64)
    lowest = np.full(len(a), edits, dtype=np.int64)  # the distance in the band's last row
    result = np.where(n_b == 0, n_a, -1)
    for j in range(text.shape[1]):
        equal = np.zeros(len(a), dtype=np.uint64)
        for t in range(width):
            equal |= (pattern[:, j + t] == text[:, j]).astype(np.uint64) << np.uint64(t)
        free = ((((equal & rises) + rises) ^ rises) | equal | falls) & mask  # steps along the diagonal that cost nothing
        right_up = falls | (~(free | rises) & mask)
        right_down = free & rises
        lowest += (free & top) == 0
        moved = free >> one
        rises = (right_down | ~(moved | right_up)) & mask
        falls = right_up & moved
        last = np.flatnonzero(n_b == j + 1)
        if len(last):
            # Climb from the band's last row to the end of the pattern.
            distance = lowest[last]
            for t in range(width - 1):
                step = (rises[last] >> np.uint64(t) & one).astype(np.int64) - (falls[last] >> np.uint64(t) & one).astype(np.int64)
                distance = distance - np.where(t >= n_a[last] - n_b[last] + edits, step, 0)
            result[last] = distance
    return (np.abs(n_a - n_b) <= edits) & (result <= edits)


def _in_common(x: np.ndarray, y: np.ndarray, in_x: np.ndarray, in_y: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many codes are equal from each pair of places on, up to ``most``; ``step`` is 1 or, to go backwards, -1."""
    i = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most)
    differ = np.flatnonzero(x[np.repeat(in_x, most) + step * i] != y[np.repeat(in_y, most) + step * i])
    common = most.copy()
    np.minimum.at(common, np.repeat(np.arange(len(most)), most)[differ], i[differ])
    return common


def _close(a: list[np.ndarray], b: list[np.ndarray], edits: int) -> np.ndarray:
    """As :func:`within_edits`, a bounded number of codes at a time.

    The beginning and the end that two lines share add nothing to their
    distance, and what is left of most close ones is no longer than ``edits``.
    """
    close = np.zeros(len(a), dtype=bool)
    n_a, n_b = (np.array([len(x) for x in side], dtype=np.int64) for side in (a, b))
    shorter = np.minimum(n_a, n_b)
    alike = np.flatnonzero(np.abs(n_a - n_b) <= edits)
    first, last = np.zeros_like(n_a), np.zeros_like(n_a)
    turns = np.cumsum(shorter[alike]) // COMPARED
    for some in np.split(alike, np.flatnonzero(np.diff(turns)) + 1) if len(alike) else []:
        x, y = (np.concatenate([side[i] for i in some]) for side in (a, b))
        end_x, end_y = np.cumsum(n_a[some]), np.cumsum(n_b[some])
        first[some] = _in_common(x, y, end_x - n_a[some], end_y - n_b[some], shorter[some], 1)
        last[some] = _in_common(x, y, end_x - 1, end_y - 1, shorter[some] - first[some], -1)
    size = np.maximum(n_a, n_b) - first - last
    close[alike] = size[alike] <= edits
    order = alike[~close[alike] & (shorter > first + last)[alike]]
    order = order[np.argsort(size[order], kind="stable")]
    while len(order):
        n = min(len(order), max(1, COMPARED // int(size[order[-1]] + 1)))
        some, order = order[-n:], order[:-n]
        close[some] = within_edits(*([side[i][first[i] : len(side[i]) - last[i]] for i in some] for side in (a, b)), edits)
    return close


def same_lines(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """For each pair of lines whether they differ in ``edits`` characters at most, or in as many words as their length allows."""
    codes = [[np.frombuffer(line.encode("utf-32-le"), dtype=np.uint32) for line in side] for side in (a, b)]
    close = _close(*codes, edits)
    left = np.flatnonzero(~close)
    numbers: dict[str, int] = {}
    words = [
        [np.array([numbers.setdefault(w, len(numbers)) for w in side[i].translate(_TO_SPACE).split(" ") if w], dtype=np.int64) for i in left]
        for side in (a, b)
    ]
    allowed = np.array([word_edits(min(len(x), len(y))) for x, y in zip(*words)], dtype=np.int64)
    for n in range(1, allowed.max(initial=0) + 1):
        some = np.flatnonzero(allowed == n)
        close[left[some]] = _close([words[0][i] for i in some], [words[1][i] for i in some], n)
    return close


def _sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of sketches as rows of 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), SKETCH_BITS // 64)


class LineJoin:
    """The passes over the lines of ``docs`` (``id, text``) that a join needs; lines are known by their hashes."""

    def __init__(self, docs: DataFrame, edits: int):
        ship_package(docs.sparkSession)
        self.docs, self.edits = docs, edits
        # Bits of the sketches, and numbers of words, in which close lines differ at most: an edit changes three
        # words, where it splits one, and a word edit two.
        self.most = max(3 * edits, 2 * WORD_EDITS[-1][1])

    def places(self) -> DataFrame:
        """``line, doc, number`` of every line with a word."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                for first, block in blocks(batch.column(1), characters=True):
                    starts, ends, rows, numbers = _lines(block)
                    full = _has_word(block.codes, starts, ends)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(block.hashes(starts[full], ends[full]).view(np.int64)),
                            ids.take(pa.array(first + rows[full])),
                            pa.array(numbers[full].astype(np.int32)),
                        ],
                        names=["line", "doc", "number"],
                    )

        return self.docs.mapInArrow(run, "line long, doc long, number int")

    def _long_lines(self, ids: DataFrame | None):
        """A generator over the different lines of each block that are long enough for edits, and wanted."""
        marks = None if ids is None else self.docs.sparkSession.sparkContext.broadcast(wanted_filter(ids))

        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for _, block in blocks(batch.column(1), characters=True):
                    starts, ends, _, _ = _lines(block)
                    long = ends - starts >= SHORTEST
                    starts, ends = starts[long], ends[long]
                    hashes, once = np.unique(block.hashes(starts, ends).view(np.int64), return_index=True)
                    if marks is not None:
                        wanted = is_wanted(marks.value, hashes)
                        hashes, once = hashes[wanted], once[wanted]
                    yield block, starts[once], ends[once], hashes

        return lines

    def keys(self) -> DataFrame:
        """``key, id`` for the segments of each line."""
        lines, edits = self._long_lines(None), self.edits
        ends_of_classes = [least for least, _ in WORD_EDITS[1:]] + [np.inf]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, starts, ends, hashes in lines(batches):
                words = _as_words(block, starts, ends)
                by_words = [segment_keys(*words, n, low, high) for (low, n), high in zip(WORD_EDITS, ends_of_classes)]
                for key, fits in chain(segment_keys(block, starts, ends, edits, SHORTEST), *by_words):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(hashes[fits])], names=["key", "id"]
                    )

        return self.docs.mapInArrow(run, "key long, id long")

    def texts(self, ids: DataFrame) -> DataFrame:
        """``id, line, words, sketch`` for the lines in ``ids``: the text, its number of words and their parity bits."""
        lines = self._long_lines(ids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, starts, ends, hashes in lines(batches):
                block = block.spans(starts, ends)
                starts, ends = block.offsets[:-1], block.offsets[1:]
                words, first, last = _as_words(block, starts, ends)
                sketch = np.zeros((len(starts), SKETCH_BITS), dtype=np.uint8)
                for row, i, j in zip(sketch, first.tolist(), last.tolist()):
                    row[:] = np.bincount((words.codes[i:j] % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                found = [block.codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes),
                        pa.array(found, type=pa.string()),
                        pa.array((last - first).astype(np.int32)),
                        pa.array([row.tobytes() for row in np.packbits(sketch, axis=1)], type=pa.binary()),
                    ],
                    names=["id", "line", "words", "sketch"],
                )

        found = self.docs.mapInArrow(run, "id long, line string, words int, sketch binary")
        return found.join(ids, "id", "left_semi").dropDuplicates(["id"])

    def remember(self, entries: DataFrame) -> DataFrame:
        """Store the texts of all lines that share a key (rows ``key, first, id``), for the comparisons that follow."""
        ids = stored(entries.select(F.explode(F.array("first", "id")).alias("id")).distinct())
        self.known = stored(self.texts(ids))
        return entries

    def close_in_groups(self, members: DataFrame) -> DataFrame:
        """Pairs ``a, b`` that connect all parts of a group (rows ``first, id, part``) which hold the same line.

        The members are compared in tiles, first as arrays of bits. Where many pairs are left, their texts are compared here, from the most
        alike on and only while they are in different parts. So the number of
        pairs grows with that of the lines.
        """
        edits, most = self.edits, self.most

        def link(_: tuple, table: pa.Table) -> pa.Table:
            ids, part, block, words = (table.column(c).to_numpy() for c in ("id", "part", "block", "words"))
            sketch = _sketches(table.column("sketch"))
            row, column = table.column("row")[0].as_py(), table.column("column")[0].as_py()
            a, b = np.flatnonzero(block == row), np.flatnonzero(block == column)
            differ = sum(np.bitwise_count(sketch[a, None, i] ^ sketch[None, b, i]).astype(np.uint16) for i in range(sketch.shape[1]))
            near = (differ <= most) & (np.abs(words[a, None] - words[None, b]) <= most) & (part[a, None] != part[None, b])
            if row == column:
                near = np.triu(near, 1)
            i, j = np.nonzero(near)
            if len(i) <= PAIRS_PER_LINE * len(ids):
                return pa.table({"a": np.minimum(ids[a[i]], ids[b[j]]), "b": np.maximum(ids[a[i]], ids[b[j]])})
            order = np.argsort(differ[i, j], kind="stable")
            i, j = a[i[order]], b[j[order]]
            lines, part = table.column("line"), part.copy()
            links = []
            while len(i):
                now = slice(0, 2 * len(ids))
                texts = (lines.take(pa.array(side[now])).to_pylist() for side in (i, j))
                for x, y in np.column_stack([i[now], j[now]])[same_lines(*texts, edits)].tolist():
                    if part[x] != part[y]:
                        part[part == part[y]] = part[x]
                        links.append((min(ids[x], ids[y]), max(ids[x], ids[y])))
                i, j = i[now.stop :], j[now.stop :]
                apart = part[i] != part[j]
                i, j = i[apart], j[apart]
            found = np.array(links, dtype=np.int64).reshape(-1, 2)
            return pa.table({"a": found[:, 0], "b": found[:, 1]})

        tiles = in_tiles(members.join(self.known, "id"), ["first"], BLOCK_ROWS)
        return tiles.groupBy("first", "row", "column").applyInArrow(link, "a long, b long")

    def compare(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of lines within the allowed edits, of characters or of words."""
        edits, most = self.edits, self.most

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                differ = np.bitwise_count(_sketches(batch.column("sketch_a")) ^ _sketches(batch.column("sketch_b"))).sum(axis=1)
                words = batch.column("words_a").to_numpy() - batch.column("words_b").to_numpy()
                batch = batch.filter(pa.array((differ <= most) & (np.abs(words) <= most)))
                close = same_lines(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist(), edits)
                yield batch.select(["a", "b"]).filter(pa.array(close))

        left, right = (
            self.known.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("line", "words", "sketch")])
            for side in ("a", "b")
        )
        return pairs.join(left, "a").join(right, "b").mapInArrow(run, "a long, b long")


def _blank(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def _has_word(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which lines hold more than white space; most show it by their first character."""
    full = ends > starts
    full[full] = ~_blank(codes[starts[full]])
    for i in np.flatnonzero(~full & (ends > starts)).tolist():
        full[i] = not _blank(codes[starts[i] : ends[i]]).all()
    return full


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``doc, repeated``: the numbers (from 0) of each document's lines that repeat an earlier one.

    ``docs`` has ``id, text``. Lines are the same if they are equal or linked by
    steps of ``edits`` edits at most, or of as many words as ``WORD_EDITS``
    allows for their length; lines under ``SHORTEST`` characters have to be
    equal. The first place, by document id and line number, is not
    repeated, and lines without a word never are.
    """
    join = LineJoin(docs, edits)
    places = stored(join.places())
    links = link_groups(join.keys(), join.compare, prepare=join.remember, candidates=join.close_in_groups)
    roots = components(links).withColumnRenamed("id", "member")
    place = F.struct("doc", "number")
    same = places.join(roots, F.col("line") == F.col("member"), "left").select(
        F.coalesce("root", "line").alias("line"), "doc", "number"
    )
    first = (
        same.groupBy("line")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select(F.col("line").alias("of"), "first")
    )
    return (
        same.join(first, F.col("line") == F.col("of"))
        .filter(place != F.col("first"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("number")).alias("repeated"))
    )


def deduplicate_lines(docs: DataFrame, edits: int = MAX_EDITS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of any document, and their numbers as ``repeated_lines``.

    All other columns stay as they are, but for one that is already named
    ``repeated_lines``, which the new one replaces. Null texts stay null, empty texts
    empty; a text whose lines are all repeated becomes empty. Ids identify
    documents: rows with equal ids lose the same lines. Rows without an id
    keep their text. An empty table gives no rows.
    """
    found = repeated_lines(
        docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null"), edits
    )
    joined = docs.join(found.select(F.col("doc").alias("_doc"), F.col("repeated").alias("_repeated")), F.col(doc_id) == F.col("_doc"), "left")
    # The text is split once: its lines are the only element of an outer array.
    shorter = F.transform(
        F.array(F.split(F.col(text), "\n")),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated")), lambda i: F.get(lines, i)), "\n"
        ),
    )[0]
    return joined.select(
        *[F.when(F.col("_repeated").isNull(), F.col(c)).otherwise(shorter).alias(c) if c == text else F.col(c) for c in docs.columns if c != "repeated_lines"],
        F.coalesce("_repeated", F.array().cast("array<int>")).alias("repeated_lines"),
    )
