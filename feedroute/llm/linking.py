"""Finding all similar pairs that share a key, without forming all pairs of a group.

A similarity join gives every item some keys, so that similar items share at
least one. Most keys are held by one item, but a key can also be held by a
third of all items: copies of each other, or strangers with a passage in
common. :func:`link_groups` first compares each item of a group only with the
group's smallest, which settles groups of copies in linear time. Groups that
are still in several parts become pairs while they are small. The members of
large ones are compared in tiles, where a cheap test rules most pairs out
before they become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedroute.session import ship_package, work_dir

# Groups of up to so many items become pairs in Spark; larger ones are compared in tiles.
SMALL_GROUP = 8
# Size of the filter that marks wanted ids, in 64-bit words.
FILTER_WORDS = 1 << 16
# Links that a task joins up at once.
LINKS_AT_ONCE = 1 << 20


def smallest_reachable(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For items 0 to n - 1 linked by ``left, right``: the smallest item that links lead to."""
    root = np.arange(n)
    while not np.array_equal(a := root[left], b := root[right]):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, further := root[root]):
            root = further
    return root


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer and shorter links ``u, v`` between the same items, from a bounded number of links at a time."""
    waiting, n = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append([column.to_numpy() for column in batch.columns])
            n += len(batch)
        if waiting and (batch is None or n >= LINKS_AT_ONCE):
            u, v = (np.concatenate(column) for column in zip(*waiting))
            ids, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
            root = smallest_reachable(ends[: len(u)], ends[len(u) :], len(ids))
            others = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[others]), pa.array(ids[root[others]])], names=["u", "v"])
            waiting, n = [], 0


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every item in ``links`` (``a, b``): the smallest id that its links lead to.

    Each task first joins up the links it reads, which settles most components.
    Then each round connects the neighbours of an item to the smallest one among
    them, first the larger neighbours, then the smaller ones. That shortens
    chains quickly and turns each component into a star around its smallest
    id. Sums by item are taken before rows are shuffled, and joins leave the
    handling of hubs to Spark.
    """
    ship_package(links.sparkSession)

    def to_smallest(edges: DataFrame) -> DataFrame:
        """Edges ``(u, v)`` become ``(v, smallest neighbour of u)``, the smallest being u itself at most."""
        smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
        return edges.join(smallest, F.col("u") == F.col("of")).select("u", "v", "m")

    def both(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
        """An edge ``(u, v)`` for each of the ``pairs`` of columns."""
        return edges.select(F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs])))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    # Stored rows are read by few tasks if they are few.
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v"))
    edges = stored(edges.mapInArrow(_join_up, edges.schema))
    before, now = None, state(edges)
    while now != before:
        larger = to_smallest(both(edges, ("u", "v"), ("v", "u"))).filter("v > u")
        near = to_smallest(larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        edges = stored(both(near, ("v", "m"), ("u", "m")).filter("u != v").distinct())
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
    )


def wanted_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the column ``id``: a quick test before work on a row.

    It never misses a wanted id; the more are wanted, the more others pass
    too, so results must still be joined with the ids.
    """
    bits = F.pmod(F.col("id"), F.lit(FILTER_WORDS * 64))
    words = (
        ids.select((bits / 64).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bits % 64).cast("int")).alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    marks = np.zeros(FILTER_WORDS, dtype=np.int64)
    marks[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return np.unpackbits(marks.view(np.uint8), bitorder="little").astype(bool)


def is_wanted(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``ids`` the bitmap marks."""
    return marks[np.mod(ids, len(marks))]


def with_wanted(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in ``ids.id``; all but a few others are dropped before rows are shuffled."""
    marks = rows.sparkSession.sparkContext.broadcast(wanted_filter(ids))
    place = rows.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_wanted(marks.value, batch.column(place).to_numpy())))

    return rows.mapInArrow(run, rows.schema).join(ids.withColumnRenamed("id", column), column, "left_semi")


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder as a table and read back; takes less room than a checkpoint."""
    path = work_dir(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_tiles(rows: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """The ``rows`` of each group, dealt to tiles so that any two of a group meet in exactly one of them.

    ``keys`` name a group and ``id`` spreads its rows over blocks of about
    ``block_rows``. Each pair of blocks is a tile (``row, column``), and
    ``block`` tells which of the two a row belongs to; in a tile of one block
    only pairs within it count. Most groups are a single tile.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") > block_rows)
    large = stored(sizes.select(*keys, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    placed = rows.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = placed.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(
        *rows.columns, "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column")
    )


def link_groups(
    entries: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame],
    candidates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Links ``a, b`` that connect all items which share a key and are similar.

    ``entries`` has a row ``key, id`` for each key of each item. ``prepare``
    gets those whose key several items hold, with the group's ``first`` item
    and its size ``n``, and returns the ones to go on with. ``compare`` takes
    distinct pairs ``a, b`` and returns the similar ones. ``candidates`` gets
    the members of large groups as ``first, id, part``, where parts are not yet
    linked with each other, and returns pairs of different parts that may be
    similar, enough to connect all parts that are. Not every similar pair is returned, but each is connected
    through returned ones.
    """
    group = Window.partitionBy("key")
    grouped = entries.withColumns({"first": F.min("id").over(group), "n": F.count("*").over(group)})
    stars = prepare(stored(grouped.filter(F.col("first") != F.col("id")))).select("key", "id", "first")
    pairs = stored(stars.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    links = stored(compare(pairs))
    failed = stored(pairs.join(links, ["a", "b"], "left_anti"))
    if failed.isEmpty():
        return links
    split = (
        with_wanted(stars, "id", failed.select(F.col("b").alias("id")).distinct())
        .join(failed, (F.col("first") == F.col("a")) & (F.col("id") == F.col("b")), "left_semi")
        .select(F.col("key").alias("id"))
        .distinct()
    )
    members = with_wanted(stars, "key", stored(split))
    roots = components(links).withColumnRenamed("id", "member")
    parts = stored(
        members.join(roots, F.col("id") == F.col("member"), "left").select(
            "key", "id", "first", F.coalesce("root", "id").alias("part")
        )
    )
    # Groups in one part are settled, and so are pairs that were compared with each other.
    counts = stored(
        parts.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
        .filter("low != high")
        .select("key", "n")
    )
    left = parts.join(counts.filter(F.col("n") <= SMALL_GROUP), "key").select("key", F.col("id").alias("a"), F.col("part").alias("part_a"))
    right = parts.select("key", F.col("id").alias("b"), F.col("part").alias("part_b"))
    rest = left.join(right, "key").filter("a < b and part_a != part_b").select("a", "b")
    large = parts.join(counts.filter(F.col("n") > SMALL_GROUP), "key", "left_semi").select("first", "id", "part").distinct()
    return links.union(stored(compare(stored(rest.union(candidates(stored(large))).distinct()))))
