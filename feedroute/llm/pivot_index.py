"""Near-duplicate vectors, found through an index of reference points.

A vector is described by its nearest pivots, a few of the vectors themselves.
Similar vectors have most of these in common, so each pivot keeps an inverted
list of the vectors near it, and two vectors of a list that share enough
pivots are compared exactly. A list that many vectors share is cut into
blocks, and each pair of blocks is a task of its own. Links leave a task as
counts and as stars around the smallest id, never as all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedroute.llm.linking import components, in_tiles, smallest_reachable, stored
from feedroute.session import ship_package

# Nearest pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST = 6
SHARED = 2
# The index is fitted on so many vectors at most; it holds all vectors whatever their number.
MAX_PIVOTS = 4096
# Pivots more similar than this say the same about a vector, so only one of them stays.
SAME_PIVOT = 0.8
# Vectors of an inverted list that are compared in one task with each other, or with so many others.
BLOCK_ROWS = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaling by the largest component first keeps squares from overflowing or vanishing.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def choose_pivots(points: DataFrame, limit: int, seed: int = 7) -> dict[int, np.ndarray]:
    """Up to ``limit`` vectors of ``points`` (``id, vector, dims``) that differ from each other, by length.

    They are a sample by a hash of the id, so a rerun chooses the same.
    """
    sample = points.select("dims", "vector").orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(limit).collect()
    chosen = {}
    for dims in {row["dims"] for row in sample}:
        vectors = _unit(np.array([row["vector"] for row in sample if row["dims"] == dims]))
        near = vectors @ vectors.T > SAME_PIVOT
        free = np.ones(len(vectors), dtype=bool)
        for i in range(len(vectors)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        chosen[dims] = vectors[free]
    return chosen


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray | None) -> np.ndarray:
    """The numbers of the nearest pivots of each unit vector, in ascending order.

    With too few pivots to choose from, all vectors get the same numbers and
    are all compared.
    """
    if pivots is None or len(pivots) <= NEAREST:
        return np.tile(np.arange(NEAREST, dtype=np.int16), (len(vectors), 1))
    near = np.argpartition(-(vectors @ pivots.T), NEAREST - 1, axis=1)[:, :NEAREST]
    return np.sort(near, axis=1).astype(np.int16)


def linked_in_list(
    pivot: int, near_a: np.ndarray, near_b: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float
) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` (rows, columns) to link, seen from the list of one pivot.

    Vectors are compared if they share enough pivots, and only in the list of
    the first pivot they share, so that each link is found once.
    """
    shared = np.zeros((len(a), len(b)), dtype=np.uint8)
    earlier = np.zeros((len(a), len(b)), dtype=bool)
    for i in range(NEAREST):
        for j in range(NEAREST):
            same = near_a[:, i, None] == near_b[None, :, j]
            shared += same
            earlier |= same & (near_a[:, i, None] < pivot)
    candidates = (shared >= SHARED) & ~earlier
    rows, columns = np.flatnonzero(candidates.any(axis=1)), np.flatnonzero(candidates.any(axis=0))
    linked = np.zeros_like(candidates)
    if len(rows):
        linked[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= threshold
    return linked & candidates


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    pivots: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors with equal labels are linked if their cosine is ``threshold`` or
    more; ``n_links`` counts the others that a vector is linked with,
    ``component_id`` is the smallest id that links lead to, its own included,
    and ``kept`` marks the one vector of each component with that id. No pair
    below the threshold is linked; a few above it may be missed where two
    vectors share too few of their nearest pivots. The number of ``pivots``
    defaults to the square root of the number of vectors.

    Vectors that are null, empty or zero, or hold a null or a value that is not
    finite, link with nothing, and neither do those without a label or of
    another length. Rows with equal ids are one vector and should hold equal
    ones; a row without an id has no component and is kept. An empty table
    gives no rows. Other columns of the table play no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    points = rows.filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    ).withColumn("dims", F.size("vector"))
    limit = min(MAX_PIVOTS, pivots or max(64, math.isqrt(points.count())))
    shared = spark.sparkContext.broadcast(choose_pivots(points, limit))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for width in np.unique(dims).tolist():
                some = batch.filter(pa.array(dims == width))
                near = nearest_pivots(_unit(_matrix(some.column("vector"), width)), shared.value.get(width))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), NEAREST).cast(pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([*some.columns, lists], names=[*some.schema.names, "near"])

    described = points.mapInArrow(describe, T.StructType([*points.schema.fields, T.StructField("near", T.ArrayType(T.ShortType()))]))
    # Two vectors that share so many pivots have the first of these among all but the last few of each.
    entries = described.withColumn("pivot", F.explode(F.slice("near", 1, NEAREST - SHARED + 1)))
    keys = ["label", "dims", "pivot"]
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        width, pivot, row, column = (value.as_py() for value in key[1:])
        ids, once = np.unique(table.column("id").to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        unit, near = _unit(_matrix(table.column("vector"), width)), _matrix(table.column("near"), NEAREST)
        blocks = table.column("block").to_numpy()
        a, b = np.flatnonzero(blocks == row), np.flatnonzero(blocks == column)
        linked = linked_in_list(pivot, near[a], near[b], unit[a], unit[b], threshold)
        if row == column:
            linked = np.triu(linked, 1)
        i, j = np.nonzero(linked)
        left, right = a[i], b[j]
        counts = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
        found = np.flatnonzero(counts)
        root = smallest_reachable(left, right, len(ids))
        return pa.table({"id": ids[found], "root": ids[root[found]], "n": counts[found].astype(np.int64)})

    links = stored(
        in_tiles(entries.select(*keys, "id", "near", "vector"), keys, block_rows)
        .groupBy(*keys, "row", "column")
        .applyInArrow(compare, "id long, root long, n long")
    )
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links")).withColumnRenamed("id", "counted")
    roots = components(links.select(F.col("root").alias("a"), F.col("id").alias("b"))).withColumnRenamed("id", "member")
    found = counts.join(roots, F.col("counted") == F.col("member"))
    component = F.coalesce("root", "id")
    return rows.select("id").join(found, F.col("id") == F.col("counted"), "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
