"""Exact top-k search by inner product, in tiles.

Queries and candidates are dealt into shards of bounded size. Each pair of a
query shard and a candidate shard is one tile: a single matrix product in one
task, which keeps only the k best candidates of every query. The short lists
are merged in levels, a few shards at a time, until one list per query is left.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedroute.session import ship_package

# Rows per shard on average; a tile holds one shard of queries and one of candidates.
SHARD_ROWS = 4096
# Shards whose lists are merged at once.
FAN_IN = 16
# Sums below this are exact in double precision.
EXACT = float(1 << 53)

_HITS = "query_id long, shard int, vec_id long, score long"


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; in double precision while that is exact, else in 64-bit integers."""
    bound = np.abs(queries).max(initial=0.0) * np.abs(vectors).max(initial=0.0) * queries.shape[1]
    if bound < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def tile_top(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query in one tile, ties to the smaller id; never the query itself."""
    candidates = candidates.sort_values("id", kind="stable")
    ids = candidates["id"].to_numpy()
    scores = _products(np.stack(queries["vector"]), np.stack(candidates["vector"]))
    found = []
    for query, row in zip(queries["id"].to_numpy(), scores):
        other = np.flatnonzero(ids != query)
        row = row[other]
        if len(row) > k:
            kth = np.partition(row, len(row) - k)[len(row) - k]
            above = np.flatnonzero(row > kth)
            best = np.concatenate([above, np.flatnonzero(row == kth)[: k - len(above)]])
        else:
            best = np.arange(len(row))
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[other[best]], "score": row[best]}))
    return pd.concat(found, ignore_index=True)


def quantised(vectors: DataFrame, scale: float, vec_id: str, vector: str) -> DataFrame:
    """``id, vector, dims`` with components ``floor(scale * x)``, of vectors that are whole and finite."""
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return vectors.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(vec_id).cast("long").alias("id"), parts.alias("vector"), F.size(F.col(vector)).alias("dims")
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product with each query: ``query_id, rank, vec_id, score``.

    ``queries`` has the columns of ``vectors``. Components become
    ``floor(scale * x)``. Ties go to the smaller id, and a vector is never its
    own neighbour. Vectors that are null, or hold a null or a value that is
    not finite, take no part; vectors of another length than the query's are
    not compared with it. Fewer than k candidates are all returned; empty
    tables give no rows. Rows with equal ids are one vector.
    """
    ship_package(vectors.sparkSession)
    points = quantised(vectors, scale, vec_id, vector).dropDuplicates(["id"])
    asked = quantised(queries, scale, vec_id, vector).dropDuplicates(["id"])
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    query_shards = max(1, math.ceil(queries.count() / shard_rows))

    def shard(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every tile needs its queries and its candidates: each row goes to the tiles of its shard.
    left = asked.withColumn("block", shard(query_shards)).withColumn("shard", every(shards))
    right = points.withColumn("shard", shard(shards)).withColumn("block", every(query_shards))

    def tile(key: tuple, q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "shard": [], "vec_id": [], "score": []})
        return tile_top(q, c, k).assign(shard=key[1])[["query_id", "shard", "vec_id", "score"]]

    keys = ["block", "shard", "dims"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(tile, _HITS)
    best = [F.col("score").desc(), F.col("vec_id")]
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        hits = hits.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        place = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*best))
        hits = hits.withColumn("rank", place).filter(F.col("rank") <= k).drop("rank")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return hits.select("query_id", place.alias("rank"), "vec_id", "score")
