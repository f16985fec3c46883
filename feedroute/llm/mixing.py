"""Mixing sources of a corpus to target weights.

The mix holds a set share of all words, dealt to the sources by weight. No
source may repeat more than ``max_epochs`` times: one that would is held at
that limit and its excess goes to the others by weight, until none is above.
Within a source every document is taken the whole number of epochs, and the
remaining fraction of an epoch is a seeded sample of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# Documents per bucket of the seeded order, on average.
BUCKET_ROWS = 20_000


def word_count(text: Column | str) -> Column:
    """Number of words of a text, separated by ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float
) -> DataFrame:
    """``source, source_size, target`` from one row of ``source, source_size`` per source.

    Sources in order of their names (nulls last) get the ``weights`` in turn.
    Sources reach their limit in order of limit by weight, so with the ones
    before a source held at their limits, the rest of the mix by weight tells
    whether it reaches its own. Window sums over the sources (one row each)
    find the last one that does; everything stays in Spark.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(names) - 1) % len(weights) + 1).cast("int"))
    caps = sizes.select(
        "source", "source_size", weight.alias("weight"), (F.lit(float(max_epochs)) * F.col("source_size")).alias("cap")
    ).withColumn("total", F.sum("source_size").over(whole) * F.lit(float(share)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    filled = caps.withColumn(
        "level",
        (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after),
    ).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    # The first source that stays below its limit has the highest level of those that do, and its level holds for all.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return filled.select(
        "source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the document's number of words, ``target`` the words wanted of
    its source and ``taken`` the words that the mix takes of it (size times
    copies, 0 if it is left out). Each source's taken words differ from the
    target by less than one document. The order of the sample depends only on
    ``doc_id`` and ``seed``, so a rerun agrees.

    Null and empty texts have size 0; a null source is a source of its own;
    equal rows are taken separately, or together where their ids are equal
    too; an empty table gives no rows. If ``row`` names a column that is unique
    where ids are not, it is returned as well and tells such rows apart.
    """
    unique = [row] if row else []
    order = F.xxhash64(F.lit(seed), F.col("id"))
    sized = docs.select(
        F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"), *unique
    ).checkpoint()  # the texts are read once
    n = sized.count()
    buckets = max(1, n // BUCKET_ROWS)
    sized = sized.withColumn("order", order).withColumn("bucket", F.pmod(F.col("order"), F.lit(buckets)))

    # Sums by source and bucket tell in which bucket each source's sample ends.
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, max_epochs
    )
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs + 1e-12)).withColumn(
        "sampled", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        parts.withColumn("begin", F.coalesce(F.sum("bucket_size").over(running), F.lit(0)))
        .withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .drop("of")
    )
    # Joined by bucket as well, so that a source with most of the documents is spread over many tasks.
    rows = (
        sized.withColumnRenamed("source", "of")
        .withColumnRenamed("bucket", "part")
        .join(edges, F.col("of").eqNullSafe(F.col("source")) & (F.col("part") == F.col("bucket")))
        .drop("of", "part")
    )
    # Only in the bucket where a source's sample ends does the place of a document within it count.
    end = F.col("begin") + F.col("bucket_size")
    at_edge = (F.col("begin") < F.col("sampled")) & (end >= F.col("sampled"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "id", *unique).rowsBetween(Window.unboundedPreceding, -1)
    last = rows.filter(at_edge).withColumn(
        "extra",
        (F.col("begin") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2 <= F.col("sampled")).cast("long"),
    )
    other = rows.filter(~at_edge).withColumn("extra", (end < F.col("sampled")).cast("long"))
    copies = F.col("whole") + F.col("extra")
    return last.unionByName(other).select(
        F.col("id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        *unique,
    )
