"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, text: str = "text") -> DataFrame:
    """``label, text, weight`` of at most ``per_label`` documents of each label.

    ``labels`` has ``doc_id, label``; rows with a null in either are left out.
    The sample is in the order of a hash of the id, so every run draws the
    same one. Each row's ``weight`` is the number of labelled documents that it
    stands for, so the real shares of the labels are not lost where the bound
    cuts them. Only the drawn ids, which the bound limits, are broadcast; the
    texts are read once and kept in the checkpoint folder.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).select("doc_id", "label")
    sizes = known.groupBy("label").agg(F.count("*")).collect()
    drawn = [
        known.filter(F.col("label") == F.lit(c))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_label)
        .withColumn("weight", F.lit(max(1.0, n / per_label)))
        for c, n in sorted(sizes)
    ]
    if not drawn:
        return docs.select(F.lit(None).alias("label"), F.col(text).alias("text"), F.lit(1.0).alias("weight")).limit(0)
    ids = reduce(DataFrame.union, drawn).withColumnRenamed("doc_id", "_drawn")
    return (
        docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"))
        .join(F.broadcast(ids), F.col("doc_id") == F.col("_drawn"))
        .select("label", "text", "weight")
        .checkpoint()
    )
