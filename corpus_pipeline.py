"""From raw documents to an encoded training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept. Every row is a document of its own, also where its id is null or
repeated. Between stages the documents are written as Parquet under the
session's checkpoint folder, so a lost executor never sets a run back by more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.llm import bpe, line_dedup
from feedroute.llm.linking import stored
from feedroute.llm.mixing import mix_sources
from feedroute.llm.near_duplicates import near_duplicates
from feedroute.llm.quality_model import classify_quality
from feedroute.session import checkpoint_root, work_dir
from feedroute.sources.tables import parquet_path

# Documents less likely than this to be good text are rejected.
MIN_QUALITY = 0.5


def _stored(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row`` in their order; stored, so that every later read finds the same numbers."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row`` that every later read finds again.

    Rows of Parquet files are known by their places in the files, so their
    texts are not stored once more. Any other documents are.
    """
    try:
        placed = docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return _stored(docs)
    unique = placed.groupBy("_row").count().filter("count > 1").isEmpty()
    return placed if unique else _stored(docs)


def _in_order(docs: DataFrame) -> DataFrame:
    """The documents by id, those without one last; the texts' hashes spread equal ids over several tasks."""
    return _stored(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject what a classifier, learned from the labelled documents, takes for low-quality text."""
    checkpoint_root(spark)
    labels = spark.read.parquet(parquet_path(folder, "labels")).select("doc_id", F.col("quality").alias("label"))
    rows = _numbered(docs)
    known = rows.select("doc_id", "_row").join(labels, "doc_id").select(F.col("_row").alias("doc_id"), "label")
    scores = classify_quality(rows.select(F.col("_row").alias("doc_id"), "text"), known)
    good = scores.filter(F.col("score") >= MIN_QUALITY).select(F.col("doc_id").alias("_row"))
    return rows.join(good, "_row", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one; a document that had nothing else is a copy and goes."""
    checkpoint_root(spark)
    shorter = line_dedup.deduplicate_lines(_in_order(docs), doc_id="_row")
    kept = shorter.filter((F.size("repeated_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(F.size("repeated_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    checkpoint_root(spark)
    rows = _in_order(docs)
    first = near_duplicates(rows, doc_id="_row").filter("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares of the mix."""
    checkpoint_root(spark)
    rows = _numbered(docs)
    # The sample goes by a hash of the id; without one, the text stands in.
    named = rows.withColumn("_id", F.coalesce("doc_id", F.xxhash64("text")))
    mixed = mix_sources(named, doc_id="_id", row="_row")
    copies = mixed.filter("copies > 0").select("_row", F.col("copies").cast("int").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "text"), ranks)
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``; returns what the last one makes."""
    work = work_dir(spark, "corpus")
    docs = spark.read.parquet(parquet_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
