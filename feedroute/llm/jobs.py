"""The operators applied to stored tables: each job takes ``(spark, folder)`` and returns its full result.

``folder`` holds the tables as ``<name>.parquet``. Jobs that learn from labels
learn from a fixed part of the documents, chosen by a checksum of the id, and
mark the rest as ``held_out`` so that their accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.llm import bpe, infilling, language_id, line_dedup, pivot_index, quality_model, resampling, surrogates, toxicity
from feedroute.llm.mixing import mix_sources
from feedroute.llm.near_duplicates import near_duplicates
from feedroute.llm.quality_rules import apply_rules
from feedroute.llm.sampling import labelled_texts
from feedroute.llm.vector_search import top_k
from feedroute.session import checkpoint_root
from feedroute.sources.tables import parquet_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(parquet_path(folder, name))


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: a checksum of its id, so every run and every table agrees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix of one and a half times the corpus takes, and how often."""
    mixed = mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text; learned from three quarters of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    known = labels.filter(_fold("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    return quality_model.classify_quality(docs, known).select(
        "doc_id",
        (_fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat an earlier line up to a few edits, and which lines those were."""
    return line_dedup.deduplicate_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes decoded from them.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment's
    ``TOKENIZER_DIR``. The digests let two encodings of a corpus be compared
    without storing the ids.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.col("token_ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(spark, ranks)(ids), 256).alias("decoded_sha256"),
    )


def replace_personal_data(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return near_duplicates(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and its toxic passages; learned from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    known = labels.filter(_fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(labelled_texts(docs, known, toxicity.SAMPLE_PER_LABEL))
    return toxicity.find_passages(docs, model).select(
        "doc_id",
        (_fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "passages",
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it.

    The base rule (under 50 words, or over half of the words in repeated
    phrases) is reported by itself, as many reports only need that.
    """
    judged = apply_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "broken_rules",
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; learned from four fifths of those whose language is given."""
    docs = _table(spark, folder, "documents")
    known = docs.filter(_fold("doc_id", 5) != 0).select("doc_id", F.col("lang").alias("label"))
    model = language_id.fit_languages(labelled_texts(docs, known, language_id.SAMPLE_PER_LANGUAGE))
    return language_id.identify(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each vector has under its own label, and the component they form."""
    return pivot_index.link_similar_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of it and of the text restored from it."""
    examples = infilling.fill_in_middle(_table(spark, folder, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def resample_to_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the twentieth drawn by it."""
    docs, target = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return resampling.resample_to_target(docs, target, percent=5)
