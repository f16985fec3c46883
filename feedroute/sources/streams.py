"""Streaming sources: message tables read as unbounded streams.

A folder that files keep landing in is read with Spark's file source under a
declared schema; the read position lives in the query's checkpoint, so a
restarted query resumes where it stopped. On a cluster the same operators
take a Kafka or other streaming DataFrame instead, as long as it has the
declared columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedroute.paths import FileSystem
from feedroute.sources.schemas import MESSAGE_SCHEMA
from feedroute.sources.tables import TEXT_FORMATS, check_each_file, data_files, parquet_path, strict_options

# Column naming the file each streamed row came from, when a stream tracks files.
SOURCE_FILE = "_source_file"

# Files per micro-batch when streaming a stored table: bounds each batch (about
# 128 GB of 128 MB files) however large the table is.
DEFAULT_FILES_PER_TRIGGER = 1000


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = MESSAGE_SCHEMA,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    check: bool = True,
    track_files: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the files of ``folder`` (optionally only names matching ``file_glob``).

    Files already present that carry a schema are each checked against ``schema`` before
    the stream is defined, and text that does not fit it stops the stream when
    it is read. ``options`` go to the reader of ``fmt``. With ``track_files``
    each row also carries the path of its file in ``_source_file``, so that each micro-batch's files can be
    checked one by one before the batch is used (:func:`check_batch_files`);
    then any file with other columns or types stops the job instead of being
    read with guessed or missing values.
    """
    options = dict(options or {}) | ({"pathGlobFilter": file_glob} if file_glob else {})
    if check:
        options = strict_options(fmt, options)
        if fmt.lower() not in TEXT_FORMATS:
            check_each_file(data_files(spark, folder, options), schema, fmt)
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(folder)
    if track_files:
        stream = stream.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    return stream


def check_batch_files(batch: DataFrame, schema: T.StructType, fmt: str = "parquet") -> int:
    """Fail unless every file that fed this micro-batch has the declared columns and types; returns their number.

    Only the batch's own files are checked, so the cost follows the batch, not
    the whole folder. Keep the batch (``persist``) to read its source only once.
    """
    return check_each_file(batch.select(SOURCE_FILE).distinct(), schema, fmt)


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    track_files: bool = False,
) -> DataFrame:
    """Stream the table stored as ``<folder>/<table>.parquet``: a folder of part files or one file.

    Each micro-batch takes at most ``max_files_per_trigger`` files, so even a
    first run over a large table proceeds in bounded batches.
    """
    path = parquet_path(folder, table)
    if FileSystem(spark, path).is_dir(path):
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger, track_files=track_files)
    return file_stream(
        spark, folder, schema, f"{table}.parquet", max_files_per_trigger=max_files_per_trigger, track_files=track_files
    )


def message_bodies(messages: DataFrame) -> DataFrame:
    """Only the id and body of each message; attributes and timestamps are not used."""
    return messages.select("message_id", "payload")
