"""Running a streaming query into files and reading the result back.

The file sink commits each micro-batch through its own metadata log, so a
reader of the output folder sees every committed row exactly once, even after
a restart from the checkpoint. Nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedroute.operators.dimension import Lookup
from feedroute.paths import FileSystem
from feedroute.sources.streams import SOURCE_FILE, check_batch_files

AVAILABLE_NOW = {"availableNow": True}


def start_to_files(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending ``stream`` to files in ``out_dir`` with its checkpoint in ``checkpoint_dir``."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(out_dir)


def await_done(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_to_files(
    stream: DataFrame,
    work: str,
    fmt: str = "parquet",
    source_schema: T.StructType | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Consume everything ``stream`` has now into ``<work>/out`` and return what was committed.

    If the stream tracks its source files and ``source_schema`` is given,
    each micro-batch's files are checked against it before the batch is
    written, so a file with other columns or types stops the job whenever it
    arrives. ``transform`` is applied to each micro-batch as a table, for steps
    that have to look at the rows first. In both cases each batch is written to
    its own folder, replaced if the batch is replayed, which keeps the output
    exactly-once.
    """
    out_dir, checkpoint_dir = f"{work}/out", f"{work}/checkpoint"
    spark = stream.sparkSession
    check = source_schema is not None and SOURCE_FILE in stream.columns
    if not check and transform is None:
        await_done(start_to_files(stream, out_dir, checkpoint_dir, fmt=fmt))
        return spark.read.format(fmt).schema(stream.schema).load(out_dir)

    def result(batch: DataFrame) -> DataFrame:
        rows = batch.drop(SOURCE_FILE) if check else batch
        return rows if transform is None else transform(rows)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read once for the check and the output
        try:
            if check:
                check_batch_files(kept, source_schema)
            result(kept).write.mode("overwrite").format(fmt).save(f"{out_dir}/batch_id={batch_id}")
        finally:
            kept.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    await_done(query)
    out_schema = result(spark.createDataFrame([], stream.schema)).schema
    if not FileSystem(spark, out_dir).exists(out_dir):
        return spark.createDataFrame([], out_schema)
    return spark.read.format(fmt).schema(out_schema).load(out_dir).select(*out_schema.fieldNames())


def run_with_lookup(stream: DataFrame, table: Lookup, step: Callable[[DataFrame], DataFrame], work: str) -> DataFrame:
    """As :func:`run_to_files`, for a ``step`` that looks rows up in ``table``.

    A lookup that fits is broadcast once in the stream's own plan. A bigger one
    is joined within each micro-batch, where the keys that many rows share can
    be found and spread over several tasks.
    """
    if table.broadcastable:
        return run_to_files(step(stream), work)
    return run_to_files(stream, work, transform=step)
