"""Adding messages to the archive of stored marks, each of them once.

What is missing is found by comparing ids with the archive itself. So a
message that was delivered several times, or a run that is repeated after a
failure, whole or in part, adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.functions.parsing import parse_mark
from feedroute.operators.sinks import append_to_existing, check_target
from feedroute.sources.schemas import ARCHIVE_SCHEMA


def archive_rows(messages: DataFrame) -> DataFrame:
    """One archive row per message id: ``archive_id, device_id, recorded_ts, mark``.

    The delivery that was received first counts; ties go to the smallest
    publish time, device and mark, with nulls last. Bodies that are no mark
    give a null mark. Messages without an id can't be told from copies and are
    left out.
    """
    ranked = [c for name in ("receive_ts", "publish_ts", "device_id", "mark") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    marks = messages.filter("message_id is not null").withColumn("mark", parse_mark("payload"))
    firsts = marks.groupBy("message_id").agg(F.min(F.struct(*ranked)).alias("first"))
    return firsts.select(
        F.col("message_id").alias("archive_id"), "first.device_id", F.col("first.publish_ts").alias("recorded_ts"), "first.mark"
    )


def archive_new_messages(messages: DataFrame, archive: str) -> None:
    """Append to the existing table ``archive`` a row for each message whose id it doesn't hold yet.

    Rows that are there stay as they are. Both sides are reduced to one row per
    id before they are joined, so an id that is repeated often is no burden. Two
    runs at the same time could both add a message; run one at a time.
    """
    spark = messages.sparkSession
    columns = check_target(spark, archive, ARCHIVE_SCHEMA)
    spark.catalog.refreshTable(archive)
    held = spark.read.table(archive).select("archive_id").distinct()
    append_to_existing(archive_rows(messages).join(held, "archive_id", "left_anti"), archive, ARCHIVE_SCHEMA, columns)
