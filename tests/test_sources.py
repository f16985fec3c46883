"""Sources: table scans under a declared schema, per-file checks, and table streams."""

from __future__ import annotations

import uuid

import pytest

from feedroute.errors import SchemaMismatchError
from feedroute.sources.inline import inline_mapping, inline_values
from feedroute.sources.schemas import LABEL_SCHEMA, MESSAGE_SCHEMA
from feedroute.sources.streams import file_stream, table_stream
from feedroute.sources.tables import check_each_file, data_files, parquet_path, scan_table
from feedroute.streaming.runner import run_to_files
from tests.conftest import rows


def test_scan_catalog_table_checks_its_schema(spark, scratch):
    good = f"labels_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {good} (mark BIGINT, satisfaction STRING) USING parquet LOCATION '{scratch}/{good}'")
    spark.createDataFrame([(1, "a"), (1, "a")], LABEL_SCHEMA).write.insertInto(good)
    assert rows(scan_table(spark, good, LABEL_SCHEMA)) == {(1, "a"): 2}
    bad = f"labels_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {bad} (mark INT, satisfaction STRING) USING parquet LOCATION '{scratch}/{bad}'")
    with pytest.raises(SchemaMismatchError, match="mark is int"):
        scan_table(spark, bad, LABEL_SCHEMA)


def test_scan_path_refuses_a_type_that_differs(spark, scratch):
    path = f"{scratch}/labels.parquet"
    spark.createDataFrame([("1", "a")], "mark string, satisfaction string").write.parquet(path)
    with pytest.raises(SchemaMismatchError, match="mark is string"):
        scan_table(spark, path, LABEL_SCHEMA)


def test_each_file_is_checked_on_its_own(spark, scratch):
    folder = f"{scratch}/parts"
    spark.createDataFrame([(1, "a")], LABEL_SCHEMA).write.mode("append").parquet(folder)
    spark.createDataFrame([(2,)], "mark bigint").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError, match="missing column satisfaction"):
        check_each_file(data_files(spark, folder), LABEL_SCHEMA)


def test_orc_files_are_checked_too(spark, scratch):
    folder = f"{scratch}/labels"
    spark.createDataFrame([(1, "a")], LABEL_SCHEMA).write.orc(folder)
    assert rows(scan_table(spark, folder, LABEL_SCHEMA, "orc")) == {(1, "a"): 1}
    spark.createDataFrame([(2,)], "mark bigint").write.mode("append").orc(folder)
    with pytest.raises(SchemaMismatchError, match="missing column satisfaction"):
        scan_table(spark, folder, LABEL_SCHEMA, "orc")
    with pytest.raises(SchemaMismatchError, match="missing column satisfaction"):
        file_stream(spark, folder, LABEL_SCHEMA, fmt="orc")


def test_table_stream_reads_one_file_or_a_folder_of_parts(spark, sf_small, scratch):
    single = run_to_files(
        table_stream(spark, sf_small, "feedback_messages", MESSAGE_SCHEMA).select("message_id", "payload"),
        f"{scratch}/single",
    )
    folder = f"{scratch}/tables"
    spark.read.parquet(parquet_path(sf_small, "feedback_messages")).repartition(5).write.parquet(
        parquet_path(folder, "feedback_messages")
    )
    parts = run_to_files(
        table_stream(spark, folder, "feedback_messages", MESSAGE_SCHEMA, max_files_per_trigger=2).select(
            "message_id", "payload"
        ),
        f"{scratch}/parts",
    )
    assert rows(single) == rows(parts) == rows(spark.read.parquet(parquet_path(sf_small, "feedback_messages")).select("message_id", "payload"))


def test_inline_inputs_keep_order_and_repeats(spark):
    assert [r.value for r in inline_values(spark, [3, 1, 3]).collect()] == [3, 1, 3]
    assert inline_mapping(spark, {2: "two", 1: "one"}).collect() == [(1, "one"), (2, "two")]


@pytest.mark.parametrize("files", [1, 80])
def test_scan_checks_every_file_of_any_folder(spark, scratch, files):
    folder = f"{scratch}/labels.parquet"
    spark.createDataFrame([(i, "a") for i in range(files)], LABEL_SCHEMA).repartitionByRange(files, "mark").write.mode("append").parquet(folder)
    spark.createDataFrame([(2,)], "mark bigint").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError, match="missing column satisfaction"):
        scan_table(spark, folder, LABEL_SCHEMA)


def test_partition_columns_are_not_missed_in_files(spark, scratch):
    folder = f"{scratch}/labels"
    spark.createDataFrame([(1, "a"), (2, "b")], LABEL_SCHEMA).write.partitionBy("satisfaction").parquet(folder)
    assert rows(scan_table(spark, folder, LABEL_SCHEMA)) == {(1, "a"): 1, (2, "b"): 1}
    stream = file_stream(spark, folder, LABEL_SCHEMA, track_files=True)
    assert rows(run_to_files(stream, f"{scratch}/work", source_schema=LABEL_SCHEMA)) == {(1, "a"): 1, (2, "b"): 1}


def test_reader_options_reach_scans_and_streams(spark, scratch):
    folder = f"{scratch}/export"
    spark.createDataFrame([("mark;satisfaction",), ("1;a",), ("2;b",)], "line string").coalesce(1).write.text(folder)
    options = {"sep": ";", "header": "true"}
    want = {(1, "a"): 1, (2, "b"): 1}
    assert rows(scan_table(spark, folder, LABEL_SCHEMA, "csv", options=options)) == want
    stream = file_stream(spark, folder, LABEL_SCHEMA, fmt="csv", options=options)
    assert rows(run_to_files(stream, f"{scratch}/work")) == want
