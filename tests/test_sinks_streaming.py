"""Appends to existing tables, the streaming feedback job, restarts and label edits."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedroute.errors import PartialAppendError, SinkTargetError
from feedroute.operators.dimension import load_lookup
from feedroute.operators.sinks import RoutedAppend, append_to_existing
from feedroute.plans.feedback import append_routes, routed_labels
from feedroute.sources.schemas import LABEL_SCHEMA, MESSAGE_SCHEMA
from feedroute.sources.streams import SOURCE_FILE, file_stream
from feedroute.streaming.runner import run_to_files
from tests.conftest import rows

LABELS = [(0, "No answer"), (1, "Very unhappy"), (2, "Unhappy"), (3, "Indifferent"), (4, "Pleased"), (5, "Delighted"), (6, "Beyond")]
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Made-up message bodies covering marks, misses, oddities and repeats.
PAYLOADS = ["1", "2", "3", "4", "5", "5", "5", "05", "+4", "-0", "0", "6", " 3", "3\n", "", None, "x", "2147483648", "3"]


def messages(spark, payloads=PAYLOADS, start_id=0):
    data = [(start_id + i, T0, T0, 1, 7, "kiosk", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def expected_routed(payloads, labels=dict(LABELS)):
    out = Counter()
    for p in payloads:
        if p is None or not p.lstrip("+-").isdigit() or p.strip() != p or p.count("+") + p.count("-") > 1:
            continue
        m = int(p)
        route = "low" if m in (1, 2, 3) else "high" if m in (4, 5) else None
        if route:
            out[(route, labels.get(m))] += 1
    return out


def new_table(spark, scratch, prefix, ddl="mark STRING", seed=None):
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{scratch}/{name}'")
    if seed:
        spark.createDataFrame([(s,) for s in seed], "mark string").write.insertInto(name)
    return name


def targets(spark, scratch):
    return {
        "low": new_table(spark, scratch, "low", seed=["Meh", None, "Meh"]),
        "high": new_table(spark, scratch, "high", seed=["Great "]),
    }


def table_rows(spark, tables):
    out = Counter()
    for route, name in tables.items():
        spark.catalog.refreshTable(name)
        for r in spark.read.table(name).collect():
            out[(route, r.mark)] += 1
    return out


SEEDED = Counter({("low", "Meh"): 2, ("low", None): 1, ("high", "Great "): 1})


def lookup_table(spark, data=LABELS):
    return load_lookup(spark.createDataFrame(data, LABEL_SCHEMA))


def test_append_keeps_existing_rows(spark, scratch):
    name = new_table(spark, scratch, "low", seed=["Meh", None, "Meh"])
    append_to_existing(spark.createDataFrame([("Neutral",), ("Meh",)], "mark string"), name)
    assert rows(spark.read.table(name)) == Counter({("Meh",): 3, (None,): 1, ("Neutral",): 1})


def test_append_to_missing_table_fails_and_creates_nothing(spark, scratch):
    name = f"missing_{uuid.uuid4().hex[:8]}"
    with pytest.raises(SinkTargetError, match="does not exist"):
        append_to_existing(spark.createDataFrame([("x",)], "mark string"), name)
    assert not spark.catalog.tableExists(name)
    assert not os.path.exists(os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), name))


def test_append_with_wrong_schema_fails(spark, scratch):
    name = new_table(spark, scratch, "wide", "mark STRING, extra INT")
    with pytest.raises(SinkTargetError, match="wrong schema"):
        append_to_existing(spark.createDataFrame([("x",)], "mark string"), name)


def test_replay_safe_append_refuses_partitioned_tables(spark, scratch):
    name = f"parted_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (mark STRING, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{scratch}/{name}'")
    schema = T.StructType([T.StructField("mark", T.StringType()), T.StructField("day", T.StringType())])
    with pytest.raises(SinkTargetError, match="unpartitioned"):
        RoutedAppend(spark, {"low": name}, f"{scratch}/state", schema=schema)


def test_route_names_that_cannot_name_a_folder_are_refused(spark, scratch):
    tables = targets(spark, scratch)
    with pytest.raises(ValueError, match="route name"):
        RoutedAppend(spark, {"low bucket": tables["low"]}, f"{scratch}/state")


def test_batch_routes_append_and_replay_safely(spark, scratch):
    tables = targets(spark, scratch)
    routed = routed_labels(messages(spark), lookup_table(spark))
    state = f"{scratch}/state"
    assert append_routes(routed, tables, state, "run1")
    assert not append_routes(routed, tables, state, "run1")  # the same batch again appends nothing
    assert table_rows(spark, tables) == SEEDED + expected_routed(PAYLOADS)


def test_each_input_needs_and_keeps_its_own_key(spark, scratch):
    tables = targets(spark, scratch)
    days = [routed_labels(messages(spark, p), lookup_table(spark)) for p in (["1", "5"], ["2", "4"])]
    with pytest.raises(ValueError, match="batch_key"):
        append_routes(days[0], tables, f"{scratch}/state")
    assert all(append_routes(day, tables, f"{scratch}/state", f"day{i}") for i, day in enumerate(days))
    assert table_rows(spark, tables) == SEEDED + expected_routed(["1", "5", "2", "4"])


def test_interrupted_commit_resumes_without_duplicates(spark, scratch):
    tables = targets(spark, scratch)
    routed = routed_labels(messages(spark), lookup_table(spark)).select("route", "mark")

    def stop_after_low(batch_key, route):
        if route == "low":
            raise RuntimeError("stopped between the two tables")

    with pytest.raises(Exception, match="stopped between"):
        RoutedAppend(spark, tables, f"{scratch}/state", on_commit=stop_after_low).write(routed, 7)
    RoutedAppend(spark, tables, f"{scratch}/state").write(routed, 7)
    assert table_rows(spark, tables) == SEEDED + expected_routed(PAYLOADS)


def landing(spark, scratch, chunks):
    folder = f"{scratch}/landing"
    start = 0
    for chunk in chunks:
        messages(spark, chunk, start).coalesce(1).write.mode("append").parquet(folder)
        start += len(chunk)
    return folder


def test_stream_schema_mismatch_fails_before_start(spark, scratch):
    folder = f"{scratch}/wrong"
    spark.createDataFrame([(1, 3)], "message_id bigint, payload int").write.parquet(folder)
    with pytest.raises(Exception, match="payload"):
        file_stream(spark, folder, MESSAGE_SCHEMA)


class _StopAfterFirstMove:
    """File operations that fail after the first move, as a crash mid-commit would."""

    def __init__(self, fs):
        self._fs = fs
        self.moves = 0

    def __getattr__(self, name):
        return getattr(self._fs, name)

    def rename(self, src, dst):
        if self.moves >= 1:
            raise RuntimeError("stopped in the middle of moving files")
        self.moves += 1
        return self._fs.rename(src, dst)


def test_crash_in_the_middle_of_moving_files_resumes_exactly(spark, scratch):
    tables = targets(spark, scratch)
    many = PAYLOADS * 5
    routed = routed_labels(messages(spark, many).repartition(6), lookup_table(spark)).select("route", "mark")
    first = RoutedAppend(spark, tables, f"{scratch}/state")
    first._fs = _StopAfterFirstMove(first._fs)
    with pytest.raises(PartialAppendError, match="middle of moving") as caught:
        first.write(routed, 3)
    assert (caught.value.written, caught.value.partly, caught.value.missing) in (
        ([], [tables["low"]], [tables["high"]]),
        ([tables["low"]], [tables["high"]], []),
    )
    RoutedAppend(spark, tables, f"{scratch}/state").write(routed, 3)
    RoutedAppend(spark, tables, f"{scratch}/state").write(routed, 3)
    assert table_rows(spark, tables) == SEEDED + expected_routed(many)


def test_checked_stream_output_equals_plain_stream_output(spark, scratch):
    folder = landing(spark, scratch, [PAYLOADS[:7], PAYLOADS[7:]])
    stream = file_stream(spark, folder, MESSAGE_SCHEMA, max_files_per_trigger=1, track_files=True)
    checked = run_to_files(stream.select("message_id", "payload", SOURCE_FILE), f"{scratch}/a", source_schema=MESSAGE_SCHEMA)
    plain = run_to_files(file_stream(spark, folder, MESSAGE_SCHEMA).select("message_id", "payload"), f"{scratch}/b")
    assert checked.columns == ["message_id", "payload"]
    assert rows(checked) == rows(plain) == rows(messages(spark).select("message_id", "payload"))


class _FailMovesInto:
    """File operations whose moves into one folder fail, as a lost table location would."""

    def __init__(self, fs, folder):
        self._fs = fs
        self._folder = folder

    def __getattr__(self, name):
        return getattr(self._fs, name)

    def rename(self, src, dst):
        if dst.startswith(self._folder):
            raise RuntimeError("target folder is gone")
        return self._fs.rename(src, dst)


def test_failure_on_the_second_table_names_both(spark, scratch):
    tables = targets(spark, scratch)
    routed = routed_labels(messages(spark), lookup_table(spark)).select("route", "mark")
    sink = RoutedAppend(spark, tables, f"{scratch}/state")
    sink._fs = _FailMovesInto(sink._fs, sink._locations["high"])
    with pytest.raises(PartialAppendError) as caught:
        sink.write(routed, 1)
    assert caught.value.written == [tables["low"]] and caught.value.partly == [tables["high"]]
    RoutedAppend(spark, tables, f"{scratch}/state").write(routed, 1)
    assert table_rows(spark, tables) == SEEDED + expected_routed(PAYLOADS)


def test_staged_tasks_stay_small_however_well_the_labels_compress(spark, scratch, monkeypatch):
    monkeypatch.setattr("feedroute.operators.sinks.ROWS_PER_TASK", 5_000)
    tables = targets(spark, scratch)
    route = F.when(F.col("id") % 4 == 0, "high").otherwise("low")
    routed = spark.range(0, 40_000, numPartitions=16).select(route.alias("route"), F.lit("Pleased").alias("mark"))
    RoutedAppend(spark, tables, f"{scratch}/state").write(routed, 0)
    assert table_rows(spark, tables) - SEEDED == Counter({("low", "Pleased"): 30_000, ("high", "Pleased"): 10_000})
    for name in tables.values():
        per_file = spark.read.table(name).groupBy(F.input_file_name()).count().collect()
        assert max(r["count"] for r in per_file) <= 5_000
    # A small batch makes one file a table, however many tasks computed it.
    before = {name: len(spark.read.table(name).inputFiles()) for name in tables.values()}
    RoutedAppend(spark, tables, f"{scratch}/state").write(routed.limit(4_000).repartition(8), 1)
    assert {name: len(spark.read.table(name).inputFiles()) for name in tables.values()} == {n: k + 1 for n, k in before.items()}


def test_staging_never_sorts_what_a_task_holds(spark, scratch, monkeypatch):
    def refuse(*columns):
        raise AssertionError("Spark sorts the rows of each task before it deals them to folders")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    tables = targets(spark, scratch)
    routed = spark.createDataFrame([("low", "Unhappy"), ("high", "Pleased"), ("low", None)], "route string, mark string")
    RoutedAppend(spark, tables, f"{scratch}/state").write(routed, 0)
    assert table_rows(spark, tables) - SEEDED == Counter({("low", "Unhappy"): 1, ("high", "Pleased"): 1, ("low", None): 1})


def test_rows_of_a_cut_off_staging_are_replaced(spark, scratch):
    tables = targets(spark, scratch)
    sink = RoutedAppend(spark, tables, f"{scratch}/state", record=True)
    old = spark.createDataFrame([("low", "old"), ("high", "old")], "route string, mark string")
    sink._stage(old, sink.stage_dir("0"))
    sink.write(old.filter("route = 'low'").withColumn("mark", F.lit("new")), 0)
    sink.write(old.filter("false"), 1)
    assert table_rows(spark, tables) == SEEDED + Counter({("low", "new"): 1})
