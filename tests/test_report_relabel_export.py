"""The daily report, relabelling of stored tables, strict text input and the record of batches, on made-up rows."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

import pytest

from feedroute.errors import SinkTargetError
from feedroute.operators.dimension import load_lookup
from feedroute.operators.relabel import relabel_tables
from feedroute.sources.schemas import LABEL_SCHEMA, MESSAGE_SCHEMA
from feedroute.sources.streams import file_stream
from feedroute.sources.tables import scan_table
from feedroute.streaming.runner import run_to_files
from tests.conftest import rows

START = datetime(2026, 3, 1, 23, 59, 59, tzinfo=timezone.utc)


class Stopped(RuntimeError):
    """Raised to stop a job at a chosen point."""


def message(i: int, payload: str | None, days: int = 0, channel: str | None = "app") -> tuple:
    at = START + timedelta(days=days)
    return (i, at, at, 1, 5, channel, payload)


def land(spark, folder: str, messages: list[tuple]) -> None:
    spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# -- daily report ----------------------------------------------------------------

ARRIVALS = [
    [message(1, "5"), message(2, "3", 1, " WEB "), message(3, "six"), message(4, "6")],
    [message(1, "+5", 0, "APP"), message(2, "1", 1, "web"), message(5, "2", 1, None)],  # a redelivery and another mark
    [message(6, "4", -3), message(1, "5"), message(5, "02", 1, None)],  # one that comes days late, and two repeats
]
REPORT = {("2026-02-26", "app", 0, 1, 4.0), ("2026-03-01", "app", 0, 1, 5.0), ("2026-03-02", "web", 2, 0, 2.0), ("2026-03-02", None, 1, 0, 2.0)}


# -- relabelling -----------------------------------------------------------------

OLD = [(1, "bad"), (2, "poor"), (3, "fair"), (4, "good"), (5, "good"), (0, "none")]
NEW = [(1, "poor"), (2, "weak"), (4, "fine"), (5, "great"), (0, "zero")]
LOW = ["bad", "bad", "poor", "fair", "Bad", "bad ", "good", "none", None, None]
LOW_AFTER = ["poor", "poor", "weak", "fair", "Bad", "bad ", "good", "none", None, None]
HIGH = ["good", "bad", None]  # two marks share the label, so it stays


@pytest.fixture()
def outputs(spark, scratch):
    targets = {}
    for route, labels in (("low", LOW), ("high", HIGH)):
        targets[route] = f"{route}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE TABLE {targets[route]} (mark STRING) USING parquet LOCATION '{scratch}/{targets[route]}'")
        spark.createDataFrame([(x,) for x in labels], "mark string").write.insertInto(targets[route])
    return targets


def held(spark, table: str) -> dict:
    spark.catalog.refreshTable(table)
    return rows(spark.read.table(table))


def counted(labels: list) -> dict:
    return {(x,): labels.count(x) for x in labels}


def test_relabelling_survives_a_stop_at_every_step(spark, outputs):
    old, new = (load_lookup(spark.createDataFrame(labels, LABEL_SCHEMA)) for labels in (OLD, NEW))
    stops = [(step, table) for table in outputs.values() for step in ("written", "replaced")]

    def stop(step: str, table: str) -> None:
        if (step, table) in stops:
            stops.remove((step, table))
            raise Stopped(step)

    while stops:
        with pytest.raises(Stopped):
            relabel_tables(spark, outputs, old, new, "march", on_step=stop)
        assert held(spark, outputs["low"]) in (counted(LOW), counted(LOW_AFTER))
        assert held(spark, outputs["high"]) == counted(HIGH)
    assert relabel_tables(spark, outputs, old, new, "march") == []  # "bad" became "poor", which must not become "weak"
    assert held(spark, outputs["low"]) == counted(LOW_AFTER)
    spark.createDataFrame([("bad",)], "mark string").write.insertInto(outputs["low"])
    assert relabel_tables(spark, {"low": outputs["low"]}, old, new, "april") == [outputs["low"]]


def test_relabelling_refuses_a_table_that_changes_meanwhile(spark, outputs):
    old, new = (load_lookup(spark.createDataFrame(labels, LABEL_SCHEMA)) for labels in (OLD, NEW))

    def append(step: str, table: str) -> None:
        spark.createDataFrame([("late",)], "mark string").write.insertInto(table)

    with pytest.raises(SinkTargetError, match="changed while it was rewritten"):
        relabel_tables(spark, {"low": outputs["low"]}, old, new, "march", on_step=append)
    assert held(spark, outputs["low"]) == counted([*LOW, "late"])


# -- delimited text ----------------------------------------------------------------

LAYOUT = {"sep": ";", "header": "true", "nullValue": r"\N", "timestampFormat": "dd.MM.yyyy HH:mm:ss", "timeZone": "UTC"}
SCHEMA = "id long, at timestamp, text string"
GOOD = 'id;at;text\n1;01.03.2026 23:59:59;" a;""b""\r\nc\n "\n2;\\N;""\n3;\\N;\\N\n'


def both_readings(spark, folder: str, scratch: str, options: dict = LAYOUT) -> list:
    schema = spark.createDataFrame([], SCHEMA).schema
    table = scan_table(spark, folder, schema, "csv", options=options)
    return [lambda: rows(table), lambda: rows(run_to_files(file_stream(spark, folder, schema, fmt="csv", options=options), f"{scratch}/{uuid.uuid4().hex}"))]


def write(scratch: str, name: str, text: str) -> str:
    folder = f"{scratch.removeprefix('file:')}/export"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return folder


def test_text_comes_back_unchanged_from_table_and_stream(spark, scratch):
    folder = write(scratch, "good.csv", GOOD)
    for read in both_readings(spark, folder, scratch):
        found = {i: (at and at.timestamp(), text) for i, at, text in read()}
        assert found == {1: (START.timestamp(), ' a;"b"\r\nc\n '), 2: (None, ""), 3: (None, None)}


@pytest.mark.parametrize(
    "text",
    [
        "id;text;at\n1;a;\\N\n",  # columns in another order
        "id;at;text\nx;\\N;a\n",  # no number
        "id;at;text\n1;2026-03-01;a\n",  # another time format
        "id;at;text\n1;\\N\n",  # a missing field
        "id;at;text\n1;\\N;a;b\n",  # one too many
    ],
)
def test_text_that_does_not_fit_stops_both_readings(spark, scratch, text):
    write(scratch, "good.csv", GOOD)
    folder = write(scratch, "other.csv", text)
    for read in both_readings(spark, folder, scratch):
        with pytest.raises(Exception, match=r"(?i)malformed|header|parse|reading file .*other.csv"):
            read()
    # A file that the options leave out does no harm.
    for read in both_readings(spark, folder, scratch, {**LAYOUT, "pathGlobFilter": "good*"}):
        assert len(read()) == 3


def test_files_left_out_by_the_options_are_not_checked(spark, scratch):
    folder = f"{scratch}/labels"
    spark.createDataFrame([(1, "a")], LABEL_SCHEMA).write.parquet(folder)
    spark.createDataFrame([("x",)], "other string").write.mode("append").option("compression", "gzip").parquet(folder)
    assert rows(scan_table(spark, folder, LABEL_SCHEMA, options={"pathGlobFilter": "*.snappy.parquet"})) == {(1, "a"): 1}


# -- the record of batches -----------------------------------------------------------
