"""The growing archive, runs of low marks and the replay of quarantined messages, on made-up rows."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from feedroute.errors import PartialAppendError, SinkTargetError
from feedroute.functions.parsing import parse_mark, repair_payload
from feedroute.operators.archive import archive_new_messages
from feedroute.operators.dimension import load_lookup
from feedroute.operators.quarantine import replay_quarantine
from feedroute.sources.schemas import ARCHIVE_SCHEMA, LABEL_SCHEMA, MESSAGE_SCHEMA
from tests.conftest import rows

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


class Stopped(RuntimeError):
    """Raised to stop a job at a chosen point."""


def at(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


def new_table(spark, scratch: str, ddl: str, data: list[tuple]) -> str:
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{scratch}/{name}'")
    spark.createDataFrame(data, ddl).write.insertInto(name)
    return name


# -- archive -------------------------------------------------------------------

MESSAGES = [
    (1, at(0), at(5), 1, 7, "app", "5"),
    (2, at(1), at(9), 2, 7, "app", "3"),
    (2, at(1), at(6), 1, 8, "app", "4"),  # received first
    (3, at(2), at(7), 1, None, None, " 3"),
    (3, at(2), at(7), 1, 9, None, "2"),  # as early; a known device goes before none
    (4, at(3), at(8), None, 7, "web", None),
    (None, at(3), at(8), None, 7, "web", "1"),
]
ARCHIVED = [(1, 3, at(-9), 2), (1, 3, at(-9), 2), (9, None, at(-8), None)]
ADDED = [(2, 8, at(1), 4), (3, 9, at(2), 2), (4, 7, at(3), None)]


@pytest.fixture()
def archive(spark, scratch):
    return new_table(spark, scratch, "archive_id long, device_id long, recorded_ts timestamp, mark int", ARCHIVED)


def stored(spark, table):
    spark.catalog.refreshTable(table)
    return rows(spark.read.table(table).withColumn("recorded_ts", F.unix_micros("recorded_ts")))


def expected(*parts):
    return {(i, d, int(ts.timestamp()) * 1_000_000, m): part.count((i, d, ts, m)) for part in parts for i, d, ts, m in part}


def test_archive_gets_each_message_once(spark, archive):
    messages = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    archive_new_messages(messages.filter(F.col("receive_ts") < F.lit(at(7))), archive)
    assert stored(spark, archive) == expected(ARCHIVED, ADDED[:1])
    for _ in range(2):
        archive_new_messages(messages, archive)
        assert stored(spark, archive) == expected(ARCHIVED, ADDED)


def test_archive_is_completed_after_part_of_a_run_was_kept(spark, archive):
    spark.createDataFrame(ADDED[1:2], ARCHIVE_SCHEMA).write.insertInto(archive)
    archive_new_messages(spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA), archive)
    assert stored(spark, archive) == expected(ARCHIVED, ADDED)


def test_missing_archive_is_never_created(spark):
    with pytest.raises(SinkTargetError):
        archive_new_messages(spark.createDataFrame([], MESSAGE_SCHEMA), "no_such_archive")
    assert not spark.catalog.tableExists("no_such_archive")


# -- runs of low marks -------------------------------------------------------------


def runs_by_hand(messages: list[tuple], least: int) -> list[tuple]:
    answers = {(m[4], m[1], m[0], int(m[6])) for m in messages if m[4] is not None and (m[6] or "").isdigit() and 1 <= int(m[6]) <= 5}
    found = []
    for device, of_device in groupby(sorted(answers), key=lambda a: a[0]):
        for low, run in groupby(of_device, key=lambda a: a[3] <= 3):
            times = [a[1] for a in run]
            if low and len(times) >= least:
                found.append((device, times[0].timestamp(), times[-1].timestamp(), len(times)))
    return sorted(found)


# -- quarantine ----------------------------------------------------------------

REPAIRS = {
    " 3": 3,
    "4\r\n": 4,
    "\u200b+5\u00a0\u0000": 5,
    "٣": 3,  # Arabic-Indic
    "４": 4,  # full width
    "\U0001d7d0": 2,  # a mathematical digit beyond 16 bits
    "\ufeff०१": 1,  # Devanagari 01
    "\t6 ": 6,
    "3 4": None,
    "4.0": None,
    "²": None,  # a superscript is no decimal digit
    "five": None,
    " ": None,
    "": None,
    "99999999999 ": None,
    "a" + " " * 50_000 + "b": None,
    None: None,
}


def test_repair_changes_ends_and_digits_only(spark):
    df = spark.createDataFrame([(p,) for p in REPAIRS], "payload string")
    got = {r.payload: r.mark for r in df.select("payload", parse_mark(repair_payload("payload")).alias("mark")).collect()}
    assert got == REPAIRS
    shown = df.limit(1).select(repair_payload(F.lit(" a٣ b ")).alias("t")).first().t
    assert shown == "a3 b"


@pytest.mark.parametrize("stop", [None, ("appended", "low"), ("appended", "high"), ("written", "held"), ("replaced", "held")])
def test_replay_appends_once_wherever_it_stops(spark, scratch, stop):
    labels = load_lookup(spark.createDataFrame([(i, f"label {i}") for i in range(1, 7)], LABEL_SCHEMA))
    targets = {route: new_table(spark, scratch, "mark string", [("old",)]) for route in ("low", "high")}
    bodies = [*REPAIRS, " 3"]
    held = new_table(spark, scratch, "message_id long, payload string", list(enumerate(bodies)))
    tables = {**targets, "held": held}
    stops = [(stop[0], tables[stop[1]])] if stop else []

    def on_step(step: str, table: str) -> None:
        if (step, table) in stops:
            stops.clear()
            raise Stopped(step)

    def replay(key: str):
        return replay_quarantine(spark, held, labels, targets, f"{scratch}/state", key, on_step=on_step)

    if stop:
        with pytest.raises((Stopped, PartialAppendError)):
            replay("first")
        spark.createDataFrame([(99, "2\n")], "message_id long, payload string").write.insertInto(held)
    for _ in range(2):
        out = {r.message_id: (r.mark, r.satisfaction, r.route) for r in replay("first").collect()}
    marks = [REPAIRS[b] for b in bodies]
    routes = {1: "low", 2: "low", 3: "low", 4: "high", 5: "high"}
    assert out == {i: (m, f"label {m}" if m else None, routes.get(m)) for i, m in enumerate(marks)}
    late = [99] if stop else []
    for turn in range(2):
        for route, table in targets.items():
            spark.catalog.refreshTable(table)
            wanted = ["old", *(f"label {m}" for m in marks if routes.get(m) == route)]
            if turn and stop and route == "low":
                wanted.append("label 2")
            assert sorted(r.mark for r in spark.read.table(table).collect()) == sorted(wanted)
        spark.catalog.refreshTable(held)
        left = sorted(r.message_id for r in spark.read.table(held).collect())
        assert left == [i for i, m in enumerate(marks) if m is None] + (late if not turn else [])
        if not turn:
            replay("second")
            replay("first")
