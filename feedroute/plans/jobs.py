"""Named jobs over a folder of Parquet tables stored as ``<folder>/<table>.parquet``.

Each job takes a Spark session and the folder, reads whole tables (or streams
the message table), and returns a DataFrame of its result. Stream jobs run
with the available-now trigger into a file sink under the session's
checkpoint folder and return what the sink committed; jobs that render audit
lines write them to such a sink too.

Tables used: ``feedback_messages`` (raw messages), ``mark_archive`` (stored
marks), ``raw_frames`` (binary bodies), ``mark_labels`` and
``mark_labels_revised`` (label tables), ``legacy_mark_labels`` (an uncleaned
label table), ``low_feedback`` and ``high_feedback`` (output tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.functions.audit import OUTPUT_LINE
from feedroute.functions.parsing import decode_utf8, parse_mark, require_marks
from feedroute.operators.audit import tap_high_lines, tap_lines, tap_low_lines
from feedroute.operators.dimension import Lookup, dimension_problems, latest_per_key, load_lookup, measured_lookup
from feedroute.operators.lookup import lookup
from feedroute.operators.routing import FEEDBACK_ROUTES, keep_in_set, route_by_sets, select_branch
from feedroute.operators.udfs import (
    adapt_rows,
    against_usual,
    device_of,
    feedback_route,
    label_of_mark,
    label_pair,
    map_with_entries,
    map_with_lookup,
    tagged_outputs,
)
from feedroute.plans.feedback import parse_messages, routed_labels, spell_marks
from feedroute.session import work_dir
from feedroute.sources.inline import WORDS
from feedroute.sources.schemas import ARCHIVE_SCHEMA, FRAME_SCHEMA, LABEL_SCHEMA, MESSAGE_SCHEMA, OUTPUT_SCHEMA
from feedroute.sources.streams import SOURCE_FILE, table_stream
from feedroute.sources.tables import parquet_path, scan_table
from feedroute.streaming.report import daily_report, start_daily_report
from feedroute.streaming.runner import await_done, run_to_files, run_with_lookup
from feedroute.streaming.runs import low_runs, start_low_runs

# Routes of the custom-set job: the first set holding a mark wins, so 3 is low.
CUSTOM_ROUTES = (("low", (1, 2, 3)), ("high", (3, 4, 5)), ("edge", (0, 6)))


def _table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return scan_table(spark, parquet_path(folder, name), schema)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "feedback_messages", MESSAGE_SCHEMA)


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "feedback_messages", MESSAGE_SCHEMA)


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "mark_archive", ARCHIVE_SCHEMA)


def labels_lookup(spark: SparkSession, folder: str, table: str = "mark_labels") -> Lookup:
    """The validated, frozen lookup of a label table in ``folder``."""
    return load_lookup(_table(spark, folder, table, LABEL_SCHEMA))


# -- label tables -----------------------------------------------------------


def source_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the label table once, values unchanged."""
    return _table(spark, folder, "mark_labels", LABEL_SCHEMA)


def load_label_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The label table as a validated, frozen ``key int, value string`` lookup."""
    return labels_lookup(spark, folder).df


def reject_bad_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Loading the uncleaned legacy label table; raises before any lookup runs."""
    return labels_lookup(spark, folder, "legacy_mark_labels").df


def legacy_dimension_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the legacy label table that keep it from being a lookup, with the reason."""
    return dimension_problems(_table(spark, folder, "legacy_mark_labels", LABEL_SCHEMA))


def udf_row_adapter(spark: SparkSession, folder: str) -> DataFrame:
    """The revised label table turned into lookup pairs by a user row function."""
    rows = _table(spark, folder, "mark_labels_revised", LABEL_SCHEMA)
    return adapt_rows(rows, label_pair, "key int, value string")


# -- parsing ------------------------------------------------------------------


def parse_int_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's integer mark, null where the body is not a plain decimal integer."""
    messages = _messages(spark, folder)
    return messages.select("message_id", parse_mark("payload").alias("mark"))


def parse_int_payload_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's integer mark; any body that is not one fails the job, even on ``count()``."""
    messages = _messages(spark, folder).select("message_id", "payload")
    return require_marks(messages).select("message_id", "mark")


def decode_binary_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Binary bodies decoded as UTF-8 (bad bytes become U+FFFD), then parsed into marks."""
    frames = _table(spark, folder, "raw_frames", FRAME_SCHEMA)
    text = frames.select("frame_id", decode_utf8("body").alias("text"))
    return text.select("frame_id", "text", parse_mark("text").alias("mark"))


# -- batch lookups and routing ---------------------------------------------


def feedback_route_preview(spark: SparkSession, folder: str) -> DataFrame:
    """For each message, the output table it goes to and the label it carries; writes nothing."""
    table = labels_lookup(spark, folder)
    return routed_labels(_messages(spark, folder), table, keep=["message_id"])


def label_archive_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored mark replaced by its label (null when missing), every row kept."""
    table = labels_lookup(spark, folder)
    archive = _archive(spark, folder).select("archive_id", "mark")
    return lookup(archive, "mark", table, "value").select("archive_id", "value")


def label_frames_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored binary body with its mark and that mark's label; malformed bodies have neither."""
    table = labels_lookup(spark, folder)
    frames = _table(spark, folder, "raw_frames", FRAME_SCHEMA)
    marks = frames.select("frame_id", parse_mark(decode_utf8("body")).alias("mark"))
    return lookup(marks, "mark", table, "satisfaction")


def reconcile_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and label, how many rows the messages call for and how many the output tables hold."""
    table = labels_lookup(spark, folder)
    routed = routed_labels(_messages(spark, folder), table, keep=["message_id"])
    none = F.lit(0).cast("long")
    wanted = routed.groupBy("route", "mark").agg(
        F.count("*").alias("deliveries"), F.count_distinct("message_id").alias("messages"), none.alias("stored")
    )
    for route, _ in FEEDBACK_ROUTES:
        rows = _table(spark, folder, f"{route}_feedback", OUTPUT_SCHEMA)
        stored = rows.groupBy(F.lit(route).alias("route"), "mark").agg(F.count("*").alias("stored"))
        wanted = wanted.unionByName(stored.withColumns({"deliveries": none, "messages": none}))
    return wanted.groupBy("route", "mark").agg(*[F.sum(c).alias(c) for c in ("deliveries", "messages", "stored")])


def filter_key_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marks 1, 2 and 3 only."""
    archive = _archive(spark, folder).select("archive_id", "mark")
    return keep_in_set(archive, "mark", (1, 2, 3))


def route_by_custom_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Messages routed by an ordered list of named mark sets; the first set holding a mark wins."""
    table = labels_lookup(spark, folder)
    parsed = parse_messages(_messages(spark, folder).select("message_id", "payload"))
    routed = route_by_sets(parsed, "mark", CUSTOM_ROUTES)
    return lookup(routed, "mark", table, "satisfaction").select("message_id", "route", "satisfaction")


def spell_archive_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marks spelled out with the fixed word map, with one audit line each, written to the audit output."""
    archive = _archive(spark, folder).select("archive_id", "mark")
    spelled = spell_marks(archive, WORDS)
    out = work_dir(spark, "spell_archive_marks") + "/audit"
    spelled.select("archive_id", "value", "line").write.parquet(out)
    return spark.read.parquet(out)


# -- user functions ---------------------------------------------------------


def udf_side_input(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marks labelled by a user function that reads the whole lookup."""
    table = labels_lookup(spark, folder)
    archive = _archive(spark, folder).select("archive_id", "mark")
    return map_with_lookup(archive, label_of_mark, table, "value").select("archive_id", "value")


def udf_keyed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's mark compared by user functions with the usual mark of its device.

    The lookup of mean marks has a row for each device, so it grows with the
    data; the functions get only the entry of the message's own device.
    """
    known = _archive(spark, folder).dropDuplicates(["archive_id"]).filter(F.col("mark").between(1, 5) & F.col("device_id").isNotNull())
    usual = measured_lookup(known.groupBy(F.col("device_id").alias("key")).agg(F.avg("mark").alias("value")))
    parsed = _messages(spark, folder).select("message_id", "device_id", parse_mark("payload").alias("mark"))
    return map_with_entries(parsed, device_of, against_usual, usual, "value").select("message_id", "value")


def udtf_tagged_output(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent to named outputs by a user function of (mark, label)."""
    table = labels_lookup(spark, folder)
    parsed = parse_messages(_messages(spark, folder).select("message_id", "payload"))
    labelled = lookup(parsed, "mark", table, "satisfaction")
    tagged = tagged_outputs(labelled, feedback_route, ["mark", "satisfaction"], ["message_id"], "route", "value")
    return tagged.select("message_id", "route", F.col("value").alias("satisfaction"))


# -- stream jobs ----------------------------------------------------------


def source_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message table read as a stream under its declared schema: ids and bodies.

    Every micro-batch's files are checked against the schema, so a file with
    other columns or types stops the job even if it arrives later.
    """
    stream = table_stream(spark, folder, "feedback_messages", MESSAGE_SCHEMA, track_files=True)
    bodies = stream.select("message_id", "payload", SOURCE_FILE)
    return run_to_files(bodies, work_dir(spark, "source_message_stream"), source_schema=MESSAGE_SCHEMA)


def lookup_keep_key(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed messages with their parsed mark and its label, one row per message."""
    table = labels_lookup(spark, folder)
    parsed = parse_messages(_message_stream(spark, folder).select("message_id", "payload")).select("message_id", "mark")
    return run_with_lookup(
        parsed, table, lambda rows: lookup(rows, "mark", table, "satisfaction"), work_dir(spark, "lookup_keep_key")
    )


def _routed_stream(spark: SparkSession, folder: str) -> DataFrame:
    table = labels_lookup(spark, folder)
    return routed_labels(_message_stream(spark, folder), table, FEEDBACK_ROUTES, keep=["message_id"])


def select_branch_high(spark: SparkSession, folder: str) -> DataFrame:
    """The high branch of the routed message stream."""
    high = select_branch(_routed_stream(spark, folder), "high")
    out = high.select("message_id", F.col("mark").alias("satisfaction"))
    return run_to_files(out, work_dir(spark, "select_branch"))


def tap_low_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Audit lines of the low branch of the message stream, written to the audit output."""
    low = select_branch(_routed_stream(spark, folder), "low")
    lines = tap_low_lines(low.select("message_id", F.col("mark").alias("satisfaction")), "satisfaction")
    return run_to_files(lines, work_dir(spark, "tap_low_lines"))


def tap_high_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Audit lines of the high branch of the message stream, written to the audit output."""
    high = select_branch(_routed_stream(spark, folder), "high")
    lines = tap_high_lines(high.select("message_id", F.col("mark").alias("satisfaction")), "satisfaction")
    return run_to_files(lines, work_dir(spark, "tap_high_lines"))


def label_stream_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed mark labelled from the label table, with one audit line per message."""
    table = labels_lookup(spark, folder)
    parsed = parse_messages(_message_stream(spark, folder).select("message_id", "payload"))

    def label(rows: DataFrame) -> DataFrame:
        return tap_lines(lookup(rows, "mark", table, "value"), "value", OUTPUT_LINE).select("message_id", "value", "line")

    return run_with_lookup(parsed, table, label, work_dir(spark, "label_stream_marks"))


def spell_stream_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed mark spelled out with the fixed word map, with one audit line per message."""
    parsed = parse_messages(_message_stream(spark, folder).select("message_id", "payload"))
    lines = spell_marks(parsed, WORDS).select("message_id", "value", "line")
    return run_to_files(lines, work_dir(spark, "spell_stream_marks"))


def lookup_last_device_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed mark beside the last one that its device gave in the archive.

    The lookup has an entry for each device. Once it is too large to broadcast,
    the join spreads devices that send many messages over several tasks.
    """
    last = latest_per_key(_archive(spark, folder), "device_id", "mark", ["recorded_ts", "archive_id"])
    marks = _message_stream(spark, folder).select("message_id", "device_id", parse_mark("payload").alias("mark"))
    return run_with_lookup(
        marks, last, lambda rows: lookup(rows, "device_id", last, "last_mark"), work_dir(spark, "lookup_last_device_mark")
    )


def daily_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Low and high answers and the mean mark per UTC day and channel, as they stand once all messages are read."""
    work = work_dir(spark, "daily_satisfaction")
    await_done(start_daily_report(_message_stream(spark, folder), f"{work}/report", f"{work}/checkpoint"))
    return daily_report(spark, f"{work}/report")


def low_mark_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of five low answers or more in a row at one device, as they stand once all messages are read."""
    work = work_dir(spark, "low_mark_runs")
    await_done(start_low_runs(_message_stream(spark, folder), f"{work}/runs", f"{work}/checkpoint"))
    return low_runs(spark, f"{work}/runs", least=5)
