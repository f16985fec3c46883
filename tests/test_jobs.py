"""Named jobs over the test tables, checked against their reference SQL in DuckDB."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from feedroute.errors import DimensionError
from feedroute.operators.dimension import load_lookup
from feedroute.operators.lookup import lookup
from feedroute.operators.routing import route_by_sets
from feedroute.operators.udfs import adapt_rows, feedback_route, label_of_mark, label_pair, map_with_lookup, tagged_outputs
from feedroute.plans import jobs
from feedroute.plans.jobs_sql import JOB_SQL
from feedroute.operators.dimension import lookup_pairs
from feedroute.sources.schemas import LABEL_SCHEMA
from feedroute.sources.tables import parquet_path, scan_table
from tests.conftest import rows

JOB_FUNCTIONS = {
    "feedback_route_preview": jobs.feedback_route_preview,
    "load_label_dimension": jobs.load_label_dimension,
    "legacy_dimension_problems": jobs.legacy_dimension_problems,
    "label_archive_marks": jobs.label_archive_marks,
    "source_message_stream": jobs.source_message_stream,
    "source_table_scan": jobs.source_table_scan,
    "route_by_custom_sets": jobs.route_by_custom_sets,
    "udf_side_input": jobs.udf_side_input,
    "udtf_tagged_output": jobs.udtf_tagged_output,
    "udf_row_adapter": jobs.udf_row_adapter,
    "parse_int_payload": jobs.parse_int_payload,
    "lookup_keep_key": jobs.lookup_keep_key,
    "filter_key_in_set": jobs.filter_key_in_set,
    "select_branch": jobs.select_branch_high,
    "tap_low_lines": jobs.tap_low_lines_stream,
    "tap_high_lines": jobs.tap_high_lines_stream,
    "label_stream_marks": jobs.label_stream_marks,
    "spell_stream_marks": jobs.spell_stream_marks,
    "spell_archive_marks": jobs.spell_archive_marks,
    "label_frames_archive": jobs.label_frames_archive,
    "reconcile_outputs": jobs.reconcile_outputs,
    "lookup_last_device_mark": jobs.lookup_last_device_mark,
    "daily_satisfaction": jobs.daily_satisfaction,
    "udf_keyed_lookup": jobs.udf_keyed_lookup,
    "low_mark_runs": jobs.low_mark_runs,
}


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def test_every_job_with_sql_is_listed():
    assert set(JOB_SQL) == set(JOB_FUNCTIONS)


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_reference_sql(spark, sf_small, name):
    got = Counter(tuple(_norm(v) for v in r) for r in JOB_FUNCTIONS[name](spark, sf_small).collect())
    assert got == duckdb_rows(sf_small, JOB_SQL[name])


def test_reject_bad_dimension_raises_naming_the_problem(spark, sf_small):
    with pytest.raises(DimensionError, match="null mark|more than one row"):
        jobs.reject_bad_dimension(spark, sf_small)


def test_strict_parse_job_fails_on_count(spark, sf_small):
    with pytest.raises(Exception, match="not a plain decimal integer"):
        jobs.parse_int_payload_strict(spark, sf_small).count()


def test_decode_job_keeps_one_row_per_frame(spark, sf_small):
    out = jobs.decode_binary_payloads(spark, sf_small)
    frames = spark.read.parquet(parquet_path(sf_small, "raw_frames"))
    assert out.count() == frames.count()
    assert out.select("frame_id").distinct().count() == frames.count()


def _labels(spark, folder):
    return load_lookup(scan_table(spark, parquet_path(folder, "mark_labels"), LABEL_SCHEMA))


def test_side_input_function_equals_native_lookup(spark, sf_small):
    table = _labels(spark, sf_small)
    archive = spark.read.parquet(parquet_path(sf_small, "mark_archive")).select("archive_id", "mark")
    native = lookup(archive, "mark", table, "value")
    by_user_code = map_with_lookup(archive, label_of_mark, table, "value")
    assert rows(by_user_code) == rows(native)


def test_tagged_output_function_equals_native_routing(spark):
    table = load_lookup(spark.createDataFrame([(1, "a"), (4, "b"), (6, "c")], LABEL_SCHEMA))
    marks = spark.createDataFrame([(i, m) for i, m in enumerate([1, 2, 4, 5, 6, None, 1])], "id int, mark int")
    labelled = lookup(marks, "mark", table, "label")
    by_user_code = tagged_outputs(labelled, feedback_route, ["mark", "label"], ["id"])
    native = route_by_sets(labelled, "mark").select("id", "route", labelled["label"].alias("value"))
    assert rows(by_user_code) == rows(native)


def test_tagged_output_can_emit_several_rows(spark):
    df = spark.createDataFrame([(1, 2), (2, 0)], "id int, n int")
    out = tagged_outputs(df, lambda n: [("copy", i) for i in range(n)], ["n"], ["id"])
    assert rows(out) == Counter({(1, "copy", "0"): 1, (1, "copy", "1"): 1})


def test_row_adapter_equals_native_pairs_and_rejects_nulls(spark):
    labels = spark.createDataFrame([(4294967297, "a"), (2, "b"), (2, "b")], LABEL_SCHEMA)
    assert rows(adapt_rows(labels, label_pair, "key int, value string")) == rows(lookup_pairs(labels))
    bad = spark.createDataFrame([(1, None)], LABEL_SCHEMA)
    with pytest.raises(Exception, match="null field"):
        adapt_rows(bad, label_pair, "key int, value string").collect()
