"""Reference SQL for the named jobs, for checking them with DuckDB.

Each constant states in SQL what one job returns, over the job's tables
registered as views under their own names. Tests run the SQL and compare
its rows with the job's as multisets. Jobs whose only correct outcome is an
error, and the binary decoding job (DuckDB cannot replace bad UTF-8 bytes),
have no entry.
"""

# A payload's mark: an optional sign and ASCII digits only, within int32.
MARK_OF_PAYLOAD = (
    "CASE WHEN regexp_full_match(payload, '[+-]?[0-9]+') THEN TRY_CAST(payload AS INTEGER) END"
)


def _cut(col: str) -> str:
    """SQL for the low 32 bits of a 64-bit integer, read as signed."""
    low = f"((({col}) % 4294967296 + 4294967296) % 4294967296)"
    return f"CAST(CASE WHEN {low} >= 2147483648 THEN {low} - 4294967296 ELSE {low} END AS INTEGER)"


def _labels(table: str = "mark_labels") -> str:
    return f"SELECT {_cut('mark')} AS key, satisfaction AS value FROM {table}"


MESSAGE_MARKS = f"SELECT message_id, {MARK_OF_PAYLOAD} AS m FROM feedback_messages"

ROUTE_OF_MARK = "CASE WHEN m IN (1, 2, 3) THEN 'low' WHEN m IN (4, 5) THEN 'high' END"

LOAD_LABEL_DIMENSION_SQL = _labels()

SOURCE_TABLE_SCAN_SQL = "SELECT mark, satisfaction FROM mark_labels"

LEGACY_DIMENSION_PROBLEMS_SQL = f"""
WITH r AS (SELECT mark, {_cut('mark')} AS key, satisfaction FROM legacy_mark_labels),
     c AS (SELECT key, count(*) AS n FROM r WHERE key IS NOT NULL GROUP BY key),
     p AS (
       SELECT r.mark, r.key, r.satisfaction,
              CASE WHEN r.mark IS NULL THEN 'null_mark'
                   WHEN r.satisfaction IS NULL THEN 'null_label'
                   WHEN c.n > 1 THEN 'duplicate_key' END AS problem
       FROM r LEFT JOIN c ON r.key = c.key)
SELECT mark, key, satisfaction, problem FROM p WHERE problem IS NOT NULL
"""

UDF_ROW_ADAPTER_SQL = _labels("mark_labels_revised")

PARSE_INT_PAYLOAD_SQL = f"SELECT message_id, {MARK_OF_PAYLOAD} AS mark FROM feedback_messages"

FEEDBACK_ROUTE_PREVIEW_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id, {ROUTE_OF_MARK} AS route, l.value AS mark
FROM p LEFT JOIN l ON p.m = l.key
WHERE p.m BETWEEN 1 AND 5
"""

LABEL_ARCHIVE_MARKS_SQL = f"""
WITH l AS ({_labels()})
SELECT a.archive_id, l.value AS value FROM mark_archive a LEFT JOIN l ON a.mark = l.key
"""

FILTER_KEY_IN_SET_SQL = "SELECT archive_id, mark FROM mark_archive WHERE mark IN (1, 2, 3)"

ROUTE_BY_CUSTOM_SETS_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id,
       CASE WHEN m IN (1, 2, 3) THEN 'low' WHEN m IN (3, 4, 5) THEN 'high'
            WHEN m IN (0, 6) THEN 'edge' END AS route,
       l.value AS satisfaction
FROM p LEFT JOIN l ON p.m = l.key
WHERE p.m IN (0, 1, 2, 3, 4, 5, 6)
"""

SPELLED_ARCHIVE_MARKS = """
SELECT archive_id,
       CASE mark WHEN 1 THEN 'one' WHEN 2 THEN 'two' WHEN 3 THEN 'three' END AS value
FROM mark_archive
"""

SPELL_ARCHIVE_MARKS_SQL = f"""
SELECT archive_id, value, 'This is the output: ' || coalesce(value, 'null') AS line
FROM ({SPELLED_ARCHIVE_MARKS})
"""

UDF_SIDE_INPUT_SQL = LABEL_ARCHIVE_MARKS_SQL

UDTF_TAGGED_OUTPUT_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id, {ROUTE_OF_MARK} AS route, l.value AS satisfaction
FROM p LEFT JOIN l ON p.m = l.key
WHERE p.m BETWEEN 1 AND 5
"""

SOURCE_MESSAGE_STREAM_SQL = "SELECT message_id, payload FROM feedback_messages"

LOOKUP_KEEP_KEY_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id, p.m AS mark, l.value AS satisfaction FROM p LEFT JOIN l ON p.m = l.key
"""

SELECT_BRANCH_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id, l.value AS satisfaction FROM p LEFT JOIN l ON p.m = l.key WHERE p.m IN (4, 5)
"""

TAP_LOW_LINES_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id, l.value AS satisfaction,
       'The customer was "' || coalesce(l.value, 'null') || '" :(' AS line
FROM p LEFT JOIN l ON p.m = l.key WHERE p.m IN (1, 2, 3)
"""

TAP_HIGH_LINES_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id, l.value AS satisfaction,
       'The customer was "' || coalesce(l.value, 'null') || '" :)' AS line
FROM p LEFT JOIN l ON p.m = l.key WHERE p.m IN (4, 5)
"""

LABEL_STREAM_MARKS_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS})
SELECT p.message_id, l.value AS value, 'This is the output: ' || coalesce(l.value, 'null') AS line
FROM p LEFT JOIN l ON p.m = l.key
"""

SPELL_STREAM_MARKS_SQL = f"""
WITH p AS ({MESSAGE_MARKS}),
     s AS (SELECT message_id,
                  CASE m WHEN 1 THEN 'one' WHEN 2 THEN 'two' WHEN 3 THEN 'three' END AS value
           FROM p)
SELECT message_id, value, 'This is the output: ' || coalesce(value, 'null') AS line FROM s
"""

LABEL_FRAMES_ARCHIVE_SQL = f"""
WITH l AS ({_labels()}),
     t AS (SELECT frame_id, TRY(decode(body)) AS payload FROM raw_frames),
     f AS (SELECT frame_id, {MARK_OF_PAYLOAD} AS mark FROM t)
SELECT f.frame_id, f.mark, l.value AS satisfaction FROM f LEFT JOIN l ON f.mark = l.key
"""

RECONCILE_OUTPUTS_SQL = f"""
WITH l AS ({_labels()}), p AS ({MESSAGE_MARKS}),
     routed AS (
       SELECT p.message_id, {ROUTE_OF_MARK} AS route, l.value AS mark
       FROM p LEFT JOIN l ON p.m = l.key WHERE p.m BETWEEN 1 AND 5),
     wanted AS (
       SELECT route, mark, count(*) AS deliveries, count(DISTINCT message_id) AS messages FROM routed GROUP BY ALL),
     held AS (SELECT 'low' AS route, mark FROM low_feedback UNION ALL SELECT 'high', mark FROM high_feedback),
     stored AS (SELECT route, mark, count(*) AS stored FROM held GROUP BY ALL)
SELECT coalesce(w.route, s.route) AS route, coalesce(w.mark, s.mark) AS mark,
       coalesce(deliveries, 0) AS deliveries, coalesce(messages, 0) AS messages, coalesce(stored, 0) AS stored
FROM wanted w FULL JOIN stored s ON w.route = s.route AND w.mark IS NOT DISTINCT FROM s.mark
"""

LAST_DEVICE_MARK_SQL = f"""
WITH last AS (
       SELECT device_id, arg_max(mark, (recorded_ts, archive_id)) AS last_mark
       FROM mark_archive WHERE mark IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id)
SELECT m.message_id, m.device_id, {MARK_OF_PAYLOAD} AS mark, last.last_mark
FROM feedback_messages m LEFT JOIN last ON m.device_id = last.device_id
"""

DAILY_SATISFACTION_SQL = f"""
WITH a AS (
       SELECT DISTINCT message_id, publish_ts, lower(trim(channel)) AS channel, {MARK_OF_PAYLOAD} AS mark
       FROM feedback_messages WHERE ({MARK_OF_PAYLOAD}) BETWEEN 1 AND 5)
SELECT CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day, channel,
       count(*) FILTER (mark <= 3) AS low, count(*) FILTER (mark > 3) AS high, avg(mark) AS mean_mark
FROM a GROUP BY ALL
"""

UDF_KEYED_LOOKUP_SQL = f"""
WITH known AS (SELECT DISTINCT * FROM mark_archive WHERE mark BETWEEN 1 AND 5),
     usual AS (SELECT device_id, avg(mark) AS mean FROM known GROUP BY device_id),
     p AS (SELECT message_id, device_id, {MARK_OF_PAYLOAD} AS m FROM feedback_messages)
SELECT p.message_id, CASE WHEN m > mean THEN 'above' WHEN m < mean THEN 'below' WHEN m = mean THEN 'equal' END AS value
FROM p LEFT JOIN usual ON p.device_id = usual.device_id
"""

LOW_MARK_RUNS_SQL = f"""
WITH a AS (
       SELECT DISTINCT device_id, message_id, publish_ts, {MARK_OF_PAYLOAD} AS mark
       FROM feedback_messages WHERE ({MARK_OF_PAYLOAD}) BETWEEN 1 AND 5 AND device_id IS NOT NULL),
     numbered AS (
       SELECT *, count(*) FILTER (mark > 3) OVER (
         PARTITION BY device_id ORDER BY publish_ts, message_id, mark ROWS UNBOUNDED PRECEDING) AS high
       FROM a)
SELECT device_id, min(publish_ts) AS first_ts, max(publish_ts) AS last_ts, count(*) AS answers
FROM numbered WHERE mark <= 3 GROUP BY device_id, high HAVING count(*) >= 5
"""

# Job name -> reference SQL.
JOB_SQL = {
    "feedback_route_preview": FEEDBACK_ROUTE_PREVIEW_SQL,
    "load_label_dimension": LOAD_LABEL_DIMENSION_SQL,
    "legacy_dimension_problems": LEGACY_DIMENSION_PROBLEMS_SQL,
    "label_archive_marks": LABEL_ARCHIVE_MARKS_SQL,
    "source_message_stream": SOURCE_MESSAGE_STREAM_SQL,
    "source_table_scan": SOURCE_TABLE_SCAN_SQL,
    "route_by_custom_sets": ROUTE_BY_CUSTOM_SETS_SQL,
    "udf_side_input": UDF_SIDE_INPUT_SQL,
    "udtf_tagged_output": UDTF_TAGGED_OUTPUT_SQL,
    "udf_row_adapter": UDF_ROW_ADAPTER_SQL,
    "parse_int_payload": PARSE_INT_PAYLOAD_SQL,
    "lookup_keep_key": LOOKUP_KEEP_KEY_SQL,
    "filter_key_in_set": FILTER_KEY_IN_SET_SQL,
    "select_branch": SELECT_BRANCH_SQL,
    "tap_low_lines": TAP_LOW_LINES_SQL,
    "tap_high_lines": TAP_HIGH_LINES_SQL,
    "label_stream_marks": LABEL_STREAM_MARKS_SQL,
    "spell_stream_marks": SPELL_STREAM_MARKS_SQL,
    "spell_archive_marks": SPELL_ARCHIVE_MARKS_SQL,
    "label_frames_archive": LABEL_FRAMES_ARCHIVE_SQL,
    "reconcile_outputs": RECONCILE_OUTPUTS_SQL,
    "lookup_last_device_mark": LAST_DEVICE_MARK_SQL,
    "daily_satisfaction": DAILY_SATISFACTION_SQL,
    "udf_keyed_lookup": UDF_KEYED_LOOKUP_SQL,
    "low_mark_runs": LOW_MARK_RUNS_SQL,
}
