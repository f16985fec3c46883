"""The feedback job as plain DataFrame steps, shared by batch and streaming runs.

parse payload -> look up label -> route by mark -> shape output rows.
Every step is a narrow projection or filter plus one broadcast lookup, so the
message input is read once and never shuffled; on a stream each micro-batch
runs the same plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.functions.parsing import parse_mark, require_marks
from feedroute.functions.audit import OUTPUT_LINE
from feedroute.operators.audit import tap_lines, tap_route_lines
from feedroute.operators.dimension import Lookup
from feedroute.operators.lookup import lookup, lookup_literal
from feedroute.operators.routing import FEEDBACK_ROUTES, route_by_sets
from feedroute.operators.sinks import RoutedAppend


def parse_messages(messages: DataFrame, on_error: str = "null", payload: str = "payload", mark: str = "mark") -> DataFrame:
    """Add the integer ``mark`` of each payload.

    ``on_error="null"`` gives null for a payload that is not a plain decimal
    integer; ``on_error="fail"`` stops the job on the first such payload,
    whichever columns the caller later reads.
    """
    if on_error == "fail":
        return require_marks(messages, payload, mark)
    return messages.withColumn(mark, parse_mark(payload, on_error))


def label_messages(parsed: DataFrame, table: Lookup, mark: str = "mark", label: str = "satisfaction") -> DataFrame:
    """Add the label of each parsed mark (null when missing), keeping every row."""
    return lookup(parsed, mark, table, label)


def route_parsed(
    parsed: DataFrame,
    table: Lookup,
    routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES,
    keep: Sequence[str] = (),
    mark: str = "mark",
) -> DataFrame:
    """Routed rows of parsed marks: ``*keep, route, mark`` where ``mark`` now holds the label.

    Rows whose mark no route takes (null marks included) are left out.
    Routing before the lookup lets Catalyst push the route condition under
    the join, so dropped rows are never joined.
    """
    routed = route_by_sets(parsed, mark, routes)
    labelled = label_messages(routed, table, mark, "_label")
    return labelled.select(*keep, "route", F.col("_label").alias("mark"))


def routed_labels(
    messages: DataFrame,
    table: Lookup,
    routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES,
    on_error: str = "null",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Routed rows of the feedback job: ``*keep, route, mark`` where ``mark`` holds the label.

    Rows whose payload is not a mark, or whose mark no route takes, are left out.
    """
    return route_parsed(parse_messages(messages, on_error), table, routes, keep)


def routed_with_lines(routed: DataFrame) -> DataFrame:
    """Routed rows plus their audit line: ``The customer was "<label>" :(`` or ``:)``."""
    return tap_route_lines(routed, "mark", "route", "line")


def spell_marks(marks: DataFrame, mapping, mark: str = "mark", value: str = "value") -> DataFrame:
    """Spell each integer mark with a small fixed word map and add its audit line.

    ``value`` is the word (null for a mark the map lacks, row kept) and
    ``line`` reads ``This is the output: <word>``.
    """
    return tap_lines(lookup_literal(marks, mark, mapping, value), value, OUTPUT_LINE)


def routed_stored_marks(
    stored: DataFrame,
    table: Lookup,
    routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES,
    mark: str = "mark",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Routed rows of already-parsed integer marks: ``*keep, route, mark`` (``mark`` holds the label)."""
    return route_parsed(stored.select(*keep, mark), table, routes, keep, mark)


def append_routes(
    routed: DataFrame,
    targets: Mapping[str, str],
    state_dir: str | None = None,
    batch_key: str | None = None,
) -> bool:
    """Append each route's labels of a batch job to that route's existing table.

    With ``state_dir`` the rows are written once, partitioned by route, and
    then moved into the tables. ``batch_key`` names this input: appending the
    same key again with the same state folder adds nothing, so every new input
    needs a key of its own. Returns whether the rows were computed and appended
    now; False means that this key had been before. Without ``state_dir`` each
    route is appended with ``insertInto`` on every call. A failure tells the
    state of each table.
    """
    if state_dir and batch_key is None:
        raise ValueError("name the input with batch_key, so that it is told from others in the same state folder")
    return RoutedAppend(routed.sparkSession, targets, state_dir).write(routed.select("route", "mark"), batch_key)
