"""Bringing stored labels up to date after an edit of the label table.

Output tables hold labels, not marks, so an edit leaves old wording behind. Each
table is replaced as a whole (:mod:`feedroute.operators.rewrite`), so a run that
stops anywhere leaves either the old table or the new one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.operators.dimension import Lookup
from feedroute.operators.routing import FEEDBACK_ROUTES, check_route_name, check_routes
from feedroute.operators.rewrite import rewrite_table
from feedroute.operators.sinks import check_target


def changed_labels(old: Lookup, new: Lookup, marks: Iterable[int]) -> dict[str, str]:
    """New wording by old wording, for the labels that exactly one of ``marks`` has in ``old``.

    Marks without a new label are left out. The result has an entry per mark at
    most, whatever the size of the label tables.
    """
    marks = list(marks)
    before = {row["key"]: row["value"] for row in old.df.filter(F.col("key").isin(marks)).collect()}
    after = {row["key"]: row["value"] for row in new.df.filter(F.col("key").isin(marks)).collect()}
    labels = list(before.values())
    return {label: after[mark] for mark, label in before.items() if mark in after and labels.count(label) == 1}


def relabel(rows: DataFrame, changes: Mapping[str, str], column: str = "mark") -> DataFrame:
    """``rows`` with each label in ``column`` that has a new wording replaced; all others stay, null included."""
    if not changes:
        return rows
    pairs = F.create_map(*[F.lit(text) for change in changes.items() for text in change])
    return rows.withColumn(column, F.coalesce(F.try_element_at(pairs, F.col(column)), F.col(column)))


def relabel_tables(
    spark: SparkSession,
    targets: Mapping[str, str],
    old: Lookup,
    new: Lookup,
    run_key: str,
    routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES,
    on_step: Callable[[str, str], None] | None = None,
) -> list[str]:
    """Replace old labels with new ones in the existing table of each route; returns the tables rewritten now.

    ``targets`` maps routes to tables, and only the marks of a table's own route
    count. Both lookups were validated when they were loaded, so a bad label
    table stops the job before anything is written. ``run_key`` names this
    edit: after a stop, the same call goes on with the tables that are still
    old and leaves the others alone, so no label is changed twice.

    Nothing else may write to a table meanwhile. A table that does change while
    it is rewritten is an error, and it stays as it is. ``on_step(step,
    table)`` is called once a table is ``written`` to its new folder and once it
    is ``replaced``.
    """
    check_route_name(run_key)
    marks = dict(check_routes(routes))
    for table in targets.values():
        check_target(spark, table)
    done = []
    for route, table in targets.items():
        changes = changed_labels(old, new, marks[route])
        if rewrite_table(spark, table, f"relabel-{run_key}", lambda rows: relabel(rows, changes), on_step=on_step):
            done.append(table)
    return done
