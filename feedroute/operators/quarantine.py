"""Replaying quarantined messages whose bodies can be repaired.

Strict parsing refuses a mark with a line end behind it or in the digits of
another script. A replay repairs such bodies, routes those that turn out to be
marks, and leaves the others in quarantine.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.functions.parsing import parse_mark, repair_payload
from feedroute.operators.dimension import Lookup
from feedroute.operators.lookup import lookup
from feedroute.operators.rewrite import rewrite_table
from feedroute.operators.routing import FEEDBACK_ROUTES, check_route_name, route_expr
from feedroute.operators.sinks import RoutedAppend, check_target
from feedroute.paths import FileSystem

_FILE = "_quarantine_file"


def repair_messages(
    messages: DataFrame, labels: Lookup, routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES
) -> DataFrame:
    """``messages`` with the ``mark`` of each repaired ``payload``, its label ``satisfaction`` and its ``route``."""
    marks = messages.withColumn("mark", parse_mark(repair_payload("payload")))
    return lookup(marks, "mark", labels, "satisfaction").withColumn("route", route_expr("mark", routes))


def replay_quarantine(
    spark: SparkSession,
    quarantine: str,
    labels: Lookup,
    targets: Mapping[str, str],
    state_dir: str,
    run_key: str,
    routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES,
    on_step: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """Route what can be repaired of the table ``quarantine``; returns its rows and what became of each.

    Labels are appended to the existing table of their route (``targets``), and
    ``quarantine`` keeps the rows that are still no mark. A mark that no route
    takes leaves it without being appended, as in the routing job.

    ``run_key`` names the replay. Its repaired rows are stored in ``state_dir``
    first and everything else follows from them, so after a stop the same call
    goes on where the last one ended and appends nothing twice. Messages that
    reach the quarantine between two such calls stay for the next replay;
    nothing may write to it during a call. ``on_step(step, table)`` is called
    once each table is done.
    """
    check_route_name(run_key)
    columns = check_target(spark, quarantine, None)
    state = f"{state_dir.rstrip('/')}/replay-{run_key}"
    fs = FileSystem(spark, state)
    spark.catalog.refreshTable(quarantine)

    def with_files() -> DataFrame:
        return spark.read.table(quarantine).select(*columns, F.col("_metadata.file_path").alias(_FILE))

    complete = [name for name in fs.list_names(state) if name.startswith("complete-")]
    if not complete:
        attempt = uuid.uuid4().hex[:12]
        repair_messages(with_files(), labels, routes).write.parquet(f"{state}/rows-{attempt}")
        complete = [f"complete-{attempt}"]
        fs.touch(f"{state}/{complete[0]}")
    rows = spark.read.parquet(f"{state}/rows-{complete[0].removeprefix('complete-')}")

    append = RoutedAppend(spark, targets, state_dir, on_commit=lambda _, route: on_step and on_step("appended", targets[route]))
    append.write(rows.select("route", F.col("satisfaction").alias("mark")), f"replay-{run_key}")

    def still_refused(_: DataFrame) -> DataFrame:
        arrived = with_files().join(rows.select(_FILE).distinct(), _FILE, "left_anti")
        return rows.filter("mark is null").select(*columns).unionByName(arrived.select(*columns))

    if not fs.exists(f"{state}/replaced"):
        rewrite_table(spark, quarantine, f"replay-{run_key}", still_refused, same_rows=False, on_step=on_step)
        fs.touch(f"{state}/replaced")
    return rows.drop(_FILE)
