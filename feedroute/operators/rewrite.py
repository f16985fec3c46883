"""Replacing the rows of a stored table in one step.

The new rows are written into a new folder next to the old one and the table is
then pointed at it, which is a single change in the catalog: a run that stops
anywhere leaves either the old table or the new one, whole. The old files stay
where they are, for their owner to remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedroute.errors import SinkTargetError
from feedroute.operators.sinks import file_location
from feedroute.paths import FileSystem

_REWRITTEN = re.compile(r"--[\w-]+--[0-9a-f]{12}$")


def rewrite_table(
    spark: SparkSession,
    table: str,
    run: str,
    change: Callable[[DataFrame], DataFrame],
    same_rows: bool = True,
    on_step: Callable[[str, str], None] | None = None,
) -> bool:
    """Replace the rows of ``table`` by ``change(rows)``; False if the same ``run`` did so before.

    Nothing else may write to the table meanwhile. If its files change while it
    is rewritten, or ``same_rows`` is set and the number of rows does, that is
    an error and the table stays as it is. ``on_step(step, table)`` is called
    once the rows are ``written`` to the new folder and once the table is
    ``replaced``.
    """
    location = file_location(spark, table)
    folder, _, name = location.rstrip("/").rpartition("/")
    plain = _REWRITTEN.sub("", name)
    if name.startswith(f"{plain}--{run}--"):
        return False
    fs = FileSystem(spark, location)
    files = fs.list_data_files(location)
    spark.catalog.refreshTable(table)
    rows = spark.read.table(table)
    fresh = f"{folder}/{plain}--{run}--{uuid.uuid4().hex[:12]}"
    change(rows).write.parquet(fresh)
    if on_step:
        on_step("written", table)
    if same_rows:
        kept, had = spark.read.schema(rows.schema).parquet(fresh).count(), rows.count()
        if kept != had:
            raise SinkTargetError(f"table {table} changed while it was rewritten ({had} rows, {kept} copied); it is left as it was")
    if fs.list_data_files(location) != files:
        raise SinkTargetError(f"table {table} changed while it was rewritten; it is left as it was")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{fresh}'")
    spark.catalog.refreshTable(table)
    if on_step:
        on_step("replaced", table)
    return True
