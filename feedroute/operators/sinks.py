"""Appending to existing output tables.

Output tables are created by their owners; a job only appends. Every writer
here first checks that the table exists and has the expected columns and
types, so a missing table is an error and is never created, and rows already
in a table are never replaced or hidden.

Two ways to append:

* :func:`append_to_existing` uses ``insertInto``, Spark's append into an
  existing catalog table. A replayed micro-batch appends again, so a stream
  using it is at-least-once.
* :class:`RoutedAppend` with a state folder is replay-safe. Each batch is
  written once, each route by itself, into a staging folder next to the
  stream's checkpoint; then each route's files are moved into its table's
  folder under names derived from the batch. A move is atomic per file and is
  skipped when its target name already exists, so replaying a batch that was
  cut off anywhere - even between the two tables - appends each row exactly
  once. The tables keep their single ``mark`` column and stay appendable by
  other writers. Staging and tables must share a file system, as moves do not
  cross file systems.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedroute.errors import PartialAppendError, SinkTargetError
from feedroute.operators.routing import check_route_name
from feedroute.paths import FileSystem
from feedroute.sources.schemas import OUTPUT_SCHEMA, same_columns

STAGED_MARKER = "_STAGED"

# Staged files that are moved into a table at the same time.
MOVES_AT_ONCE = 16

# Rows that one task stages, about.
ROWS_PER_TASK = 1_000_000

log = logging.getLogger(__name__)


def check_target(spark: SparkSession, table: str, schema: T.StructType | None = OUTPUT_SCHEMA) -> list[str]:
    """Column names of an existing table, in order; fails if it is missing or differs from ``schema``."""
    if not spark.catalog.tableExists(table):
        raise SinkTargetError(f"output table {table} does not exist; it is never created by a job")
    actual = spark.read.table(table).schema
    if schema is not None:
        problems = same_columns(actual, schema)
        if problems:
            raise SinkTargetError(f"output table {table} has the wrong schema: " + "; ".join(problems))
    return [f.name for f in actual.fields]


def output_rows(df: DataFrame, label: str = "satisfaction") -> DataFrame:
    """Shape labels into the output tables' single string column ``mark`` (which holds the label)."""
    return df.select(F.col(label).cast("string").alias("mark"))


def append_to_existing(
    df: DataFrame,
    table: str,
    schema: T.StructType | None = OUTPUT_SCHEMA,
    columns: list[str] | None = None,
) -> None:
    """Append ``df`` to the existing ``table``, matching its columns by name.

    Never creates, truncates or replaces the table; a missing table or a
    schema mismatch raises before any data is written. ``columns``, the
    table's columns from an earlier :func:`check_target`, skips checking again
    (a repeated check resolves the table, which can mean listing its files).
    """
    spark = df.sparkSession
    if columns is None:
        columns = check_target(spark, table, schema)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SinkTargetError(f"rows for {table} lack column(s) {missing}")
    df.select(*columns).write.insertInto(table)
    spark.catalog.refreshTable(table)


def table_location(spark: SparkSession, table: str) -> tuple[str, str]:
    """``(location, provider)`` of a file-based catalog table."""
    info = {
        r["col_name"].strip(): (r["data_type"] or "").strip()
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        if r["col_name"]
    }
    location = info.get("Location")
    if not location:
        raise SinkTargetError(f"output table {table} has no file location")
    return location, info.get("Provider", "").lower()


def file_location(spark: SparkSession, table: str) -> str:
    """The folder of a table that is plain Parquet files, so that a job may add or replace files itself."""
    location, provider = table_location(spark, table)
    if provider != "parquet":
        raise SinkTargetError(f"only a Parquet table can be changed by its files; {table} is {provider or 'unknown'}")
    laid_out = [c.name for c in spark.catalog.listColumns(table) if c.isPartition or c.isBucket]
    if laid_out:
        raise SinkTargetError(f"only an unpartitioned, unbucketed table can be changed by its files; {table} lays out by {laid_out}")
    return location


class RoutedAppend:
    """Append each route's rows of a batch to that route's existing table.

    ``targets`` maps route names to table names; rows carry a ``route``
    column plus the table's columns. With ``state_dir`` the append is
    replay-safe per batch key (see the module notes); without it, each route
    is appended with ``insertInto`` (at-least-once when replayed).
    ``on_commit(batch_key, route)``, if given, is called after each route's
    rows are in its table - for metrics, or to stop a job at a chosen point.

    With ``record``, a replay-safe append also keeps what each batch added, by
    route and row value (:func:`appended_by_batch`). The record is written while
    the batch is staged and before any row reaches a table, so a batch that is
    cut off and replayed is recorded once and with the same numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        targets: Mapping[str, str],
        state_dir: str | None = None,
        schema: T.StructType = OUTPUT_SCHEMA,
        route_col: str = "route",
        on_commit: Callable[[str, str], None] | None = None,
        record: bool = False,
    ):
        if record and not state_dir:
            raise ValueError("only a replay-safe append, with a state folder, can keep a record")
        self.record = record
        self.spark = spark
        self.targets = {check_route_name(route): table for route, table in targets.items()}
        self.schema = schema
        self.route_col = route_col
        self.on_commit = on_commit
        self.columns = {route: check_target(spark, t, schema) for route, t in self.targets.items()}
        self.state_dir = state_dir.rstrip("/") if state_dir else None
        self._locations = {}
        self._staged_here: dict[int, str] = {}
        if self.state_dir:
            for route, t in self.targets.items():
                self._locations[route] = file_location(spark, t)
            self._fs = FileSystem(spark, self.state_dir)
            self.sink_id = self._load_sink_id()

    def _load_sink_id(self) -> str:
        """Identity of this sink, kept in its state folder so restarts reuse it."""
        ids_dir = f"{self.state_dir}/id"
        names = [n for n in self._fs.list_names(ids_dir) if n.startswith("sink-")]
        if names:
            return names[0][len("sink-"):]
        sink_id = uuid.uuid4().hex[:16]
        self._fs.mkdirs(ids_dir)
        self._fs.touch(f"{ids_dir}/sink-{sink_id}")
        return sink_id

    def write(self, routed: DataFrame, batch_key: str | int | None = None, files: int | None = None) -> bool:
        """Append the rows of ``routed`` to their route's table.

        ``files``, the number of source files behind the batch, goes into the
        record if one is kept. Returns whether ``routed`` was computed; a replayed batch that was
        already staged is not computed again. Raises
        :class:`PartialAppendError` with the state of every table if one fails
        after writing has begun.
        """
        if self.state_dir:
            if batch_key is None:
                raise ValueError("a replay-safe append needs a batch key")
            return self._write_staged(routed, str(batch_key), files)
        self._write_direct(routed, batch_key)
        return True

    def _in_turn(self, append: Callable[[str, str], None], batch_key: str) -> None:
        """Append to each route's table in turn, and tell how far all got if one fails."""
        tables = list(self.targets.values())
        for i, (route, table) in enumerate(self.targets.items()):
            try:
                append(route, table)
            except Exception as exc:
                raise PartialAppendError(tables[:i], [table], tables[i + 1 :], exc) from exc
            if self.on_commit:
                self.on_commit(batch_key, route)

    def _write_direct(self, routed: DataFrame, batch_key) -> None:
        # Kept while it feeds several tables, so the input is read once.
        kept = routed.persist(StorageLevel.MEMORY_AND_DISK) if len(self.targets) > 1 else routed

        def append(route: str, table: str) -> None:
            rows = kept.filter(F.col(self.route_col) == F.lit(route))
            append_to_existing(rows, table, self.schema, self.columns[route])

        try:
            self._in_turn(append, str(batch_key))
        finally:
            if len(self.targets) > 1:
                kept.unpersist()

    def is_staged(self, batch_key: str | int) -> bool:
        """Whether this batch was computed and staged before, by this run or an earlier one."""
        return self.state_dir is not None and self._fs.exists(f"{self.stage_dir(str(batch_key))}/{STAGED_MARKER}")

    def stage_dir(self, batch_key: str) -> str:
        return f"{self.state_dir}/staged/batch-{batch_key}"

    def release_before(self, batch_id: int) -> None:
        """Remove staging folders this sink made for streaming batches before ``batch_id``.

        A stream starts batch N only after batch N-1 is committed, so those
        folders can no longer be replayed; folders left by an earlier run are
        kept.
        """
        for old in sorted(k for k in self._staged_here if k < batch_id):
            self._fs.delete(self._staged_here.pop(old))

    def _write_record(self, stage: str, batch_key: str, files: int | None) -> None:
        """Count what is staged, by route and value."""
        columns = self.schema.fieldNames()
        staged = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(self.route_col, T.StringType())])).parquet(stage)
        counts = staged.groupBy(F.col(self.route_col).alias("route"), *columns).agg(F.count("*").alias("appended"))
        counts.withColumn("files", F.lit(files).cast("int")).write.mode("overwrite").parquet(
            f"{record_dir(self.state_dir)}/batch={batch_key}"
        )

    def _write_staged(self, routed: DataFrame, batch_key: str, files: int | None = None) -> bool:
        stage = self.stage_dir(batch_key)
        staged_now = not self.is_staged(batch_key)
        if staged_now:
            self._stage(routed, stage)
            if self.record:
                self._write_record(stage, batch_key, files)
            self._fs.touch(f"{stage}/{STAGED_MARKER}")
            if batch_key.isdigit():
                self._staged_here[int(batch_key)] = stage
        self._in_turn(lambda route, table: self._commit(stage, batch_key, route, table), batch_key)
        return staged_now

    def _stage(self, routed: DataFrame, stage: str) -> None:
        """Write the rows to stage, a folder for each route, in files whose number follows the number of rows.

        Each route is written by itself: one write into all folders would have
        every task sort its rows by route, and a task may hold a large file.
        Rows are counted rather than weighed: labels repeat so much that a
        shuffle packs millions of them into what looks like a small partition.
        """
        rows = routed.filter(F.col(self.route_col).isin(list(self.targets))).select(self.route_col, *self.schema.fieldNames())
        given = routed.storageLevel.useMemory or routed.storageLevel.useDisk
        kept = rows if given else rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = kept.agg(*[F.count_if(F.col(self.route_col) == F.lit(route)) for route in self.targets]).first()
            tasks = max(1, -(-sum(counts) // ROWS_PER_TASK))
            self._fs.mkdirs(stage)
            for route, count in zip(self.targets, counts):
                folder = f"{stage}/{self.route_col}={route}"
                # What an earlier attempt left is replaced, if only by nothing.
                if count or self._fs.exists(folder):
                    of_route = kept.filter(F.col(self.route_col) == F.lit(route)).select(*self.schema.fieldNames())
                    of_route.coalesce(tasks).write.mode("overwrite").parquet(folder)
        finally:
            if not given:
                kept.unpersist()

    def _commit(self, stage: str, batch_key: str, route: str, table: str) -> None:
        location = self._locations[route]

        def move(src: str) -> bool:
            name = src.rsplit("/", 1)[-1]
            dst = f"{location}/part-{self.sink_id}-b{batch_key}-{route}-{name}"
            if self._fs.exists(dst):
                return False
            if not self._fs.rename(src, dst):
                raise SinkTargetError(f"could not move staged file {src} into {table}")
            return True

        # On an object store a move is a copy, so several run at a time.
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            moved = sum(pool.map(move, self._fs.list_data_files(f"{stage}/{self.route_col}={route}")))
        if moved:
            self.spark.catalog.refreshTable(table)
        log.info("batch %s: moved %d staged file(s) into %s", batch_key, moved, table)


def record_dir(state_dir: str) -> str:
    """Where a replay-safe append with this state folder keeps its record."""
    return f"{state_dir.rstrip('/')}/record"


def appended_by_batch(spark: SparkSession, state_dir: str, schema: T.StructType = OUTPUT_SCHEMA) -> DataFrame:
    """What each batch of a recorded append added: ``batch, files, route, *columns, appended``.

    One row per batch, route and row value. ``state_dir`` is the folder that the
    append was given.
    """
    path = record_dir(state_dir)
    counted = T.StructType([T.StructField("route", T.StringType()), *schema.fields, T.StructField("appended", T.LongType())])
    stored = T.StructType([*counted.fields, T.StructField("files", T.IntegerType()), T.StructField("batch", T.StringType())])
    known = FileSystem(spark, path).exists(path)
    rows = spark.read.schema(stored).parquet(path) if known else spark.createDataFrame([], stored)
    return rows.select("batch", "files", *counted.fieldNames())
