"""User-written functions at the three places a job accepts them.

Built-in operators never use Python; these are the escape hatches for custom
logic, and they are the slow path. Each runs in Arrow batches
(``mapInArrow``), never row-at-a-time through a plain Python UDF, and all but :func:`map_with_entries` keep Spark's
partitioning: no shuffle.

* :func:`map_with_lookup` - a per-row function that also reads the whole
  validated lookup, shipped once per executor as a broadcast variable.
* :func:`map_with_entries` - the same for a lookup of any size: the function
  gets only the entries that the row asked for, which a join delivers.
* :func:`tagged_outputs` - a per-row function that emits zero or more
  ``(route, value)`` pairs, each becoming one output row.
* :func:`adapt_rows` - a one-to-one row function at a source or sink.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from feedroute.errors import DimensionError
from feedroute.functions.keys import cut_to_int32_py
from feedroute.operators.dimension import Lookup, freeze
from feedroute.operators.lookup import lookup
from feedroute.session import ship_package

# Lookups up to this many rows and estimated bytes may be shipped whole to user functions.
MAX_SIDE_INPUT_ROWS = 1_000_000
MAX_SIDE_INPUT_BYTES = 64 * 1024 * 1024


def map_with_lookup(
    df: DataFrame,
    fn: Callable[[dict, dict], Any],
    table: Lookup,
    value_name: str = "value",
    value_type: T.DataType = T.StringType(),
    max_rows: int = MAX_SIDE_INPUT_ROWS,
    max_bytes: int = MAX_SIDE_INPUT_BYTES,
) -> DataFrame:
    """Add ``value_name`` = ``fn(row, lookup)`` for every row of ``df``.

    ``row`` is a dict of the row's columns and ``lookup`` a dict from key to
    value of the validated lookup. Its size is known from validation and must
    not exceed ``max_rows`` or ``max_bytes``; use :func:`map_with_entries` for
    larger lookups.
    """
    if table.rows > max_rows or table.estimated_bytes > max_bytes:
        raise DimensionError(
            f"lookup has {table.rows} rows (about {table.estimated_bytes} bytes), more than "
            f"{max_rows} rows or {max_bytes} bytes that may be shipped to user code"
        )
    spark = df.sparkSession
    ship_package(spark)
    mapping = {r["key"]: r["value"] for r in table.df.collect()}
    shared = spark.sparkContext.broadcast(mapping)
    out_schema = T.StructType(df.schema.fields + [T.StructField(value_name, value_type)])
    arrow_type = to_arrow_type(value_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = shared.value
        for batch in batches:
            values = [fn(row, side) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(values, type=arrow_type)],
                names=batch.schema.names + [value_name],
            )

    return df.mapInArrow(run, out_schema)


_ROW, _KEYS, _KEY, _FOUND, _ENTRIES = (f"__entries_{name}" for name in ("row", "keys", "key", "found", "of_row"))


def map_with_entries(
    df: DataFrame,
    keys_of: Callable[[dict], Iterable],
    fn: Callable[[dict, dict], Any],
    table: Lookup,
    value_name: str = "value",
    value_type: T.DataType = T.StringType(),
) -> DataFrame:
    """Add ``value_name`` = ``fn(row, entries)`` for every row of ``df``, with a lookup of any size.

    ``keys_of(row)`` names the lookup keys that the row needs: none, one or
    several. ``entries`` is a dict that holds just those of them that the
    lookup has. The rows are stored once with their keys; a join that copes
    with hot keys finds the entries, and they are gathered by row. So the
    lookup is never in one place, and a task holds no more than its own rows
    and their entries.
    """
    ship_package(df.sparkSession)
    key_type = table.df.schema["key"].dataType
    arrow_keys, arrow_value = to_arrow_type(T.ArrayType(key_type)), to_arrow_type(value_type)
    columns = df.columns

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = [list(dict.fromkeys(keys_of(row))) for row in batch.select(columns).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(wanted, type=arrow_keys)], names=[*batch.schema.names, _KEYS]
            )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entries = batch.select(columns), batch.column(_ENTRIES).to_pylist()
            values = [fn(row, dict(found or ())) for row, found in zip(rows.to_pylist(), entries)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values, type=arrow_value)], names=[*columns, value_name])

    numbered = df.withColumn(_ROW, F.monotonically_increasing_id())
    asked = freeze(numbered.mapInArrow(ask, T.StructType([*numbered.schema.fields, T.StructField(_KEYS, T.ArrayType(key_type))])))
    needed = asked.select(_ROW, F.explode(_KEYS).alias(_KEY)).filter(F.col(_KEY).isNotNull())
    found = lookup(needed, _KEY, table, _FOUND).filter(F.col(_FOUND).isNotNull())
    entries = found.groupBy(_ROW).agg(F.map_from_entries(F.collect_list(F.struct(_KEY, _FOUND))).alias(_ENTRIES))
    return (
        asked.drop(_KEYS)
        .join(entries, _ROW, "left")
        .mapInArrow(answer, T.StructType([*df.schema.fields, T.StructField(value_name, value_type)]))
    )


def tagged_outputs(
    df: DataFrame,
    fn: Callable[..., Iterable[tuple[str, Any]]],
    args: list[str],
    keep: list[str],
    route_name: str = "route",
    value_name: str = "value",
) -> DataFrame:
    """Apply ``fn(*args)``, which emits ``(route, value)`` pairs, to every row.

    Each pair becomes one output row holding the ``keep`` columns of its input
    row; a row for which ``fn`` emits nothing disappears. Rows are handed to
    ``fn`` from Arrow batches and the output is assembled per batch with
    ``take``, so only the user function itself runs per row.
    """
    ship_package(df.sparkSession)
    kept = df.select(*keep, *[c for c in args if c not in keep])
    out_schema = T.StructType(
        [kept.schema[c] for c in keep]
        + [T.StructField(route_name, T.StringType()), T.StructField(value_name, T.StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [batch.column(a).to_pylist() for a in args]
            index, routes, values = [], [], []
            for i, row_args in enumerate(zip(*inputs)):
                for route, value in fn(*row_args) or ():
                    index.append(i)
                    routes.append(route)
                    values.append(None if value is None else str(value))
            taken = batch.select(keep).take(pa.array(index, type=pa.int64()))
            yield pa.RecordBatch.from_arrays(
                taken.columns + [pa.array(routes, type=pa.string()), pa.array(values, type=pa.string())],
                names=keep + [route_name, value_name],
            )

    return kept.mapInArrow(run, out_schema)


def adapt_rows(df: DataFrame, fn: Callable[[dict], Any], schema: T.StructType | str) -> DataFrame:
    """Apply a one-to-one row function: every input row gives exactly one output row.

    ``fn`` receives a dict of the row and returns a tuple, list or dict in the
    order of ``schema``; returning ``None`` or raising fails the job.
    """
    ship_package(df.sparkSession)
    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                out = fn(row)
                if out is None:
                    raise ValueError(f"row function returned no row for {row!r}")
                rows.append(out if isinstance(out, dict) else dict(zip(names, out, strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def label_pair(row: dict) -> tuple[int, str]:
    """Row adapter of stored label rows: ``(mark cut to 32 bits, satisfaction as text)``.

    A null in either field raises, as a typed lookup pair cannot hold one.
    """
    mark, label = row.get("mark"), row.get("satisfaction")
    if mark is None or label is None:
        raise ValueError(f"label row has a null field: {row!r}")
    return cut_to_int32_py(mark), str(label)


def label_of_mark(row: dict, table: dict) -> str | None:
    """Side-input function that returns the label of the row's ``mark``, or None."""
    mark = row.get("mark")
    return None if mark is None else table.get(mark)


def feedback_route(mark: int | None, label: str | None) -> list[tuple[str, str | None]]:
    """Tagged-output function of the feedback job: 1-3 to ``low``, 4-5 to ``high``, else nothing."""
    if mark in (1, 2, 3):
        return [("low", label)]
    if mark in (4, 5):
        return [("high", label)]
    return []


def device_of(row: dict) -> list[int]:
    """Names the entry of the device that a message came from, if it is known."""
    return [] if row["device_id"] is None else [row["device_id"]]


def against_usual(row: dict, entries: dict) -> str | None:
    """Whether a message's mark is ``above``, ``equal`` to or ``below`` the mean mark of its device."""
    mark, usual = row["mark"], entries.get(row["device_id"])
    if mark is None or usual is None:
        return None
    return "above" if mark > usual else "below" if mark < usual else "equal"
