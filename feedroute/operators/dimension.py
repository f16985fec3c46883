"""The label dimension: typed lookup pairs, validation and a frozen snapshot.

A label table maps stored 64-bit marks to text labels. To serve as a lookup it
must have no null mark or label and no two rows with the same 32-bit key
(identical rows count as two). A join would silently multiply rows on a
repeated key, so a table that breaks these rules is refused before any message
is read.

The snapshot is taken with a reliable ``checkpoint()`` into the shared
checkpoint folder *before* validation, so the rows that were checked are the
rows every later micro-batch joins against, and an overwrite of the table
while a stream runs does not reach the running job. Validation is one small
aggregation; the row count and label bytes it measures are the proven size
bound that decides whether the lookup may be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedroute.errors import DimensionError
from feedroute.functions.keys import cut_to_int32
from feedroute.operators.joins import hot_key_left_join
from feedroute.session import checkpoint_root

# Largest lookup that is broadcast to every task, by rows and by estimated
# bytes (label text plus a fixed cost per row); bigger lookups are joined with
# a shuffle instead (adaptive execution may still broadcast them at run time).
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class Lookup:
    """A validated, frozen lookup ``key, value`` with one row per key, and its measured size.

    Label tables have integer keys and text values; other lookups keep the
    types of their source.
    """

    df: DataFrame
    rows: int
    broadcastable: bool
    text_bytes: int = 0

    @property
    def estimated_bytes(self) -> int:
        return self.text_bytes + ROW_OVERHEAD_BYTES * self.rows


def lookup_pairs(labels: DataFrame, key_col: str = "mark", value_col: str = "satisfaction") -> DataFrame:
    """Typed lookup pairs: ``key`` is the low 32 bits of the mark, ``value`` the label as text.

    One output row per input row, no uniqueness or null check (see :func:`load_lookup`).
    """
    _check_key_type(labels, key_col)
    return labels.select(
        cut_to_int32(key_col).alias("key"), F.col(value_col).cast("string").alias("value")
    )


def dimension_problems(labels: DataFrame, key_col: str = "mark", value_col: str = "satisfaction") -> DataFrame:
    """Each row that keeps ``labels`` from being a lookup, with the first problem that applies.

    Problems, in order: ``null_mark``, ``null_label``, ``duplicate_key`` (another
    row with a non-null mark has the same 32-bit key; identical rows both
    count). Labels are never compared. Repeated problem rows stay repeated.
    Key counts are aggregated map-side before they meet the rows again, and a
    key held by many rows is spread over several tasks for that join.
    """
    _check_key_type(labels, key_col)
    rows = labels.select(
        F.col(key_col).alias("mark"),
        cut_to_int32(key_col).alias("key"),
        F.col(value_col).cast("string").alias("satisfaction"),
    )
    repeated = (
        rows.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("_rows_with_key"))
        .where(F.col("_rows_with_key") > 1)
        .select(F.col("key").alias("_repeated_key"), F.lit(True).alias("_is_repeated"))
    )
    flagged = hot_key_left_join(rows, repeated, "key", "_repeated_key")
    problem = (
        F.when(F.col("mark").isNull(), F.lit("null_mark"))
        .when(F.col("satisfaction").isNull(), F.lit("null_label"))
        .when(F.col("_is_repeated"), F.lit("duplicate_key"))
    )
    return (
        flagged.select("mark", "key", "satisfaction", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def freeze(df: DataFrame) -> DataFrame:
    """A snapshot of ``df`` in the shared checkpoint folder, cut off from its source."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def measure_lookup(labels: DataFrame, key_col: str = "mark", value_col: str = "satisfaction") -> tuple[int, int]:
    """Validate ``labels`` and return ``(rows, bytes of label text)``.

    Runs one aggregation: a count per 32-bit key (combined map-side), then a
    single summary row.
    """
    _check_key_type(labels, key_col)
    per_key = labels.groupBy(cut_to_int32(key_col).alias("key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(value_col).isNull()).alias("null_labels"),
        F.sum(F.octet_length(F.col(value_col).cast("string"))).alias("text_bytes"),
    )
    repeated = F.col("key").isNotNull() & (F.col("n") > 1)
    s = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_marks"),
        F.coalesce(F.sum("null_labels"), F.lit(0)).alias("null_labels"),
        F.min(F.when(F.col("null_labels") > 0, F.col("key"))).alias("null_label_key"),
        F.count_if(repeated).alias("repeated_keys"),
        F.min(F.when(repeated, F.col("key"))).alias("first_repeated_key"),
        F.max(F.when(repeated, F.col("key"))).alias("last_repeated_key"),
        F.coalesce(F.sum("text_bytes"), F.lit(0)).alias("text_bytes"),
    ).first()
    problems = []
    if s["null_marks"]:
        problems.append(f"{s['null_marks']} row(s) with a null {key_col}")
    if s["null_labels"]:
        where = "" if s["null_label_key"] is None else f" (key {s['null_label_key']})"
        problems.append(f"{s['null_labels']} row(s) with a null {value_col}{where}")
    if s["repeated_keys"]:
        keys = {s["first_repeated_key"], s["last_repeated_key"]}
        shown = ", ".join(str(k) for k in sorted(keys))
        problems.append(
            f"{s['repeated_keys']} key(s) held by more than one row after cutting to 32 bits "
            f"(for example {shown})"
        )
    if problems:
        raise DimensionError("label table is not a clean lookup: " + "; ".join(problems))
    return int(s["rows"]), int(s["text_bytes"])


def load_lookup(
    labels: DataFrame,
    key_col: str = "mark",
    value_col: str = "satisfaction",
    frozen: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> Lookup:
    """Freeze, validate and type a label table for lookups.

    Fails with :class:`DimensionError` before anything downstream runs if the
    table is not a clean lookup. With ``frozen`` (the default) later edits of
    the table are not seen by this run.
    """
    _check_key_type(labels, key_col)
    snapshot = labels.select(key_col, value_col)
    if frozen:
        snapshot = freeze(snapshot)
    rows, text_bytes = measure_lookup(snapshot, key_col, value_col)
    pairs = lookup_pairs(snapshot, key_col, value_col)
    size = text_bytes + ROW_OVERHEAD_BYTES * rows
    return Lookup(pairs, rows, rows <= max_broadcast_rows and size <= max_broadcast_bytes, text_bytes)


def _check_key_type(labels: DataFrame, key_col: str) -> None:
    dtype = labels.schema[key_col].dataType
    if not isinstance(dtype, _INTEGRAL):
        raise DimensionError(f"label key {key_col} must be an integer column, not {dtype.simpleString()}")


def latest_per_key(
    records: DataFrame,
    key_col: str,
    value_col: str,
    latest_by: Sequence[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> Lookup:
    """A frozen lookup from each key to the value of its latest record.

    The latest record has the greatest ``latest_by`` columns, compared in turn;
    records without a key or a value are passed over, and repeated records
    change nothing. Keys and values keep their types. The lookup has one row
    per key by construction and may grow with the data: each task first reduces
    its own records to one per key, so a key with many records is no burden.
    """
    latest = F.max(F.struct(*latest_by, F.col(value_col).alias("_value")))
    entries = (
        records.filter(F.col(key_col).isNotNull() & F.col(value_col).isNotNull())
        .groupBy(F.col(key_col).alias("key"))
        .agg(latest.alias("latest"))
        .select("key", F.col("latest._value").alias("value"))
    )
    return measured_lookup(entries, max_broadcast_rows, max_broadcast_bytes)


def measured_lookup(
    entries: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> Lookup:
    """Freeze ``entries`` (``key, value``, one row per key) and measure them as a lookup."""
    snapshot = freeze(entries.select("key", "value"))
    text = [F.octet_length(c).cast("long") for c, kind in snapshot.dtypes if kind in ("string", "binary")]
    size = sum((F.coalesce(c, F.lit(0)) for c in text), F.lit(0).cast("long"))
    rows, text_bytes = snapshot.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    fits = rows <= max_broadcast_rows and text_bytes + ROW_OVERHEAD_BYTES * rows <= max_broadcast_bytes
    return Lookup(snapshot, rows, fits, text_bytes)
