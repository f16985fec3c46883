"""Many-to-one lookups: replace a key with its value, keeping every row.

The lookup is a left outer equi-join against a frozen one-row-per-key table,
so each input row gives exactly one output row and a miss gives null. When the
lookup's measured size allows, it is broadcast: the main input is then never
shuffled, which also makes hot keys (one mark can hold a third of all rows)
harmless. Bigger lookups are joined by a shuffle that spreads hot keys over
several tasks (see :mod:`feedroute.operators.joins`). The same function serves
tables and streams. Hot keys can only be found in rows that have arrived, so a
stream looks a big table up within each micro-batch
(:func:`feedroute.streaming.run_with_lookup`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedroute.errors import DimensionError
from feedroute.operators.dimension import Lookup
from feedroute.operators.joins import HotKeys, hot_key_left_join

_KEY = "__lookup_key"
_VALUE = "__lookup_value"


def lookup(
    df: DataFrame,
    key: str,
    table: Lookup,
    value_name: str = "value",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``value_name`` holding the value whose key equals ``df[key]``, else null.

    All columns of ``df`` pass through; the row count never changes. For a
    lookup too big to broadcast, the ``hot`` keys of ``df`` are searched for
    unless they are given. They are not told apart in a streaming ``df``.
    """
    right = table.df.select(F.col("key").alias(_KEY), F.col("value").alias(_VALUE))
    if table.broadcastable:
        joined = df.join(F.broadcast(right), F.col(key) == F.col(_KEY), "left")
    elif df.isStreaming:
        joined = df.join(right, F.col(key) == F.col(_KEY), "left")
    else:
        joined = hot_key_left_join(df, right, key, _KEY, hot)
    return joined.drop(_KEY).withColumnRenamed(_VALUE, value_name)


def literal_map(mapping: Mapping[int, str]) -> Column:
    """A map literal from a small fixed mapping (no nulls allowed)."""
    if any(k is None or v is None for k, v in mapping.items()):
        raise DimensionError("a literal lookup may not hold null keys or values")
    parts = []
    for k, v in sorted(mapping.items()):
        parts += [F.lit(int(k)).cast("int"), F.lit(str(v))]
    return F.create_map(*parts)


def lookup_literal(df: DataFrame, key: str, mapping: Mapping[int, str], value_name: str = "value") -> DataFrame:
    """Like :func:`lookup`, for a small fixed mapping written in code.

    The mapping becomes a map literal, so there is no join at all; a missing
    or null key gives null.
    """
    return df.withColumn(value_name, F.try_element_at(literal_map(mapping), F.col(key)))
