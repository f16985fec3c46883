"""Narrowing stored 64-bit marks to 32-bit lookup keys.

Label tables store ``mark`` as a 64-bit integer while messages carry 32-bit
marks. The key is the low 32 bits read as a signed integer, so 4294967297
becomes 1 and 2147483648 becomes -2147483648. Spark's ANSI cast would raise an
overflow instead; shifting left then arithmetically right by 32 keeps the low
word with its sign, after which the cast can never overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_to_int32(col) -> Column:
    """Low 32 bits of a 64-bit integer as a signed int; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.shiftright(F.shiftleft(c.cast("bigint"), 32), 32).cast("int")


def cut_to_int32_py(value: int | None) -> int | None:
    """Plain-Python twin of :func:`cut_to_int32`, for user row functions."""
    if value is None:
        return None
    low = int(value) & 0xFFFFFFFF
    return low - (1 << 32) if low >= (1 << 31) else low
