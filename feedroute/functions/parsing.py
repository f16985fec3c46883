"""Turning message bodies into integer marks.

A body is a mark only when the whole text is an optional ``+`` or ``-``
followed by ASCII digits and the value fits a signed 32-bit integer. This is
stricter than Spark's cast, which trims white space and line ends, and it
refuses non-ASCII digits. Everything here is a Catalyst expression, so it runs
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text anchors: ``\z`` rather than ``$`` so a trailing line end fails.
MARK_PATTERN = r"\A[+-]?[0-9]+\z"

ON_ERROR_MODES = ("null", "fail")

# White space, control and format characters at either end. A run is only tried from its first
# character, so long gaps inside a text cost no more than others.
OUTER_BLANKS = r"\A[\p{Z}\p{Cc}\p{Cf}]+|(?<![\p{Z}\p{Cc}\p{Cf}])[\p{Z}\p{Cc}\p{Cf}]+\z"

# The decimal digits of all scripts but ASCII.
OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mark(payload, on_error: str = "null") -> Column:
    """Integer value of a plain decimal payload, else null.

    With ``on_error="fail"`` the expression raises instead of giving null, but
    an unused column can be pruned by the optimizer; use
    :func:`require_marks` to make a job fail whatever the caller reads.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    p = _col(payload)
    value = F.when(p.rlike(MARK_PATTERN), p.try_cast("int"))
    if on_error == "null":
        return value
    return F.coalesce(value, F.raise_error(invalid_payload_message(p)))


def repair_payload(payload) -> Column:
    """The text without white space, control and format characters at its ends, and with ASCII digits for those of other scripts."""
    values = "".join(str(unicodedata.decimal(c)) for c in OTHER_DIGITS)
    return F.translate(F.regexp_replace(_col(payload), OUTER_BLANKS, ""), OTHER_DIGITS, values)


def invalid_payload_message(payload) -> Column:
    """Error text naming the offending payload (quoted, first 60 characters)."""
    p = _col(payload)
    shown = F.when(p.isNull(), F.lit("NULL")).otherwise(
        F.to_json(F.array(F.substring(p, 1, 60)))
    )
    return F.concat(F.lit("payload is not a plain decimal integer: "), shown)


def require_marks(df, payload: str = "payload", mark: str = "mark", label: str | None = None):
    """Parse ``payload`` into ``mark`` and fail the job on the first bad payload.

    The check is a filter that every action evaluates, ``count()`` included,
    so a bad payload stops the job however the result is consumed.
    """
    p = F.col(payload)
    ok = p.rlike(MARK_PATTERN) & p.try_cast("int").isNotNull()
    message = invalid_payload_message(p)
    if label is not None:
        message = F.concat(F.lit(f"{label}: "), message)
    checked = df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    return checked.withColumn(mark, p.try_cast("int"))


def decode_utf8(body) -> Column:
    """Decode binary as UTF-8, replacing each invalid byte sequence with U+FFFD.

    A byte-order mark, NUL or zero-width space stays in the text as a
    character; decoding never fails and null stays null.
    """
    return F.make_valid_utf8(_col(body).cast("string"))
