"""Column expressions: payload parsing, key narrowing and audit lines."""
from feedroute.functions.keys import cut_to_int32, cut_to_int32_py
from feedroute.functions.parsing import (
    MARK_PATTERN,
    decode_utf8,
    parse_mark,
    repair_payload,
    require_marks,
)

__all__ = [
    "MARK_PATTERN",
    "cut_to_int32",
    "cut_to_int32_py",
    "decode_utf8",
    "parse_mark",
    "repair_payload",
    "require_marks",
]
