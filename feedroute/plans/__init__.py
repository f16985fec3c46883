"""Composed jobs: the feedback pipeline steps and the named jobs over a folder of tables."""

from feedroute.plans.feedback import (
    append_routes,
    label_messages,
    parse_messages,
    route_parsed,
    routed_labels,
    routed_stored_marks,
    routed_with_lines,
    spell_marks,
)

__all__ = [
    "append_routes",
    "label_messages",
    "parse_messages",
    "route_parsed",
    "routed_labels",
    "routed_stored_marks",
    "routed_with_lines",
    "spell_marks",
]
