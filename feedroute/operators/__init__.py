"""Operators: DataFrame-to-DataFrame steps that work on tables and streams alike."""

from feedroute.operators.archive import archive_new_messages
from feedroute.operators.dimension import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    Lookup,
    dimension_problems,
    freeze,
    latest_per_key,
    load_lookup,
    lookup_pairs,
    measure_lookup,
    measured_lookup,
)
from feedroute.operators.joins import HotKeys, find_hot_keys, hot_key_left_join
from feedroute.operators.lookup import literal_map, lookup, lookup_literal
from feedroute.operators.quarantine import repair_messages, replay_quarantine
from feedroute.operators.relabel import changed_labels, relabel, relabel_tables
from feedroute.operators.rewrite import rewrite_table
from feedroute.operators.routing import (
    FEEDBACK_ROUTES,
    keep_in_set,
    route_by_sets,
    route_expr,
    select_branch,
)
from feedroute.operators.sinks import (
    RoutedAppend,
    append_to_existing,
    appended_by_batch,
    check_target,
    output_rows,
    table_location,
)
from feedroute.operators.udfs import (
    adapt_rows,
    against_usual,
    device_of,
    feedback_route,
    label_of_mark,
    label_pair,
    map_with_entries,
    map_with_lookup,
    tagged_outputs,
)

__all__ = [
    "DEFAULT_BROADCAST_BYTES",
    "DEFAULT_BROADCAST_ROWS",
    "FEEDBACK_ROUTES",
    "HotKeys",
    "Lookup",
    "RoutedAppend",
    "adapt_rows",
    "against_usual",
    "append_to_existing",
    "appended_by_batch",
    "archive_new_messages",
    "changed_labels",
    "check_target",
    "device_of",
    "dimension_problems",
    "feedback_route",
    "find_hot_keys",
    "freeze",
    "hot_key_left_join",
    "keep_in_set",
    "label_of_mark",
    "label_pair",
    "latest_per_key",
    "literal_map",
    "load_lookup",
    "lookup",
    "lookup_literal",
    "lookup_pairs",
    "map_with_entries",
    "map_with_lookup",
    "measure_lookup",
    "measured_lookup",
    "output_rows",
    "relabel",
    "relabel_tables",
    "repair_messages",
    "replay_quarantine",
    "rewrite_table",
    "route_by_sets",
    "route_expr",
    "select_branch",
    "table_location",
    "tagged_outputs",
]
