"""Filtering and routing rows by their integer mark.

Routes are an ordered list of named key sets. A row goes to the first route
whose set holds its key; a key in no set is dropped, even when it has a label.
Routing is a single projection and filter: it never shuffles, and a branch is
just a filter on the route column, so several branches can be fed from one
read of the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feedback routes: marks 1 to 3 go low, 4 and 5 go high.
FEEDBACK_ROUTES = (("low", (1, 2, 3)), ("high", (4, 5)))

_ROUTE_NAME = re.compile(r"\A[A-Za-z0-9_-]+\Z")


def check_route_name(name: str) -> str:
    """A route name must be letters, digits, '_' or '-' (it names folders and files)."""
    if not isinstance(name, str) or not _ROUTE_NAME.match(name):
        raise ValueError(f"route name {name!r} must be letters, digits, '_' or '-'")
    return name


def check_routes(routes: Sequence[tuple[str, Iterable[int]]]) -> list[tuple[str, list[int]]]:
    """Validate route names (unique, plain identifiers) and materialise their key sets."""
    out, seen = [], set()
    for name, keys in routes:
        check_route_name(name)
        if name in seen:
            raise ValueError(f"route {name!r} is listed twice")
        seen.add(name)
        out.append((name, [int(k) for k in keys]))
    if not out:
        raise ValueError("at least one route is needed")
    return out


def keep_in_set(df: DataFrame, key: str, keys: Iterable[int]) -> DataFrame:
    """Rows whose ``key`` is in ``keys``; a null key is never in the set."""
    return df.filter(F.col(key).isin([int(k) for k in keys]))


def route_expr(key: str, routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES) -> Column:
    """Name of the first route whose set holds ``key``, else null."""
    expr = None
    for name, keys in check_routes(routes):
        cond = F.col(key).isin(keys)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def route_by_sets(
    df: DataFrame,
    key: str,
    routes: Sequence[tuple[str, Iterable[int]]] = FEEDBACK_ROUTES,
    route_col: str = "route",
) -> DataFrame:
    """Add ``route_col`` and drop rows that no route takes.

    The drop is a filter on the key being in any set, applied first: Catalyst
    pushes it into the key's own expression, which then appears once in the
    filter instead of once per route.
    """
    checked = check_routes(routes)
    every_key = sorted({k for _, keys in checked for k in keys})
    return df.filter(F.col(key).isin(every_key)).withColumn(route_col, route_expr(key, checked))


def select_branch(df: DataFrame, name: str, route_col: str = "route") -> DataFrame:
    """The rows of one named route."""
    return df.filter(F.col(route_col) == F.lit(name))
