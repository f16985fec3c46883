"""Label table validation, freezing, lookups, routing and audit lines."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedroute.errors import DimensionError
from feedroute.operators.dimension import dimension_problems, load_lookup, lookup_pairs
from feedroute.operators.lookup import lookup, lookup_literal
from feedroute.operators.routing import FEEDBACK_ROUTES, keep_in_set, route_by_sets, select_branch
from feedroute.sources.inline import WORDS, inline_mapping
from feedroute.sources.schemas import LABEL_SCHEMA
from feedroute.sources.tables import parquet_path, scan_table
from tests.conftest import rows

LABELS = [(1, "Dissatisfied"), (2, "Somewhat dissatisfied"), (3, "Neutral"), (4, "Somewhat happy"), (5, "Happy")]


def labels_df(spark, data=LABELS):
    return spark.createDataFrame(data, "mark bigint, satisfaction string")


def test_load_lookup_types_and_wraps_keys(spark):
    table = load_lookup(labels_df(spark, [(4294967297, "a"), (2147483648, "b"), (-2147483649, "c")]))
    assert table.df.schema.simpleString() == "struct<key:int,value:string>"
    assert rows(table.df) == rows(spark.createDataFrame([(1, "a"), (-(2**31), "b"), (2**31 - 1, "c")], "key int, value string"))
    assert table.rows == 3 and table.broadcastable


@pytest.mark.parametrize(
    "data, reason",
    [
        ([(1, "a"), (1, "b")], "more than one row"),
        ([(1, "a"), (1, "a")], "more than one row"),
        ([(1, "a"), (4294967297, "b")], "more than one row"),
        ([(None, "a"), (2, "b")], "null mark"),
        ([(1, None), (2, "b")], "null satisfaction"),
    ],
)
def test_load_lookup_rejects_unclean_tables(spark, data, reason):
    with pytest.raises(DimensionError, match=reason):
        load_lookup(labels_df(spark, data))


def test_load_lookup_rejects_text_keys(spark):
    with pytest.raises(DimensionError, match="integer"):
        load_lookup(spark.createDataFrame([("1", "a")], "mark string, satisfaction string"))


def test_empty_lookup_keeps_every_row_with_null(spark):
    table = load_lookup(labels_df(spark, []))
    marks = spark.createDataFrame([(1,), (None,), (4,)], "mark int")
    out = lookup(marks, "mark", table, "label")
    assert rows(out) == rows(spark.createDataFrame([(1, None), (None, None), (4, None)], "mark int, label string"))


def test_frozen_lookup_ignores_later_overwrite(spark, scratch):
    path = f"{scratch}/labels"
    labels_df(spark).write.parquet(path)
    table = load_lookup(scan_table(spark, path, LABEL_SCHEMA))
    labels_df(spark, [(1, "changed")]).write.mode("overwrite").parquet(path)
    assert rows(table.df) == rows(lookup_pairs(labels_df(spark)))


def test_lookup_keeps_rows_and_repeats(spark):
    table = load_lookup(labels_df(spark))
    marks = spark.createDataFrame([(i, m) for i, m in enumerate([5, 5, 5, 0, 6, None, 3])], "id int, mark int")
    out = lookup(marks, "mark", table, "label")
    got = {r.id: r.label for r in out.collect()}
    assert out.count() == 7
    assert got == {0: "Happy", 1: "Happy", 2: "Happy", 3: None, 4: None, 5: None, 6: "Neutral"}


def test_lookup_plan_broadcasts_and_keeps_main_input_unshuffled(spark, sf_small):
    table = load_lookup(scan_table(spark, parquet_path(sf_small, "mark_labels"), LABEL_SCHEMA))
    archive = spark.read.parquet(parquet_path(sf_small, "mark_archive")).select("archive_id", "mark")
    plan = lookup(archive, "mark", table, "value")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_large_lookup_is_not_forced_into_broadcast(spark):
    table = load_lookup(labels_df(spark), max_broadcast_rows=2)
    assert not table.broadcastable
    marks = spark.createDataFrame([(1,), (2,)], "mark int")
    assert rows(lookup(marks, "mark", table, "label").select("label")) == rows(
        spark.createDataFrame([("Dissatisfied",), ("Somewhat dissatisfied",)], "label string")
    )


def test_lookup_with_long_labels_is_not_broadcast(spark):
    table = load_lookup(labels_df(spark, [(1, "x" * 5000), (2, "y")]), max_broadcast_bytes=4096)
    assert table.rows == 2 and table.text_bytes == 5001 and not table.broadcastable
    marks = spark.createDataFrame([(1,), (2,), (3,)], "mark int")
    labelled = {r.mark: r.label for r in lookup(marks, "mark", table, "label").collect()}
    assert labelled == {1: "x" * 5000, 2: "y", 3: None}


def test_dimension_problems_reports_first_reason(spark):
    # A made-up uncleaned label export.
    legacy = labels_df(
        spark,
        [(1, "awful"), (3, "so-so"), (3, "so-so"), (4294967297, "awful v1"), (None, "unscored"),
         (None, None), (8, None), (9, "  spaced  "), (12, "Ｇｒｅａｔ"), (13, "")],
    )
    got = rows(dimension_problems(legacy))
    want = rows(
        spark.createDataFrame(
            [(1, 1, "awful", "duplicate_key"), (3, 3, "so-so", "duplicate_key"), (3, 3, "so-so", "duplicate_key"),
             (4294967297, 1, "awful v1", "duplicate_key"), (None, None, "unscored", "null_mark"),
             (None, None, None, "null_mark"), (8, 8, None, "null_label")],
            "mark bigint, key int, satisfaction string, problem string",
        )
    )
    assert got == want


def test_legacy_table_is_refused(spark, sf_small):
    with pytest.raises(DimensionError):
        load_lookup(scan_table(spark, parquet_path(sf_small, "legacy_mark_labels"), LABEL_SCHEMA))


def test_route_first_match_wins_and_drops_the_rest(spark):
    marks = spark.createDataFrame([(m,) for m in [0, 1, 2, 3, 3, 4, 5, 6, -1, None]], "mark int")
    routed = route_by_sets(marks, "mark", [("low", (1, 2, 3)), ("high", (3, 4, 5))])
    assert rows(routed) == rows(
        spark.createDataFrame([(1, "low"), (2, "low"), (3, "low"), (3, "low"), (4, "high"), (5, "high")], "mark int, route string")
    )
    assert select_branch(routed, "high").count() == 2
    with pytest.raises(ValueError):
        route_by_sets(marks, "mark", [("a b", (1,))])
    with pytest.raises(ValueError):
        route_by_sets(marks, "mark", [("low", (1,)), ("low", (2,))])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=9)), max_size=50))
def test_routes_partition_the_input(spark, marks):
    df = spark.createDataFrame([(m,) for m in marks], "mark int")
    routed = route_by_sets(df, "mark", FEEDBACK_ROUTES)
    low = select_branch(routed, "low").count()
    high = select_branch(routed, "high").count()
    dropped = keep_in_set(df, "mark", (1, 2, 3, 4, 5)).count()
    assert low + high == dropped
    assert low + high + (len(marks) - dropped) == len(marks)


def test_keep_in_set_never_keeps_null(spark):
    df = spark.createDataFrame([(1,), (None,), (4,), (1,)], "mark int")
    assert rows(keep_in_set(df, "mark", (1, 2, 3))) == rows(spark.createDataFrame([(1,), (1,)], "mark int"))


def test_literal_lookup_equals_table_lookup(spark):
    marks = spark.createDataFrame([(m,) for m in [1, 2, 3, 4, 5, None, 3]], "mark int")
    literal = lookup_literal(marks, "mark", WORDS, "value")
    table = load_lookup(inline_mapping(spark, WORDS).withColumnRenamed("key", "mark").withColumnRenamed("value", "satisfaction"))
    assert rows(literal) == rows(lookup(marks, "mark", table, "value"))
