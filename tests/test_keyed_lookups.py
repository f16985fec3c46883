"""Lookups that grow with the data: latest records, hot keys, streams and user functions, on made-up rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedroute.operators.dimension import latest_per_key, measured_lookup
from feedroute.operators.joins import HotKeys, find_hot_keys, hot_key_left_join
from feedroute.operators.lookup import lookup
from feedroute.operators.udfs import map_with_entries
from feedroute.sources.streams import file_stream
from feedroute.streaming.runner import run_with_lookup
from tests.conftest import rows

# Beyond 32 bits, as device ids are.
BIG = 1 << 40


@pytest.fixture()
def shuffled(spark):
    """Joins that shuffle into as many tasks as asked for, as they would with much data."""
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def sent(spark):
    """Messages of many devices; one sends half of them and some have none."""
    device = F.when(F.col("id") % 2 == 0, BIG).when(F.col("id") % 10 == 1, None).otherwise(BIG + 1 + F.col("id") % 96)
    return spark.range(4000).select("id", device.alias("device"))


def test_latest_record_counts_and_keeps_types(spark):
    # Ties by time go to the greater id; null marks and devices are passed over; the last record came twice.
    records = [(1, BIG, 10, 1), (2, BIG, 10, 2), (3, BIG, 11, None), (4, None, 12, 5), (5, 7, 9, -6), (6, 7, 8, 4), (5, 7, 9, -6)]
    table = latest_per_key(spark.createDataFrame(records, "record long, device long, at int, mark int"), "device", "mark", ["at", "record"])
    assert rows(table.df) == {(BIG, 2): 1, (7, -6): 1}
    assert table.df.dtypes == [("key", "bigint"), ("value", "int")] and table.rows == 2 and table.broadcastable


def test_hot_keys_are_found_and_null_is_none(spark, sent):
    hot = find_hot_keys(sent, "device")
    assert hot.keys == (BIG,) and 4 <= hot.pieces <= 5  # half the rows, for 8 tasks
    assert find_hot_keys(sent.filter("id < 0"), "device") == HotKeys()
    assert find_hot_keys(sent.filter("device is null"), "device") == HotKeys()


def test_join_spreads_hot_keys_and_copies_only_their_entries(spark, sent, shuffled):
    entries = spark.range(97).select((F.col("id") + BIG).alias("key"), F.col("id").alias("value"))
    joined = hot_key_left_join(sent, entries, "device", "key")
    tasks = joined.withColumn("task", F.spark_partition_id()).groupBy("device").agg(F.count_distinct("task").alias("tasks"), F.count("*").alias("n"))
    found = {r.device: (r.tasks, r.n) for r in tasks.collect()}
    assert found[BIG][0] >= 3 and found[BIG][1] == 2000
    assert found[None][0] >= 3
    assert all(n == 1 for device, (n, _) in found.items() if device not in (BIG, None))
    assert joined.filter("device = key").count() == joined.filter("device is not null").count() == joined.count() - 400
    copied = [str(step) for step in joined._jdf.queryExecution().optimizedPlan().toString().split("\n") if "explode" in step]
    assert len(copied) == 1 and str(BIG) in copied[0]


def test_a_lookup_too_large_to_broadcast_gives_the_same_rows_on_a_stream(spark, sent, scratch, shuffled):
    records = spark.range(300).select((BIG + F.col("id") % 90).alias("device"), F.col("id").alias("at"), (F.col("id") % 7).cast("int").alias("mark"))
    small = latest_per_key(records, "device", "mark", ["at"])
    large = latest_per_key(records, "device", "mark", ["at"], max_broadcast_rows=10)
    assert small.broadcastable and not large.broadcastable
    sent.write.parquet(f"{scratch}/sent")
    results = []
    for name, table in (("small", small), ("large", large)):
        stream = file_stream(spark, f"{scratch}/sent", sent.schema, max_files_per_trigger=2)
        out = run_with_lookup(stream, table, lambda batch: lookup(batch, "device", table, "last").withColumn("task", F.spark_partition_id()), f"{scratch}/{name}")
        results.append(rows(out.drop("task")))
    assert results[0] == results[1] and sum(results[0].values()) == 4000
    assert out.filter(F.col("device") == BIG).select("task").distinct().count() >= 3


def test_user_function_gets_just_the_entries_that_its_row_needs(spark, sent, shuffled):
    table = measured_lookup(spark.range(500).select(F.col("id").alias("key"), (F.col("id") * 1.5).alias("value")), max_broadcast_rows=1)
    asked = spark.createDataFrame([(1, [3, 4, 3]), (2, []), (3, [499, 500]), (4, None), (1, [3, 4, 3]), (5, [3])], "id long, wanted array<long>")
    out = map_with_entries(asked, lambda row: row["wanted"] or (), lambda row, entries: str(sorted(entries.items())), table)
    assert Counter((r.id, r.value) for r in out.collect()) == {
        (1, "[(3, 4.5), (4, 6.0)]"): 2, (2, "[]"): 1, (3, "[(499, 748.5)]"): 1, (4, "[]"): 1, (5, "[(3, 4.5)]"): 1,
    }
    # One key that half of all rows need.
    device = map_with_entries(sent, lambda row: [(row["device"] or 0) % 2], lambda row, entries: len(entries), table, "n", T.IntegerType())
    assert device.filter("n = 1").count() == 4000
