"""A left join for keys that hold very different numbers of rows.

A plain shuffle join sends every row of one key to one task, so a key that
holds a third of all rows makes one task do a third of the work. Here the few
hot keys are found first. Their rows are dealt to as many tasks as their number
calls for, and only their entries on the other side are copied to each of
these; everything else is joined as usual.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__join_salt"
_RIGHT_SALT = "__join_right_salt"

# Hot keys that are told apart at most; as many as there are shuffle partitions can hold more than their share.
MAX_HOT_KEYS = 1000
# Keys that the search keeps count of for each one it returns, which makes its counts close enough.
TRACKED_PER_KEY = 20


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average task gets, and over how many tasks to deal each of them."""

    keys: tuple = ()
    pieces: int = 1


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """The keys that hold more rows of ``df`` than one shuffle partition does on average; null is never one.

    One pass over the key column. Every task counts in a sketch of fixed size
    and the sketches are merged, so no row is shuffled, and what reaches the
    caller does not grow with the data.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(1, min(tasks, MAX_HOT_KEYS))
    top = F.call_function("approx_top_k", F.col(key), F.lit(wanted), F.lit(wanted * TRACKED_PER_KEY))
    found = df.agg(top.alias("top"), F.count("*").alias("rows")).first()
    hot = [item for item in found["top"] or () if item["item"] is not None and item["count"] * tasks > found["rows"]]
    if not hot:
        return HotKeys()
    largest = max(item["count"] for item in hot)
    return HotKeys(tuple(item["item"] for item in hot), math.ceil(largest * tasks / found["rows"]))


def hot_key_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: HotKeys | None = None) -> DataFrame:
    """Left join of ``left[left_key]`` with ``right[right_key]``, in which no hot key falls to one task.

    ``right`` has one row per key at most, and both sides have different column
    names. ``hot`` defaults to the hot keys of ``left``, which takes a pass
    over it. Rows with a null key match nothing and are spread as well. A row's
    task follows from its position in its partition; Spark treats that as
    nondeterministic, so after a lost executor it runs the whole stage again
    instead of mixing two attempts.
    """
    hot = find_hot_keys(left, left_key) if hot is None else hot
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(pieces: int):
        return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(pieces)).cast("int")

    place = F.when(F.col(left_key).isNull(), dealt(tasks))
    copies = F.array(F.lit(0))
    if hot.keys:
        place = place.when(F.col(left_key).isin(*hot.keys), dealt(hot.pieces))
        copies = F.when(F.col(right_key).isin(*hot.keys), F.sequence(F.lit(0), F.lit(hot.pieces - 1))).otherwise(copies)
    salted = left.withColumn(_SALT, place.otherwise(0))
    entries = right.withColumn(_RIGHT_SALT, F.explode(copies))
    condition = (F.col(left_key) == F.col(right_key)) & (F.col(_SALT) == F.col(_RIGHT_SALT))
    return salted.join(entries, condition, "left").drop(_SALT, _RIGHT_SALT)
