"""Small literal inputs: a list of integers and an integer-to-word mapping.

These stand in for hand-written sample data; a job over real data reads
tables or streams instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# The literal word map of the spelling jobs: 1, 2 and 3 spelled out.
WORDS = {1: "one", 2: "two", 3: "three"}

# The literal sample list of the spelling job, duplicates kept.
SAMPLE_VALUES = [1, 2, 3, 2, 3, 1, 1]


def inline_values(spark: SparkSession, values: Iterable[int], name: str = "value") -> DataFrame:
    """A one-column integer table holding ``values`` in order, duplicates kept."""
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def inline_mapping(spark: SparkSession, mapping: Mapping[int, str]) -> DataFrame:
    """A ``key int, value string`` table with one row per entry of ``mapping``."""
    return spark.createDataFrame(sorted(mapping.items()), "key int, value string")
