"""Declared schemas of the feedback data.

Nothing is inferred: every source is read under one of these schemas and
checked against it before a job starts.
"""

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("receive_ts", T.TimestampType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("recorded_ts", T.TimestampType()),
        T.StructField("mark", T.IntegerType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("mark", T.LongType()),
        T.StructField("satisfaction", T.StringType()),
    ]
)

OUTPUT_SCHEMA = T.StructType([T.StructField("mark", T.StringType())])


def same_columns(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between two schemas by column name and type, ignoring nullability.

    Returns human-readable problems; an empty list means the schemas agree.
    """
    problems = []
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name} {dtype.simpleString()}")
        elif have[name] != dtype:
            problems.append(
                f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}"
            )
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name} {have[name].simpleString()}")
    return problems
