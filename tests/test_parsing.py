"""Payload parsing, binary decoding and key narrowing."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedroute.functions.keys import cut_to_int32, cut_to_int32_py
from feedroute.functions.parsing import decode_utf8, parse_mark, require_marks
from feedroute.sources.schemas import FRAME_SCHEMA
from feedroute.sources.tables import parquet_path

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def py_mark(payload):
    """Brute-force reference: whole text is an optional sign and ASCII digits, within int32."""
    if payload is None or not re.fullmatch(r"[+-]?[0-9]+", payload, flags=re.ASCII):
        return None
    value = int(payload)
    return value if INT_MIN <= value <= INT_MAX else None


# Payloads from the message stream's documented oddities.
EDGE_PAYLOADS = [
    ("3", 3), ("+3", 3), ("03", 3), ("05", 5), ("005", 5), ("-0", 0), ("+4", 4), ("-1", -1),
    ("0", 0), ("6", 6), ("10", 10), ("2147483647", INT_MAX), ("-2147483648", INT_MIN),
    (" 3", None), ("3 ", None), ("3\n", None), ("5\r\n", None), ("\t5", None), ("\xa04", None),
    ("3.0", None), ("4.0", None), ("1e0", None), ("0x3", None), ("abc", None), ("five", None),
    ("N/A", None), ("4/5", None), ("+", None), ("-", None), ("", None), ("2147483648", None),
    ("-2147483649", None), ("99999999999", None), ("\u0663", None), ("\uff13", None),
    ("5\u200b", None), ("+-3", None), (None, None),
]


def test_parse_mark_edge_payloads(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(EDGE_PAYLOADS)], "id int, payload string")
    got = dict(df.select("id", parse_mark("payload").alias("m")).collect())
    for i, (payload, want) in enumerate(EDGE_PAYLOADS):
        assert got[i] == want, repr(payload)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(max_size=12),
            st.from_regex(r"\A[+-]?[0-9]{1,12}\Z"),
            st.integers(min_value=-(2**40), max_value=2**40).map(str),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_parse_mark_matches_brute_force(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload string")
    got = dict(df.select("id", parse_mark("payload").alias("m")).collect())
    assert got == {i: py_mark(p) for i, p in enumerate(payloads)}


def test_strict_parse_fails_even_on_count(spark):
    df = spark.createDataFrame([(1, "3"), (2, " 3")], "message_id int, payload string")
    with pytest.raises(Exception, match="not a plain decimal integer"):
        require_marks(df).count()
    with pytest.raises(Exception, match="NULL"):
        require_marks(spark.createDataFrame([(1, None)], "message_id int, payload string")).count()


def test_strict_parse_equals_lenient_on_clean_input(spark):
    df = spark.createDataFrame([(1, "3"), (2, "+4"), (3, "05"), (3, "05")], "message_id int, payload string")
    strict = sorted(require_marks(df).select("message_id", "mark").collect())
    lenient = sorted(df.select("message_id", parse_mark("payload").alias("mark")).collect())
    assert strict == lenient


def test_fail_mode_column_raises(spark):
    df = spark.createDataFrame([("x",)], "payload string")
    with pytest.raises(Exception, match="not a plain decimal integer"):
        df.select(parse_mark("payload", on_error="fail")).collect()
    with pytest.raises(ValueError):
        parse_mark("payload", on_error="skip")


# Bodies as a binary feed might deliver them, made up for the test.
ODD_BODIES = [
    b"3", b"\xef\xbb\xbf3", b"3\xff", b"\xff\xfe3\x00", b"3\x00", b"5\xe2\x80\x8b", b"\xd9\xa3",
    b"", b" 4", b"05", b"+3", b"6", b"\xf0\x9f\x98", b"\xe0\x80\x80", b"\xc3", None,
]


def test_decode_matches_python_replacement(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(ODD_BODIES)], "id int, body binary")
    got = dict(df.select("id", decode_utf8("body").alias("t")).collect())
    for i, body in enumerate(ODD_BODIES):
        assert got[i] == (None if body is None else body.decode("utf-8", "replace")), body


def test_decode_and_parse_whole_frame_table(spark, sf_small):
    frames = spark.read.schema(FRAME_SCHEMA).parquet(parquet_path(sf_small, "raw_frames"))
    out = frames.select("frame_id", "body", decode_utf8("body").alias("text"))
    out = out.withColumn("mark", parse_mark("text"))
    n = 0
    for r in out.collect():
        body = None if r.body is None else bytes(r.body)
        text = None if body is None else body.decode("utf-8", "replace")
        assert r.text == text
        assert r.mark == py_mark(text)
        n += 1
    assert n == frames.count()


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)), min_size=1, max_size=30))
def test_cut_to_int32_matches_low_word(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, mark bigint")
    got = dict(df.select("id", cut_to_int32("mark").alias("k")).collect())
    assert got == {i: cut_to_int32_py(v) for i, v in enumerate(values)}


def test_cut_examples():
    assert cut_to_int32_py(4294967297) == 1
    assert cut_to_int32_py(2147483648) == INT_MIN
    assert cut_to_int32_py(-2147483649) == INT_MAX
    assert cut_to_int32_py(None) is None


def test_parse_keeps_row_count(spark, sf_small):
    messages = spark.read.parquet(parquet_path(sf_small, "feedback_messages"))
    parsed = messages.select("message_id", parse_mark("payload").alias("mark"))
    assert parsed.count() == messages.count()
    assert parsed.filter(F.col("mark").isNotNull()).count() > 0


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=127), max_size=12), min_size=1, max_size=40))
def test_parse_mark_equals_java_parse_int_on_ascii(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload string")
    java = F.expr("try_reflect('java.lang.Integer', 'parseInt', payload)").cast("int")
    out = df.select("id", parse_mark("payload").alias("ours"), java.alias("java")).collect()
    assert all(r.ours == r.java for r in out), [(payloads[r.id], r.ours, r.java) for r in out if r.ours != r.java]
