"""End-to-end properties of the batch feedback job against a brute-force version."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedroute.functions.keys import cut_to_int32_py
from feedroute.operators.dimension import load_lookup
from feedroute.plans.feedback import routed_labels
from feedroute.sources.schemas import LABEL_SCHEMA

payloads = st.one_of(
    st.none(),
    st.sampled_from(["1", "2", "3", "4", "5", "05", "+4", "-0", "0", "6", " 3", "3\n", "", "x", "2147483648", "٣"]),
    st.text(alphabet="+-0123456789 ", max_size=4),
)

label_tables = st.dictionaries(
    st.one_of(st.integers(min_value=-2, max_value=8), st.integers(min_value=2**32 - 2, max_value=2**32 + 8)),
    st.text(max_size=5),
    max_size=6,
).filter(lambda d: len({cut_to_int32_py(k) for k in d}) == len(d))


def brute_force(payload_list, labels):
    by_key = {cut_to_int32_py(k): v for k, v in labels.items()}
    out = Counter()
    for p in payload_list:
        if p is None or not re.fullmatch(r"[+-]?[0-9]+", p, flags=re.ASCII):
            continue
        m = int(p)
        route = "low" if m in (1, 2, 3) else "high" if m in (4, 5) else None
        if route:
            out[(route, by_key.get(m))] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, max_size=40), label_tables)
def test_batch_job_matches_brute_force(spark, payload_list, labels):
    messages = spark.createDataFrame([(i, p) for i, p in enumerate(payload_list)], "message_id bigint, payload string")
    table = load_lookup(spark.createDataFrame(sorted(labels.items()), LABEL_SCHEMA), frozen=False)
    got = Counter((r.route, r.mark) for r in routed_labels(messages, table).collect())
    assert got == brute_force(payload_list, labels)
