"""Physical plans: broadcast lookups, no shuffle of the message input, pruned scans, no Python."""

from __future__ import annotations

import re

import pytest

from feedroute.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return plan.count("Exchange") - plan.count("BroadcastExchange")


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.feedback_route_preview, {"message_id", "payload"}),
        (jobs.label_archive_marks, {"archive_id", "mark"}),
        (jobs.route_by_custom_sets, {"message_id", "payload"}),
        (jobs.parse_int_payload, {"message_id", "payload"}),
    ],
)
def test_native_jobs_scan_only_needed_columns_and_never_shuffle(spark, sf_small, job, columns):
    plan = plan_of(job(spark, sf_small))
    assert shuffles(plan) == 0, plan
    assert not any(node in plan for node in PYTHON_NODES), plan
    scanned = set()
    for schema in re.findall(r"struct<([^>]*)>", plan):
        scanned |= {part.split(":")[0] for part in schema.split(",") if part}
    assert columns <= scanned
    assert not scanned & {"publish_ts", "receive_ts", "device_id", "channel", "recorded_ts", "delivery_attempt"}, plan


@pytest.mark.parametrize("job", [jobs.feedback_route_preview, jobs.label_archive_marks, jobs.route_by_custom_sets])
def test_lookups_are_broadcast(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_route_filter_is_applied_before_the_join(spark, sf_small):
    plan = jobs.feedback_route_preview(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "IN (1,2,3,4,5)" in plan[join_at:]


def test_spelling_needs_no_join(spark, sf_small):
    archive = jobs._archive(spark, sf_small).select("archive_id", "mark")
    from feedroute.plans.feedback import spell_marks
    from feedroute.sources.inline import WORDS

    plan = plan_of(spell_marks(archive, WORDS))
    assert "Join" not in plan and shuffles(plan) == 0


def test_user_function_jobs_keep_partitioning(spark, sf_small):
    plan = plan_of(jobs.udf_side_input(spark, sf_small))
    assert "MapInArrow" in plan and shuffles(plan) == 0
