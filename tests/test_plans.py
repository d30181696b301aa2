"""Physical plans of the batch jobs: no nested-loop or cartesian joins, no Python on executors,
and day filters pushed into the Parquet scan."""

import contextlib
import io

import pytest

from parkflow import cli

# Jobs that run Structured Streaming queries or iterate jobs to a fixed point are checked elsewhere.
SKIP = {"stream_entries", "stream_traffic", "stream_last_hour", "stream_overstays", "stream_ticket_lifecycle",
        "desk_request_replay", "edit_spots"}
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(cli.jobs()) - SKIP))
def test_batch_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(cli.jobs()[name](spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_day_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(cli.jobs()["daily_ticket_summary"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(entry_ts), GreaterThanOrEqual(entry_ts,2025-03-24T00:00)" in plan
    assert "ReadSchema: struct<id:bigint,entry_ts:timestamp_ntz,exit_ts:timestamp_ntz,vehicle_type:string,fee:decimal(10,2)>" in plan
