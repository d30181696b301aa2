"""Times without a running shift, against a look at every shift for every entry."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parkflow.operators import sweeps
from parkflow.operators.ranking import next_at_or_after
from parkflow.sources.tables import SCHEMAS, Tables

AS_OF = dt.datetime(2025, 3, 24, 18)


def looked_up(shifts, tickets):
    runs = [(s.start_ts, s.end_ts or AS_OF) for s in shifts if s.start_ts and s.start_ts <= (s.end_ts or AS_OF)]
    periods = defaultdict(lambda: [0, 0])
    for t in {t.id: t for t in tickets}.values():
        if t.entry_ts and not any(a <= t.entry_ts <= b for a, b in runs):
            key = max((b for _, b in runs if b < t.entry_ts), default=None), min((a for a, _ in runs if a > t.entry_ts), default=None)
            periods[key][0] += 1
            periods[key][1] += (t.fee or 0) if t.exit_ts else 0
    return {(*k, *v) for k, v in periods.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("kept", ["true", "id % 9 = 0", "false"])
def test_unattended_periods(spark, data_dir, name, kept):
    t = Tables(spark, os.path.join(data_dir, name))
    shifts = t.shifts.filter(kept)
    got = sweeps.unattended_periods(shifts, t.gate_tickets, F.lit(AS_OF).cast("timestamp_ntz")).collect()
    assert {tuple(r) for r in got} == looked_up(shifts.collect(), t.gate_tickets.collect()) and len(got) == len({r.from_ts for r in got})
    assert got or kept == "true"


def test_later_shifts_are_found_in_one_pass(spark):
    """A window frame that runs to the end of an hour is worked out anew for each of its rows."""
    shifts, tickets = (spark.createDataFrame([], SCHEMAS[name]) for name in ("shifts", "gate_tickets"))
    times = spark.createDataFrame([], "id int, ts timestamp_ntz")
    for found in (sweeps.unattended_periods(shifts, tickets, F.lit(AS_OF).cast("timestamp_ntz")), next_at_or_after(times, times, ["id"], "ts", "ts", "next")):
        plan = found._jdf.queryExecution().analyzed().toString().lower()
        assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
