"""Laws that must hold whatever the data: monotone tariffs, exact rounding, totals that add up, one outcome each."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parkflow.functions import tariffs
from parkflow.operators import desk, exits, ingest, shifts, tickets
from parkflow.sources.tables import Tables

DAY_US = 86_400_000_000


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-DAY_US, max_value=40 * DAY_US), min_size=2, max_size=40))
def test_tariffs_never_fall_as_time_grows(spark, durations):
    ds = sorted(durations)
    df = spark.createDataFrame([(d,) for d in ds], "d long")
    d = F.col("d")
    rows = df.select(tariffs.tiered(d), tariffs.incremental(d), tariffs.booth(d, F.lit("CAR")),
                     tariffs.prorata(d, F.lit(5000)), tariffs.prorata_whole(d, F.lit(2500))).collect()
    for col in range(5):
        fees = [r[col] for r in rows]
        assert fees == sorted(fees)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10 * DAY_US, max_value=400 * DAY_US), min_size=1, max_size=40),
       st.sampled_from([2500, 5000, 10000]))
def test_prorata_is_exact_half_even(spark, durations, rate):
    df = spark.createDataFrame([(d,) for d in durations], "d long")
    got = [r[0] for r in df.select(tariffs.prorata(F.col("d"), F.lit(rate))).collect()]
    want = [(Decimal(d) * rate / Decimal(3_600_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
            for d in durations]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_add_up(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    for day in ("2025-03-23", "2025-03-24"):
        s = tickets.daily_ticket_summary(t.gate_tickets, day).first()
        assert s["open"] + s["exited"] == s["total"]
    bands = shifts.revenue_by_duration_band(t.shifts, t.parking_sessions).groupBy("shift_id").agg(
        F.sum("revenue").alias("bands"))
    closed = (t.parking_sessions.filter(F.col("exit_ts").isNotNull() & F.col("shift_id").isNotNull())
              .groupBy("shift_id").agg(F.sum(F.coalesce("fee", F.lit(0))).alias("fees")))
    mismatched = bands.join(closed, "shift_id", "left").filter(F.coalesce("fees", F.lit(0)) != F.col("bands"))
    assert mismatched.count() == 0
    counts = tickets.daily_status_counts(t.gate_tickets, "2025-03-23").agg(F.sum("tickets")).first()[0] or 0
    day_total = t.gate_tickets.filter(F.to_date("entry_ts") == "2025-03-23").select("id").distinct().count()
    assert counts == day_total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_request_gets_one_outcome(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    parsed = ingest.parse_exit_requests(t.exit_requests)
    out = exits.match_exits(parsed, t.gate_tickets)
    n_req = parsed.filter("reject_reason IS NULL AND (ticket_id IS NOT NULL OR lookup_plate IS NOT NULL)").count()
    assert out.count() == out.select("event_id").distinct().count() == n_req
    closed = out.filter("outcome = 'OK'")
    assert closed.count() == closed.select("ticket_id").distinct().count()
    for name, df in (("CHECK_IN", desk.session_check_in(t.desk_requests, t.vehicles, t.parking_spots, t.shifts)),
                     ("EDIT_SPOT", desk.edit_spots(t.desk_requests, t.parking_spots, t.parking_sessions, t.vehicles)),
                     ("DELETE_SPOT", desk.delete_spots(t.desk_requests, t.parking_spots, t.parking_sessions))):
        n = t.desk_requests.filter(F.col("action") == name).count()
        assert df.count() == df.select("request_id").distinct().count() == n, name
    taken = desk.session_check_in(t.desk_requests, t.vehicles, t.parking_spots, t.shifts).filter("accepted")
    assert taken.count() == taken.select("spot_id").distinct().count()
