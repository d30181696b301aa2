"""Overlap counts equal a plain sweep over all tickets and a comparison of all pairs of sessions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from parkflow.operators import sweeps
from parkflow.sources.tables import Tables

MICRO = dt.timedelta(microseconds=1)


def peaks(stays):
    """stays: (entry, exit or None)."""
    changes = defaultdict(int)
    days = {x.date() for s in stays for x in s if x}
    for a, b in stays:
        if b is None or b > a:
            changes[a] += 1
            if b:
                changes[b] -= 1
    for d in days:
        changes[dt.datetime.combine(d, dt.time())] += 0
    inside, out = 0, {}
    for ts in sorted(changes):
        inside += changes[ts]
        best = out.get(ts.date(), (-1, None, None))
        out[ts.date()] = (inside, ts, inside) if inside > best[0] else (*best[:2], inside)
    return out


def clashes(sessions):
    """sessions: (id, spot, entry, exit or None)."""
    by_spot, out = defaultdict(list), {}
    for i, spot, a, b in sessions:
        if b is None or b > a:
            by_spot[spot].append((a, i, b or dt.datetime.max))
    for spot, rows in by_spot.items():
        at = [[x for x in rows if x[0] <= a < x[2]] for a, _, _ in rows]
        hits = [r[0] for r, others in zip(rows, at) if any(x[:2] < r[:2] for x in others)]
        if hits:
            out[spot] = (len(rows), len(hits), max(map(len, at)), min(hits))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    stays = {r.id: (r.entry_ts, r.exit_ts) for r in t.gate_tickets.select("id", "entry_ts", "exit_ts").collect()}
    assert {r.day: tuple(r)[1:] for r in sweeps.daily_peak_occupancy(t.gate_tickets).collect()} == peaks(stays.values())
    rows = [tuple(r) for r in t.parking_sessions.select("id", "spot_id", "entry_ts", "exit_ts").collect()]
    numbers = {r.id: r.spot_number for r in t.parking_spots.collect()}
    got = {r.spot_id: (r.spot_number, *tuple(r)[2:]) for r in sweeps.double_booked_spots(t.parking_sessions, t.parking_spots).collect()}
    assert got == {k: (numbers.get(k), *v) for k, v in clashes(rows).items()}


def test_days_without_events_and_exact_instants(spark):
    day = lambda d, h=0, m=0: dt.datetime(2025, 1, d, h, m)
    stays = [(day(1, 10), day(4, 10)), (day(1, 11), day(1, 12)), (day(1, 12), day(1, 13)), (day(2), day(2)), (day(4), None), (day(4, 5), day(4, 3))]
    tickets = spark.createDataFrame([(i, *s) for i, s in enumerate(stays)], "id long, entry_ts timestamp_ntz, exit_ts timestamp_ntz")
    got = {r.day.day: tuple(r)[1:] for r in sweeps.daily_peak_occupancy(tickets).collect()}
    assert got == {1: (2, day(1, 11), 1), 2: (1, day(2), 1), 4: (2, day(4), 1)}
    sessions = tickets.selectExpr("id", "7L spot_id", "entry_ts", "exit_ts")
    spots = spark.createDataFrame([(1, "A1")], "id long, spot_number string")
    assert [tuple(r) for r in sweeps.double_booked_spots(sessions, spots).collect()] == [(7, None, 4, 3, 2, day(1, 11))]
    assert sweeps.daily_peak_occupancy(tickets.limit(0)).isEmpty() and sweeps.double_booked_spots(sessions.limit(0), spots).isEmpty()
