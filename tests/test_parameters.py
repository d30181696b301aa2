"""Invalid parameters are refused; the other states of the shift filter keep the right shifts."""

import pytest

from parkflow.operators import shifts, tickets
from parkflow.sources.tables import Tables


@pytest.mark.parametrize("days", [0, 31, -1, 2.5, True])
def test_peak_hours_days_must_be_1_to_30(spark, sf0001, days):
    with pytest.raises(ValueError):
        tickets.peak_hours(Tables(spark, sf0001).gate_tickets, days=days)


@pytest.mark.parametrize("call", [
    lambda g: tickets.revenue_report(g, period="year"),
    lambda g: tickets.active_tickets(g, by="plate"),
    lambda g: tickets.completed_tickets(g, by="gate"),
    lambda g: tickets.search_tickets(g, state="parked"),
    lambda g: tickets.open_ticket_listing(g, key="gate"),
    lambda g: tickets.accrued_fees(g, tariff="monthly"),
    lambda g: tickets.label_stays(g, style="sms"),
])
def test_unknown_choices_are_refused(spark, sf0001, call):
    with pytest.raises((ValueError, KeyError)):
        call(Tables(spark, sf0001).gate_tickets)


def test_shift_filter_states(spark, sf0001):
    s = Tables(spark, sf0001).shifts
    everything = shifts.filter_shifts(s, "all", None, None).collect()
    active = shifts.filter_shifts(s, "active", None, None).collect()
    done = shifts.filter_shifts(s, "completed", None, None).collect()
    assert len(everything) == s.count() == len(active) + len(done)
    assert all(r["end_ts"] is None for r in active) and all(r["end_ts"] is not None for r in done)
    assert [(r["start_ts"], r["id"]) for r in everything] == sorted(((r["start_ts"], r["id"]) for r in everything),
                                                                    reverse=True)
    with pytest.raises(ValueError):
        shifts.filter_shifts(s, "paused")


def test_spot_utilization_filters(spark, sf001):
    import datetime as dt

    from parkflow.operators import occupancy

    t = Tables(spark, sf001)
    got = {r["floor"]: r for r in occupancy.spot_utilization(t.parking_spots, t.parking_sessions, "2025-03-18",
                                                                 "2025-03-24", floor=1, spot_type="CAR").collect()}
    spots = [r for r in t.parking_spots.collect() if r["floor"] == 1 and r["spot_type"] == "CAR"]
    ids = {r["id"] for r in spots}
    lo, hi = dt.date(2025, 3, 18), dt.date(2025, 3, 24)
    counted = [s for s in t.parking_sessions.collect() if s["spot_id"] in ids and lo <= s["entry_ts"].date() <= hi]
    closed = [(s["exit_ts"] - s["entry_ts"]) / dt.timedelta(hours=1) for s in counted if s["exit_ts"] is not None]
    assert set(got) == ({1, None} if spots else set())
    for key in (1, None):
        r = got[key]
        avail = sum(1 for s in spots if s["status"] == "AVAILABLE")
        assert (r["total"], r["available"], r["sessions"]) == (len(spots), avail, len(counted))
        assert r["turnover"] == pytest.approx(len(counted) / len(spots) / 7)
        assert (r["avg_hours"] is None) == (not closed)
        if closed:
            assert r["avg_hours"] == pytest.approx(sum(closed) / len(closed))


def test_search_filters(spark, sf001):
    from parkflow.operators import sessions

    t = Tables(spark, sf001)
    vehicles = t.vehicles.collect()
    got = {r["id"] for r in sessions.search_vehicles(t.vehicles, "a", "TRUCK").collect()}
    want = {r["id"] for r in vehicles if r["vehicle_type"] == "TRUCK"
            and ("a" in r["plate"].replace(" ", "").lower() or "a" in r["owner_name"].lower())}
    assert got == want
    spots = t.parking_spots.collect()
    got = [r["id"] for r in sessions.search_spots(t.parking_spots, None, "CAR", None, 2).collect()]
    want = [r["id"] for r in sorted((r for r in spots if r["spot_type"] == "CAR" and r["floor"] == 2),
                                     key=lambda r: (r["floor"], r["spot_number"]))]
    assert got == want
