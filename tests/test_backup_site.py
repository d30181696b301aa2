"""Rules that the backup site handles differently, and the capture feed and tariff comparison, against plain Python."""

import datetime as dt
import os
from collections import defaultdict
from fractions import Fraction

import pytest

from parkflow.operators import desk, exits, ingest, tickets
from parkflow.sources.tables import Tables

from . import brute

HOUR = 3_600_000_000
RATES = {"CAR": 5000, "MOTORCYCLE": 2500}


@pytest.fixture(params=["sf0.01", "odd"])
def t(request, spark, data_dir):
    return Tables(spark, os.path.join(data_dir, request.param))


def micros(a, b):
    return (b - a) // dt.timedelta(microseconds=1)


def kind(v):
    v = None if v is None else v.strip().upper()
    return {"MOBIL": "CAR", "MOTOR": "MOTORCYCLE", "TRUK": "TRUCK"}.get(v, v)


def whole(us, vehicle_type):
    return round(Fraction(us * RATES.get(kind(vehicle_type), 10_000), HOUR))  # ties to even


def by_id(table):
    return {r.id: r for r in table.collect()}


def test_exits_at_hourly_rates(t):
    parsed = ingest.parse_exit_requests(t.exit_requests)
    old, tiered = by_id(t.gate_tickets), by_id(exits.vehicle_exit(parsed, t.gate_tickets))
    got = by_id(exits.vehicle_exit(parsed, t.gate_tickets, "prorata"))
    assert got.keys() == tiered.keys() and got
    for i, r in got.items():
        assert r.fee == whole(micros(r.entry_ts, r.exit_ts), old[i].vehicle_type)
        assert r.asDict() | {"fee": 0} == tiered[i].asDict() | {"fee": 0}
    with pytest.raises(ValueError):
        exits.vehicle_exit(parsed, t.gate_tickets, "free")


def test_registrations_keep_existing_rows(t):
    tables = (t.vehicles, t.parking_spots, t.operators)
    made = desk.register_keep_existing(t.desk_requests, *tables)
    got = {r.request_id: tuple(r)[1:] for r in made["outcomes"].collect()}
    forms = {"REGISTER_VEHICLE": ("vehicles", "license_plate", "plate", t.vehicles), "REGISTER_SPOT": ("parking_spots", "spot_number", "spot_number", t.parking_spots),
             "REGISTER_OPERATOR": ("operators", "username", "username", t.operators)}
    rows = {a: {r[column]: r.id for r in sorted(table.collect(), key=lambda r: -r.id)} for a, (_, _, column, table) in forms.items()}

    def valid(action, p):
        value = lambda k: brute.strip(brute.text(p.get(k))) or ""
        if action == "REGISTER_VEHICLE":
            return all(0 < len(value(k)) <= n for k, n in (("license_plate", 20), ("owner_name", 100), ("owner_contact", 20))) and value("vehicle_type") in ("CAR", "MOTORCYCLE", "TRUCK")
        if action == "REGISTER_OPERATOR":
            return 0 < len(value("username")) <= 150
        floor = value("floor").lstrip("+-")
        return 0 < len(value("spot_number")) <= 10 and p.get("spot_type") in ("CAR", "MOTORCYCLE", "TRUCK") and (not floor or floor.isdigit())

    expected = {}
    for r in sorted((r for r in t.desk_requests.collect() if r.action in forms), key=lambda r: (r.ts, r.request_id)):
        name, field, _, _ = forms[r.action]
        p = brute.payload(r.payload) or {}
        key, held = brute.strip(brute.text(p.get(field))), rows[r.action]
        outcome = "existing" if key in held else "created" if valid(r.action, p) else "rejected"
        if outcome == "created":
            held[key] = r.request_id
        expected[r.request_id] = (name, outcome, held.get(key))
    assert got == expected
    again = desk.register_keep_existing(t.desk_requests, made["vehicles"], made["parking_spots"], made["operators"])
    assert again["outcomes"].filter("outcome = 'created'").isEmpty()


def test_capture_feed_keeps_stored_values(t):
    got, old = tickets.capture_feed(t.gate_tickets).collect(), by_id(t.gate_tickets)
    assert [r.id for r in got] == sorted(old, key=lambda i: (old[i].entry_ts, i), reverse=True)
    for r in got:
        o = old[r.id]
        assert (r.ticket_number, r.plate_number, r.capture_time) == (o.plate, o.plate, o.entry_ts.isoformat())
        assert all(r[c] == o[c] for c in r.asDict() if c in o)


def test_tariffs_compared(t):
    sums = defaultdict(lambda: [0] * 7)
    for r in by_id(t.gate_tickets).values():
        if r.exit_ts:
            us, v = micros(r.entry_ts, r.exit_ts), kind(r.vehicle_type)
            base, step = (4000, 2000) if v == "CAR" else (2500, 1000)
            steps = max(0, us // HOUR - 1)
            fees = (1, not r.fee, r.fee or 0, brute.tier_fee(us), whole(us, v), base + steps * step, 5000 + steps * 2000)
            sums[r.exit_ts.strftime("%Y-%m"), v] = [a + b for a, b in zip(sums[r.exit_ts.strftime("%Y-%m"), v], fees)]
    assert {(r.month, r.vehicle_type): list(tuple(r)[2:]) for r in tickets.tariff_comparison(t.gate_tickets).collect()} == sums
