"""Set-at-a-time request operators equal a one-by-one replay of the same requests."""

import os

import pytest

from parkflow.operators import desk, exits, ingest
from parkflow.sources.tables import Tables

from . import brute

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _tickets(t):
    return {r["id"]: r for r in _rows(t.gate_tickets.select("id", "plate", "entry_ts", "exit_ts", "fee").dropDuplicates(["id"]))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_exits_equals_replay(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    parsed = ingest.parse_exit_requests(t.exit_requests)
    reqs = _rows(parsed.filter("reject_reason IS NULL AND (ticket_id IS NOT NULL OR lookup_plate IS NOT NULL)"))
    expected = brute.match_exits(reqs, _tickets(t))
    got = {r["event_id"]: (r["ticket_id"], r["outcome"]) for r in _rows(exits.match_exits(parsed, t.gate_tickets))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_shift_requests_equal_replay(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    starts, ends = brute.shift_requests(_rows(t.desk_requests), _rows(t.shifts), _tickets(t))
    got_s = {r["request_id"]: (r["operator_id"], r["accepted"], r["shift_id"], r["start_ts"])
             for r in _rows(desk.start_shifts(t.desk_requests, t.shifts))}
    assert got_s == starts
    got_e = {r["request_id"]: (r["accepted"], r["shift_id"], r["end_ts"], r["notes"], r["total_vehicles"],
                               None if r["total_revenue"] is None else round(float(r["total_revenue"]), 2))
             for r in _rows(desk.end_shifts(t.desk_requests, t.shifts, t.gate_tickets))}
    assert got_e == ends


@pytest.mark.parametrize("folder", FOLDERS)
def test_edit_spots_equals_replay(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    types = {r["id"]: r["vehicle_type"] for r in _rows(t.vehicles.select("id", "vehicle_type"))}
    expected = brute.edit_spots(_rows(t.desk_requests), _rows(t.parking_spots), _rows(t.parking_sessions), types)
    got = {r["request_id"]: (r["spot_id"], r["accepted"], r["spot_number"], r["spot_type"], r["floor"])
           for r in _rows(desk.edit_spots(t.desk_requests, t.parking_spots, t.parking_sessions, t.vehicles))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_in_first_valid_request_takes_the_spot(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    out = _rows(desk.session_check_in(t.desk_requests, t.vehicles, t.parking_spots, t.shifts))
    by_id = {r["request_id"]: r for r in out}
    reqs = [r for r in _rows(t.desk_requests) if r["action"] == "CHECK_IN"]
    active_ops = {r["operator_id"] for r in _rows(t.shifts) if r["is_active"] and r["end_ts"] is None}
    vehicles = {r["id"] for r in _rows(t.vehicles.select("id"))}
    status = {r["id"]: r["status"] for r in _rows(t.parking_spots)}

    def valid(r):
        p = brute.payload(r["payload"]) or {}
        v, s = brute.whole(p.get("vehicle_id")), brute.whole(p.get("spot_id"))
        return (v is not None and s is not None and r["operator_id"] in active_ops and v in vehicles
                and status.get(s) == "AVAILABLE")

    expected = brute.first_valid(reqs, lambda r: brute.whole((brute.payload(r["payload"]) or {}).get("spot_id")), valid)
    assert {k: by_id[k]["accepted"] for k in expected} == expected
    assert all((r["reason"] is None) == r["accepted"] for r in out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_vehicles_refuses_duplicates_in_order(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    existing = {r["plate"] for r in _rows(t.vehicles.select("plate"))}
    reqs = [r for r in _rows(t.desk_requests) if r["action"] == "REGISTER_VEHICLE"]

    def fields(r):
        p = brute.payload(r["payload"]) or {}
        return [brute.strip(brute.text(p.get(k))) for k in ("license_plate", "vehicle_type", "owner_name", "owner_contact")]

    def valid(r):
        plate, vt, name, contact = fields(r)
        return (all(v not in (None, "") for v in (plate, vt, name, contact)) and vt in ("CAR", "MOTORCYCLE", "TRUCK")
                and len(plate) <= 20 and len(name) <= 100 and len(contact) <= 20 and plate not in existing)

    expected = brute.first_valid(reqs, lambda r: fields(r)[0], valid)
    got = {r["request_id"]: r["accepted"] for r in _rows(desk.register_vehicles(t.desk_requests, t.vehicles))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_vehicle_entry_visit_counts_equal_replay(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    accepted = _rows(ingest.parse_entry_events(t.entry_requests).filter("reject_reason IS NULL"))
    history = {}
    for r in _tickets(t).values():
        k = brute.strip(r["plate"])
        history[k] = history.get(k, 0) + 1
    expected, seen = {}, {}
    for r in sorted(accepted, key=lambda r: (r["ts"], r["event_id"])):
        seen[r["plate"]] = seen.get(r["plate"], 0) + 1
        expected[r["event_id"]] = history.get(r["plate"], 0) + seen[r["plate"]]
    got = {r["id"]: r["visit_count"] for r in _rows(ingest.vehicle_entry(t.entry_requests, t.gate_tickets))}
    assert got == expected
