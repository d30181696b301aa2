"""Every desk request gets the outcome of a one-by-one replay in plain Python, and the new tables are those it ends with."""

import datetime as dt
import json
import os
import random

import pytest

from parkflow.operators import ingest
from parkflow.plans import desk_outcomes
from parkflow.sources.tables import SCHEMAS, Tables

from . import brute

TYPES = ("CAR", "MOTORCYCLE", "TRUCK")


def replay(t):
    table = lambda name: {r.id: r.asDict() for r in t[name].collect()}
    operators, vehicles, spots, sessions, shifts = map(table, ("operators", "vehicles", "parking_spots", "parking_sessions", "shifts"))
    events = [(r.ts, r.request_id, r.action, r.operator_id, brute.payload(r.payload) or {}) for r in t.desk_requests.collect()]
    events += [(r.ts, r.event_id, "API", None, {"session_id": r.session_id}) for r in ingest.parse_exit_requests(t.exit_requests).filter("session_id IS NOT NULL").collect()]
    out = {}
    for ts, rid, action, op, p in sorted(events, key=lambda e: e[:2]):
        value = lambda k: brute.strip(brute.text(p.get(k))) or ""
        number = lambda k: brute.whole(p.get(k))
        active = [s for s in shifts.values() if s["operator_id"] == op and op is not None and s["is_active"] and s["end_ts"] is None]
        newest = max(active, key=lambda s: (s["start_ts"], s["id"]), default=None)
        integer = value("floor").lstrip("+-").isdigit()
        ok = False
        if action == "CHECK_IN":
            spot = spots.get(number("spot_id"))
            ok = bool(newest and number("vehicle_id") in vehicles and spot and spot["status"] == "AVAILABLE")
            if ok:
                spot["status"] = "OCCUPIED"
                sessions[rid] = {"id": rid, "vehicle_id": number("vehicle_id"), "spot_id": spot["id"], "entry_ts": ts, "exit_ts": None, "is_active": True, "created_by": op,
                                 "checked_out_by": None, "shift_id": newest["id"]}
        elif action in ("CHECK_OUT", "API"):
            s = sessions.get(number("session_id") if action == "CHECK_OUT" else p["session_id"])
            ok = bool(s and s["is_active"])
            if ok and action == "CHECK_OUT":
                ok = bool(newest) and (not value("plate") or brute.plate_key(value("plate")) == brute.plate_key(vehicles.get(s["vehicle_id"], {}).get("plate")))
            if ok:
                s.update(exit_ts=ts, is_active=False, checked_out_by=op)
                if s["spot_id"] in spots:
                    spots[s["spot_id"]]["status"] = "AVAILABLE"
        elif action == "SHIFT_START":
            ok = op is not None and not active
            if ok:
                shifts[rid] = {"id": rid, "operator_id": op, "start_ts": ts, "end_ts": None, "is_active": True}
        elif action == "SHIFT_END":
            ok = bool(newest)
            if ok:
                newest.update(end_ts=ts, is_active=False)
        elif action == "REGISTER_VEHICLE":
            ok = all(0 < len(value(k)) <= n for k, n in (("license_plate", 20), ("owner_name", 100), ("owner_contact", 20))) and value("vehicle_type") in TYPES
            ok = ok and value("license_plate") not in {v["plate"] for v in vehicles.values()}
            if ok:
                vehicles[rid] = {"id": rid, "plate": value("license_plate"), "vehicle_type": value("vehicle_type")}
        elif action == "REGISTER_OPERATOR":
            ok = 0 < len(value("username")) <= 150 and value("username") not in {o["username"] for o in operators.values()}
            if ok:
                operators[rid] = {"id": rid, "username": value("username")}
        elif action == "REGISTER_SPOT":
            ok = 0 < len(value("spot_number")) <= 10 and p.get("spot_type") in TYPES and (integer or not value("floor"))
            ok = ok and value("spot_number") not in {s["spot_number"] for s in spots.values()}
            if ok:
                spots[rid] = {"id": rid, "spot_number": value("spot_number"), "status": "AVAILABLE"}
        elif action in ("EDIT_SPOT", "DELETE_SPOT") and number("spot_id") in spots:
            spot = spots[number("spot_id")]
            own = [s for s in sessions.values() if s["spot_id"] == spot["id"]]
            parked = max((s for s in own if s["exit_ts"] is None and s["is_active"]), key=lambda s: (s["entry_ts"], s["id"]), default=None)
            if action == "DELETE_SPOT":
                ok = not parked and not any(s["exit_ts"] for s in own)
                if ok:
                    del spots[spot["id"]]
            elif value("spot_number") and p.get("spot_type") in TYPES and integer:
                ok = ((value("spot_number"), p["spot_type"]) == (spot["spot_number"], vehicles.get(parked["vehicle_id"], {}).get("vehicle_type")) if parked else
                      value("spot_number") not in {s["spot_number"] for s in spots.values() if s is not spot})
                if ok:
                    spot["spot_number"] = value("spot_number")
        elif action == "DELETE_VEHICLE" and number("vehicle_id") in vehicles:
            ok = bool(vehicles.pop(number("vehicle_id")))
            sessions = {i: s for i, s in sessions.items() if s["vehicle_id"] != number("vehicle_id")}
        elif action == "DELETE_OPERATOR" and number("operator_id") in operators:
            gone = number("operator_id")
            ok = bool(operators.pop(gone))
            shifts = {i: s for i, s in shifts.items() if s["operator_id"] != gone}
            for s in sessions.values():
                s.update({k: None for k in ("created_by", "checked_out_by") if s[k] == gone} | ({} if s["shift_id"] in shifts else {"shift_id": None}))
        if action != "API":
            out[rid] = ok
    return out, {"operators": operators, "vehicles": vehicles, "parking_spots": spots, "parking_sessions": sessions, "shifts": shifts}


COMPARED = {"operators": ["username"], "vehicles": ["plate"], "parking_spots": ["spot_number", "status"], "shifts": ["operator_id", "end_ts", "is_active"],
            "parking_sessions": ["spot_id", "exit_ts", "is_active", "created_by", "checked_out_by", "shift_id"]}


def check(spark, t, base):
    expected, tables = replay(t)
    got = desk_outcomes.desk_request_outcomes(spark, t, base).collect()
    wrong = [(r, expected[r.request_id]) for r in got if r.accepted != expected[r.request_id]]
    assert not wrong, wrong[:5]
    assert len(got) == len(expected) and all((r.reason is None) == r.accepted for r in got)
    for name, columns in COMPARED.items():
        rows = {r.id: [r[c] for c in columns] for r in spark.read.parquet(f"{base}/{name}").collect()}
        assert rows == {i: [r[c] for c in columns] for i, r in tables[name].items()}, name
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_dir, folder, tmp_path):
    check(spark, Tables(spark, os.path.join(data_dir, folder)), str(tmp_path))


@pytest.mark.parametrize("seed", [8, 9])
def test_requests_that_depend_on_each_other(spark, tmp_path, seed):
    """Made-up requests over few rows, so that names, spots and shifts are freed and used again all the time."""
    draw, start = random.Random(seed), dt.datetime(2025, 4, 1)
    ids, names = [1, 2, 3, *range(1000, 1040)], list("ABCDEFGHIJKLMNOPQRST")
    vehicle = lambda: {"vehicle_id": draw.choice(ids)}
    kinds = {"CHECK_IN": lambda: vehicle() | {"spot_id": draw.choice(ids)}, "CHECK_OUT": lambda: {"session_id": draw.choice(entered)},
             "SHIFT_START": dict, "SHIFT_END": dict, "DELETE_VEHICLE": vehicle, "DELETE_SPOT": lambda: {"spot_id": draw.choice(ids)},
             "DELETE_OPERATOR": lambda: {"operator_id": draw.choice(ids)}, "OTHER": dict, "REGISTER_OPERATOR": lambda: {"username": draw.choice(names)},
             "REGISTER_VEHICLE": lambda: {"license_plate": draw.choice(names), "vehicle_type": draw.choice(TYPES), "owner_name": "x", "owner_contact": "y"},
             "REGISTER_SPOT": lambda: {"spot_number": draw.choice(names), "spot_type": "CAR"},
             "EDIT_SPOT": lambda: {"spot_id": draw.choice(ids), "spot_number": draw.choice(names), "spot_type": draw.choice(TYPES), "floor": 2}}
    often = [30, 20, 6, 2, 1, 2, 1, 1, 3, 3, 3, 8]
    drawn = [*draw.choices(["REGISTER_VEHICLE", "REGISTER_SPOT", "SHIFT_START"], k=40), *draw.choices([*kinds], often, k=560)]
    entered = [1000 + i for i, kind in enumerate(drawn) if kind == "CHECK_IN"]
    requests = [(1000 + i, start + dt.timedelta(minutes=i // 2), draw.choice([1, 1, 2, None]), kind, json.dumps(kinds[kind]())) for i, kind in enumerate(drawn)]
    day = dt.datetime(2025, 1, 1)
    rows = {"desk_requests": [dict(zip(("request_id", "ts", "operator_id", "action", "payload"), r)) for r in requests],
            "vehicles": [{"id": i, "plate": f"P{i}", "vehicle_type": TYPES[i - 1], "owner_name": "x", "owner_contact": "y", "created_at": day} for i in (1, 2, 3)],
            "parking_spots": [{"id": i, "spot_number": names[i - 1], "spot_type": "CAR", "status": "AVAILABLE", "floor": 1, "created_at": day} for i in (1, 2, 3)],
            "operators": [{"id": i, "username": names[i], "first_name": "", "last_name": "", "email": ""} for i in (1, 2)],
            "parking_sessions": [], "shifts": [], "gate_tickets": [], "exit_requests": [{"event_id": 5000 + i, "ts": start + dt.timedelta(minutes=7 * i), "payload": json.dumps({"ticketNumber": 1000 + 13 * i})} for i in range(40)]}
    for name, made in rows.items():
        spark.createDataFrame(made, SCHEMAS[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    expected = check(spark, Tables(spark, f"{tmp_path}/in"), f"{tmp_path}/out")
    assert 60 < sum(expected.values()) < 540
