"""More queries without reference SQL, checked against plain-Python readings of their rules on the real tables."""

import csv
import datetime as dt
import glob
import json
import os
import re
import tempfile
from decimal import Decimal

import pytest

from parkflow.operators import desk, exits, ingest, profile, shifts, tickets
from parkflow.operators import sessions as sessions_ops
from parkflow.operators.ingest import parse_exit_requests
from parkflow.sources.tables import Tables

from . import brute

FOLDERS = ["sf0.01", "odd"]
US = dt.timedelta(microseconds=1)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _tables(spark, data_dir, folder):
    return Tables(spark, os.path.join(data_dir, folder))


def _once(t):
    return {r["id"]: r for r in _rows(t.gate_tickets.drop("device_info").dropDuplicates(["id"]))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_tickets(spark, data_dir, folder):
    t = _tables(spark, data_dir, folder)
    parsed = parse_exit_requests(t.exit_requests)
    reqs = _rows(parsed.filter("reject_reason IS NULL AND (ticket_id IS NOT NULL OR lookup_plate IS NOT NULL)"))
    tk = _once(t)
    newest = {}
    for i, r in tk.items():
        k = brute.plate_key(r["plate"])
        if r["exit_ts"] is None and k != "" and (k not in newest or (r["entry_ts"], i) > newest[k]):
            newest[k] = (r["entry_ts"], i)
    got = {r["event_id"]: r for r in _rows(exits.check_tickets(parsed, t.gate_tickets))}
    assert got.keys() == {r["event_id"] for r in reqs}
    for r in reqs:
        tid = r["ticket_id"] if r["ticket_id"] is not None else newest.get(brute.plate_key(r["lookup_plate"]), (0, None))[1]
        g = got[r["event_id"]]
        if tid is None or tid not in tk:
            assert (g["outcome"], g["ticket_id"], g["is_parked"], g["is_paid"], g["is_valid"]) == (
                "TICKET_NOT_FOUND", None, False, False, False)
            continue
        x = tk[tid]
        if x["exit_ts"] is not None:
            outcome = "TICKET_USED"
        elif r["verify_plate"] is not None and brute.plate_key(r["verify_plate"]) != brute.plate_key(x["plate"]):
            outcome = "INVALID_PLATE"
        else:
            outcome = "OK"
        us = (r["ts"] - x["entry_ts"]) // US
        m = us // 60_000_000
        fee = 5000 + max(0, us // 3_600_000_000 - 1) * 2000
        assert (g["ticket_id"], g["outcome"], g["entry_ts"], g["duration"], int(g["estimated_fee"]), g["is_parked"],
                g["is_paid"], g["is_valid"]) == (tid, outcome, x["entry_ts"], f"{m // 60} jam {m % 60} menit", fee,
                                                 x["exit_ts"] is None, x["exit_ts"] is not None, outcome == "OK")


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_out(spark, data_dir, folder):
    t = _tables(spark, data_dir, folder)
    sessions = {r["id"]: r for r in _rows(t.parking_sessions)}
    plates = {r["id"]: (r["plate"], r["vehicle_type"]) for r in _rows(t.vehicles)}
    active_ops = {r["operator_id"] for r in _rows(t.shifts) if r["is_active"] and r["end_ts"] is None}
    reqs = []
    for r in _rows(parse_exit_requests(t.exit_requests).filter("session_id IS NOT NULL")):
        reqs.append(dict(request_id=r["event_id"], ts=r["ts"], path="api", session_id=r["session_id"], op=None, plate=None))
    for r in _rows(t.desk_requests):
        if r["action"] == "CHECK_OUT":
            p = brute.payload(r["payload"]) or {}
            pl = brute.text(p.get("plate"))
            reqs.append(dict(request_id=r["request_id"], ts=r["ts"], path="desk", session_id=brute.whole(p.get("session_id")),
                             op=r["operator_id"], plate=None if pl is None or pl.strip() == "" else pl))
    closed, expected = set(), {}
    for r in sorted(reqs, key=lambda r: (r["ts"], r["request_id"])):
        s = sessions.get(r["session_id"])
        ok = s is not None and s["is_active"] and r["session_id"] not in closed
        if ok and r["path"] == "desk":
            vplate = plates.get(s["vehicle_id"], (None, None))[0]
            ok = r["op"] in active_ops and (r["plate"] is None or brute.plate_key(r["plate"]) == brute.plate_key(vplate))
        fee = None
        if ok:
            closed.add(r["session_id"])
            us = (r["ts"] - s["entry_ts"]) // US
            if r["path"] == "desk":
                fee = 5000 + max(0, us // 3_600_000_000 - 1) * 2000
            else:
                rate = {"CAR": 5000, "MOTORCYCLE": 2500}.get(plates.get(s["vehicle_id"], (None, None))[1], 10000)
                q, rem = divmod(us * rate, 36_000_000)
                q += 1 if 2 * rem > 36_000_000 or (2 * rem == 36_000_000 and q % 2) else 0
                fee = q / 100
        expected[r["request_id"]] = (r["path"], r["session_id"], ok, r["ts"] if ok else None, fee)
    got = {r["request_id"]: (r["path"], r["session_id"], r["accepted"], r["exit_ts"],
                             None if r["fee"] is None else float(r["fee"]))
           for r in _rows(desk.session_check_out(t.exit_requests, t.desk_requests, t.parking_sessions, t.vehicles, t.shifts))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_and_register_spots_and_operators(spark, data_dir, folder):
    t = _tables(spark, data_dir, folder)
    d = _rows(t.desk_requests)
    spots = {r["id"] for r in _rows(t.parking_spots)}
    in_use = {r["spot_id"] for r in _rows(t.parking_sessions) if r["exit_ts"] is None and r["is_active"]}
    history = {r["spot_id"] for r in _rows(t.parking_sessions) if r["exit_ts"] is not None}

    def spot_of(r):
        return brute.whole((brute.payload(r["payload"]) or {}).get("spot_id"))

    dels = [r for r in d if r["action"] == "DELETE_SPOT"]
    expected = brute.first_valid(dels, spot_of, lambda r: spot_of(r) in spots and spot_of(r) not in in_use
                                 and spot_of(r) not in history)
    got = {r["request_id"]: r["accepted"] for r in _rows(desk.delete_spots(t.desk_requests, t.parking_spots, t.parking_sessions))}
    assert got == expected

    numbers = {r["spot_number"] for r in _rows(t.parking_spots)}

    def spot_fields(r):
        p = brute.payload(r["payload"]) or {}
        fl = brute.text(p.get("floor"))
        floor = 1 if fl is None or fl.strip() == "" else (int(fl.strip()) if re.fullmatch(r"-?[0-9]{1,9}", fl.strip()) else None)
        return brute.strip(brute.text(p.get("spot_number"))), brute.text(p.get("spot_type")), floor

    regs = [r for r in d if r["action"] == "REGISTER_SPOT"]
    expected = brute.first_valid(regs, lambda r: spot_fields(r)[0], lambda r: (
        spot_fields(r)[0] not in (None, "") and len(spot_fields(r)[0]) <= 10 and spot_fields(r)[0] not in numbers
        and spot_fields(r)[1] in ("CAR", "MOTORCYCLE", "TRUCK") and spot_fields(r)[2] is not None))
    got = {r["request_id"]: r["accepted"] for r in _rows(desk.register_spots(t.desk_requests, t.parking_spots))}
    assert got == expected

    users = {r["username"] for r in _rows(t.operators)}

    def username(r):
        return brute.strip(brute.text((brute.payload(r["payload"]) or {}).get("username")))

    regs = [r for r in d if r["action"] == "REGISTER_OPERATOR"]
    expected = brute.first_valid(regs, username, lambda r: username(r) not in (None, "") and len(username(r)) <= 150
                                 and username(r) not in users)
    got = {r["request_id"]: r["accepted"] for r in _rows(desk.register_operators(t.desk_requests, t.operators))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_cascade_delete(spark, data_dir, folder):
    t = _tables(spark, data_dir, folder)
    d = _rows(t.desk_requests)
    veh = {r["id"] for r in _rows(t.vehicles)}
    ops = {r["id"] for r in _rows(t.operators)}
    dv = {brute.whole((brute.payload(r["payload"]) or {}).get("vehicle_id")) for r in d if r["action"] == "DELETE_VEHICLE"} & veh
    do = {brute.whole((brute.payload(r["payload"]) or {}).get("operator_id")) for r in d if r["action"] == "DELETE_OPERATOR"} & ops
    dsh = {r["id"] for r in _rows(t.shifts) if r["operator_id"] in do}
    expected = {("vehicles", i): "deleted" for i in dv} | {("operators", i): "deleted" for i in do}
    expected |= {("shifts", i): "deleted" for i in dsh}
    for s in _rows(t.parking_sessions):
        if s["vehicle_id"] in dv:
            expected[("parking_sessions", s["id"])] = "deleted"
        elif s["created_by"] in do or s["checked_out_by"] in do or s["shift_id"] in dsh:
            expected[("parking_sessions", s["id"])] = "nulled"
    res = desk.cascade_delete(t.desk_requests, t.vehicles, t.operators, t.parking_sessions, t.shifts)
    got = {(r["table_name"], r["row_id"]): r["change"] for r in _rows(res["changes"])}
    assert got == expected
    assert res["parking_sessions"].count() == t.parking_sessions.count() - sum(
        1 for k, v in expected.items() if k[0] == "parking_sessions" and v == "deleted")


CLASSES = [(200, 299, "THUNDERSTORM"), (300, 399, "DRIZZLE"), (500, 599, "RAINY"), (600, 699, "SNOW"), (700, 799, "FOG"),
           (800, 800, "CLEAR")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_classify_weather(spark, data_dir, folder):
    t = _tables(spark, data_dir, folder)
    expected = {}
    for r in _rows(t.entry_requests):
        p = brute.payload(r["payload"])
        if p is None or not ({"weather_code", "weather_main", "weather_condition"} & p.keys()):
            continue
        c = p.get("weather_code")
        code = c if isinstance(c, int) and not isinstance(c, bool) and abs(c) < 10 ** 9 else None
        if code is not None:
            cls = next((n for lo, hi, n in CLASSES if lo <= code <= hi), None)
            if cls is None:
                main = brute.text(p.get("weather_main"))
                cls = "CLOUDY" if code > 800 else (None if main is None else main.strip().upper())
        else:
            cond = brute.text(p.get("weather_condition"))
            cls = None if cond is None else cond.strip().upper()
        expected[r["event_id"]] = (code, cls or None)
    got = {r["event_id"]: (r["weather_code"], r["weather_class"]) for r in _rows(ingest.classify_weather(t.entry_requests))}
    assert got == expected


def _parse_time(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)([+-]\d{2}:\d{2})?", s.strip())
    if not m:
        return None
    try:
        frac = m.group(2).split(".")
        base = dt.datetime.fromisoformat(f"{m.group(1)} {frac[0]}")
    except ValueError:
        return None
    if len(frac) > 1:
        base += dt.timedelta(microseconds=int((frac[1] + "000000")[:6]))
    if m.group(3):
        sign = -1 if m.group(3)[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(m.group(3)[1:3]), minutes=int(m.group(3)[4:6]))
    return base


@pytest.mark.parametrize("folder", FOLDERS)
def test_offline_normalisation_merge_and_numbers(spark, data_dir, folder):
    t = _tables(spark, data_dir, folder)
    off = _rows(t.offline_tickets)
    norm = {r["id"]: r for r in _rows(ingest.normalize_offline_tickets(t.offline_tickets))}
    assert norm.keys() == {r["id"] for r in off}
    local = {}
    for r in off:
        e, x = _parse_time(r["DateMasuk"]), _parse_time(r["DateKeluar"])
        ok = e is not None and (r["DateKeluar"] is None or x is not None)
        n = norm[r["id"]]
        assert (n["reject_reason"] is None) == ok, r
        assert n["entry_ts"] == e and n["exit_ts"] == x
        if ok:
            local[r["id"]] = n

    server = _once(t)
    stays = {}
    for src, rows in (("server", server), ("local", local)):
        for i, r in rows.items():
            rank = (0 if r["exit_ts"] is not None else 1, 0 if src == "server" else 1, i)
            k = (r["plate"], r["entry_ts"])
            if k not in stays or rank < stays[k][0]:
                stays[k] = (rank, src, i)
    got = {(r["source"], r["id"]) for r in _rows(ingest.merge_offline_tickets(t.gate_tickets, t.offline_tickets))}
    assert got == {(src, i) for _, src, i in stays.values()}

    seqs, expected = {}, {}
    for src, rows in (("server", server), ("local", local)):
        for i, r in sorted(rows.items(), key=lambda kv: (kv[1]["entry_ts"], kv[0])):
            day = r["entry_ts"].date()
            seqs[(src, day)] = seqs.get((src, day), 0) + 1
            prefix = "PKR" if src == "server" else "OFF"
            expected[(src, i)] = f"{prefix}{day:%Y%m%d}{seqs[(src, day)]:04d}"
    got = {(r["source"], r["id"]): r["ticket_number"] for r in _rows(ingest.assign_ticket_numbers(t.gate_tickets, t.offline_tickets))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_profile(spark, data_dir, folder):
    t = _tables(spark, data_dir, folder)
    got = {r["table_name"]: (r["rows"], r["first_ts"], r["last_ts"])
           for r in _rows(profile.table_profile({n: t[n] for n, _ in profile.PROFILED}))}
    for name, col in profile.PROFILED:
        vals = [r[col] for r in _rows(t[name].select(col))]
        if name == "offline_tickets":
            vals = [_parse_time(v) for v in vals]
        vals = [v for v in vals if v is not None]
        assert got[name] == (len(_rows(t[name].select(col))), min(vals, default=None), max(vals, default=None))


def test_export_active_tickets_round_trip(spark, sf001):
    t = Tables(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    rows = tickets.export_active_tickets(t.gate_tickets, path)
    expected = {r["id"]: r for r in _rows(tickets.active_ticket_export(t.gate_tickets))}
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "*.csv"))):
        with open(f, newline="") as fh:
            text = fh.read()
        assert all(line.startswith('"') for line in text.splitlines() if line)
        lines += list(csv.DictReader(text.splitlines()))
    assert len(lines) == len(expected) == rows.count()
    for line in lines:
        e = expected[int(line["id"])]
        assert line["duration"] == e["duration"] and float(line["estimated_fee"]) == float(e["estimated_fee"])


def test_notification_messages_parse_back(spark, sf001):
    t = Tables(spark, sf001)
    msgs = _rows(sessions_ops.notification_messages(t.parking_sessions, t.vehicles, t.parking_spots))
    sessions = {r["id"]: r for r in _rows(t.parking_sessions)}
    assert len(msgs) == len(sessions) + sum(1 for s in sessions.values() if s["exit_ts"] is not None)
    for m in msgs:
        body = json.loads(m["message"])
        s = sessions[m["session_id"]]
        ts = s["entry_ts"] if m["event"] == "entry" else s["exit_ts"]
        assert body["event"] == m["event"] and dt.datetime.fromisoformat(body["time"]) == ts == m["event_ts"]
        if m["event"] == "exit":
            us = (s["exit_ts"] - s["entry_ts"]) // US
            assert body["hours"] == round(us / 3_600_000_000, 2) or abs(body["hours"] - us / 3.6e9) <= 0.005
            assert body["fee"] == (None if s["fee"] is None else float(s["fee"]))


def test_current_site_shift(spark, sf001):
    t = Tables(spark, sf001)
    open_shifts = [r for r in _rows(t.shifts) if r["end_ts"] is None]
    got = _rows(shifts.current_shifts(t.shifts, "site"))
    if not open_shifts:
        assert got == []
    else:
        best = max(open_shifts, key=lambda r: (r["start_ts"], r["id"]))
        assert [(r["operator_id"], r["shift_id"], r["start_ts"]) for r in got] == [
            (best["operator_id"], best["id"], best["start_ts"])]


def test_shift_summary_of_unknown_operator(spark):
    # Shift and operator rows made up for the test: shift 2 names an operator that does not exist.
    sh = spark.createDataFrame(
        [(1, 7, dt.datetime(2025, 1, 1, 8), None, None, True, 0, Decimal("0")),
         (2, 99, dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 17), "ok", False, 3, Decimal("15000"))],
        "id bigint, operator_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, notes string, is_active boolean, "
        "total_vehicles int, total_revenue decimal(10,2)")
    ops = spark.createDataFrame([(7, "op7", "Ayu", "Lestari", "")], "id bigint, username string, first_name string, "
                                                                     "last_name string, email string")
    got = {r["shift_id"]: r for r in shifts.shift_report_summary(sh, ops).collect()}
    assert (got[1]["operator"], got[1]["end"], got[1]["status"], got[1]["notes"]) == ("Ayu Lestari", "Ongoing", "Active", "")
    assert (got[2]["operator"], got[2]["start"], got[2]["end"], got[2]["total_revenue"]) == (
        None, "2025-01-01 09:00", "2025-01-01 17:00", "Rp 15000.00")


def test_page_listings_and_list_page(spark, sf001):
    from parkflow.operators import listings

    t = Tables(spark, sf001)
    spots = _rows(listings.page_listing(t, "parking_spots"))
    assert [r["position"] for r in spots] == list(range(1, len(spots) + 1))
    assert [(r["floor"], r["spot_number"], r["id"]) for r in spots] == sorted(
        (r["floor"], r["spot_number"], r["id"]) for r in _rows(t.parking_spots))
    veh = _rows(listings.page_listing(t, "vehicles"))
    assert [r["id"] for r in veh] == [r["id"] for r in sorted(_rows(t.vehicles), key=lambda r: (r["created_at"], r["id"]),
                                                               reverse=True)]
    page = _rows(tickets.ticket_list_page(t.gate_tickets))
    assert len(page) == len(_once(t))
    assert all(r["entry_gate"] not in (None, "") and r["vehicle_type"] not in (None, "") for r in page)


def test_check_in_sees_shifts_as_of_its_time(spark):
    # Desk requests, shifts, vehicles and spots made up for the test.
    t0 = dt.datetime(2025, 3, 25, 8)
    reqs = spark.createDataFrame([
        (1, t0, 5, "SHIFT_START", "{}"),
        (2, t0 + dt.timedelta(hours=1), 5, "CHECK_IN", '{"vehicle_id": 10, "spot_id": 20}'),
        (3, t0 + dt.timedelta(hours=2), 5, "SHIFT_END", '{"notes": "done"}'),
        (4, t0 + dt.timedelta(hours=3), 5, "CHECK_IN", '{"vehicle_id": 10, "spot_id": 21}'),
    ], "request_id bigint, ts timestamp_ntz, operator_id bigint, action string, payload string")
    shifts_df = spark.createDataFrame([], "id bigint, operator_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, "
                                          "notes string, is_active boolean, total_vehicles int, total_revenue decimal(10,2)")
    vehicles = spark.createDataFrame([(10,)], "id bigint")
    spots = spark.createDataFrame([(20, "AVAILABLE"), (21, "AVAILABLE")], "id bigint, status string")
    tickets_df = spark.createDataFrame([], "id bigint, entry_ts timestamp_ntz, exit_ts timestamp_ntz, fee decimal(10,2)")
    started = desk.start_shifts(reqs, shifts_df)
    ended = desk.end_shifts(reqs, shifts_df, tickets_df)
    activity = desk.shift_activity(shifts_df, started, ended)
    got = {r["request_id"]: (r["accepted"], r["shift_id"])
           for r in desk.session_check_in(reqs, vehicles, spots, shifts_df, activity).collect()}
    assert got == {2: (True, 1), 4: (False, None)}
    snapshot_only = {r["request_id"]: r["accepted"] for r in desk.session_check_in(reqs, vehicles, spots, shifts_df).collect()}
    assert snapshot_only == {2: False, 4: False}
