"""Plain-Python, one-request-at-a-time versions of the order-dependent operators.

They follow the written rules literally, in (ts, id) order, and serve as the
reference for the set-at-a-time Spark operators on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re


def plate_key(s):
    return None if s is None else re.sub(r"\s", "", s).upper()


def payload(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def whole(v):
    t = text(v)
    if t is None:
        return None
    t = t.strip()
    return int(t) if re.fullmatch(r"[0-9]{1,18}", t) else None


def strip(v):
    return None if v is None else v.strip()


def match_exits(reqs, tickets):
    """reqs: dicts with event_id, ts, ticket_id, lookup_plate, verify_plate. tickets: id -> dict(plate, entry_ts, exit_ts)."""
    closed = {i for i, t in tickets.items() if t["exit_ts"] is not None}
    out = {}
    for r in sorted((r for r in reqs if r["ticket_id"] is not None), key=lambda r: (r["ts"], r["event_id"])):
        t = tickets.get(r["ticket_id"])
        if t is None:
            out[r["event_id"]] = (None, "TICKET_NOT_FOUND")
        elif r["ticket_id"] in closed:
            out[r["event_id"]] = (r["ticket_id"], "TICKET_USED")
        elif r["verify_plate"] is not None and plate_key(r["verify_plate"]) != plate_key(t["plate"]):
            out[r["event_id"]] = (r["ticket_id"], "INVALID_PLATE")
        else:
            closed.add(r["ticket_id"])
            out[r["event_id"]] = (r["ticket_id"], "OK")
    for r in sorted((r for r in reqs if r["ticket_id"] is None), key=lambda r: (r["ts"], r["event_id"])):
        k = plate_key(r["lookup_plate"])
        cands = [(t["entry_ts"], i) for i, t in tickets.items()
                 if i not in closed and plate_key(t["plate"]) == k and k != ""]
        if cands:
            _, i = max(cands)
            closed.add(i)
            out[r["event_id"]] = (i, "OK")
        else:
            out[r["event_id"]] = (None, "TICKET_NOT_FOUND")
    return out


def shift_requests(desk, shifts, tickets):
    """Start/end outcomes. Returns (starts, ends): request_id -> outcome tuples."""
    active = {}
    for s in shifts:
        if s["is_active"] and s["end_ts"] is None:
            active.setdefault(s["operator_id"], []).append((s["start_ts"], s["id"]))
    starts, ends = {}, {}
    reqs = sorted((r for r in desk if r["action"] in ("SHIFT_START", "SHIFT_END")), key=lambda r: (r["ts"], r["request_id"]))
    for r in reqs:
        op = r["operator_id"]
        stack = active.setdefault(op, []) if op is not None else []
        if r["action"] == "SHIFT_START":
            ok = op is not None and not stack
            if ok:
                stack.append((r["ts"], r["request_id"]))
            starts[r["request_id"]] = (op, ok, r["request_id"] if ok else None, r["ts"] if ok else None)
        else:
            ok = op is not None and bool(stack)
            if ok:
                start, sid = max(stack)
                stack.remove((start, sid))
                n = rev = 0
                for t in tickets.values():
                    if start <= t["entry_ts"] <= r["ts"]:
                        n += 1
                        if t["exit_ts"] is not None:
                            rev += float(t["fee"] or 0)
                notes = (payload(r["payload"]) or {}).get("notes")
                ends[r["request_id"]] = (True, sid, r["ts"], text(notes), n, round(rev, 2))
            else:
                ends[r["request_id"]] = (False, None, None, None, None, None)
    return starts, ends


def edit_spots(desk, spots, sessions, vehicle_types):
    """request_id -> (spot_id, accepted, number, type, floor)."""
    current = {s["id"]: s["spot_number"] for s in spots}
    newest_open = {}
    for s in sessions:
        if s["exit_ts"] is None and s["is_active"]:
            k = (s["entry_ts"], s["id"])
            if s["spot_id"] not in newest_open or k > newest_open[s["spot_id"]][0]:
                newest_open[s["spot_id"]] = (k, s["vehicle_id"])
    out = {}
    reqs = sorted((r for r in desk if r["action"] == "EDIT_SPOT"), key=lambda r: (r["ts"], r["request_id"]))
    for r in reqs:
        p = payload(r["payload"]) or {}
        sid = whole(p.get("spot_id"))
        num, typ, flo = strip(text(p.get("spot_number"))), text(p.get("spot_type")), text(p.get("floor"))
        ok = sid is not None and sid in current
        ok = ok and num not in (None, "") and typ is not None and typ.strip() != "" and flo is not None and flo.strip() != ""
        floor = int(flo.strip()) if ok and re.fullmatch(r"-?[0-9]{1,9}", flo.strip()) else None
        ok = ok and floor is not None and typ in ("CAR", "MOTORCYCLE", "TRUCK")
        if ok:
            if sid in newest_open:
                ok = num == current[sid] and typ == vehicle_types.get(newest_open[sid][1])
            else:
                ok = all(n != num for i, n in current.items() if i != sid)
        if ok:
            current[sid] = num
        out[r["request_id"]] = (sid, ok, num if ok else None, typ if ok else None, floor if ok else None)
    return out


def first_valid(reqs, key, valid):
    """request_id -> accepted, where the first valid request per key wins."""
    seen, out = set(), {}
    for r in sorted(reqs, key=lambda r: (r["ts"], r["request_id"])):
        k = key(r)
        ok = valid(r) and k not in seen
        if ok:
            seen.add(k)
        out[r["request_id"]] = ok
    return out


def tier_fee(us):
    for hours, fee in ((1, 3000), (2, 6000), (4, 10000)):
        if us <= hours * 3_600_000_000:
            return fee
    return 15000


def lifecycle(start_open, entries, exits):
    """start_open: id -> (plate, entry_ts); entries: dicts event_id, ts, plate; exits: dicts event_id, ts,
    ticket_id, lookup_plate, verify_plate. Returns event_id -> (ticket_id, outcome, fee)."""
    tickets = {i: [p, t, False] for i, (p, t) in start_open.items()}
    events = [(e["ts"], e["event_id"], "entry", e) for e in entries] + [(x["ts"], x["event_id"], "exit", x) for x in exits]
    out = {}
    for ts, eid, kind, ev in sorted(events, key=lambda e: (e[0], e[1])):
        if kind == "entry":
            tickets.setdefault(eid, [ev["plate"], ts, False])
            continue
        target, outcome = None, "TICKET_NOT_FOUND"
        if ev["ticket_id"] is not None:
            t = tickets.get(ev["ticket_id"])
            if t is not None:
                target = ev["ticket_id"]
                if t[2]:
                    outcome = "TICKET_USED"
                elif ev["verify_plate"] is not None and plate_key(ev["verify_plate"]) != plate_key(t[0]):
                    outcome = "INVALID_PLATE"
                else:
                    outcome = "OK"
        else:
            k = plate_key(ev["lookup_plate"])
            live = [(t[1], i) for i, t in tickets.items() if not t[2] and plate_key(t[0]) == k]
            if live:
                target, outcome = max(live)[1], "OK"
        fee = None
        if outcome == "OK":
            tickets[target][2] = True
            fee = tier_fee((ts - tickets[target][1]) // dt.timedelta(microseconds=1))
        out[eid] = (target, outcome, fee)
    return out


def _present(v):
    t = text(v)
    return None if t is None or t.strip() == "" else t


def _vtype(v):
    t = v.strip().upper()
    return {"MOBIL": "CAR", "MOTOR": "MOTORCYCLE", "TRUK": "TRUCK"}.get(t, t)


def parse_entry(payload_text):
    """(plate, vehicle_type, entry_gate, entry_method, confidence_score, rejected) of one entry payload."""
    p = payload(payload_text)
    if p is None:
        return (None, None, None, None, None, True)
    raw = p.get("plate_number") if p.get("plate_number") is not None else p.get("plat")
    if not isinstance(raw, str) or raw.strip() == "":
        return (None, None, None, None, None, True)
    default = "CAR" if p.get("plate_number") is not None else "MOTORCYCLE"
    vt = _present(p.get("vehicle_type")) or _present(p.get("jenis")) or default
    cs = text(p.get("confidence_score"))
    try:
        cs = float(cs.strip()) if cs is not None else None
    except ValueError:
        cs = None
    return (text(raw).strip(), _vtype(vt), _present(p.get("entry_gate")) or "MAIN",
            _present(p.get("entry_method")) or "AUTOMATIC", cs, False)


def parse_exit(payload_text):
    """(session_id, ticket_id, lookup_plate, verify_plate, rejected) of one exit payload."""
    p = payload(payload_text)
    if p is None:
        return (None, None, None, None, True)
    id_key = "ticket_id" in p or "tiket" in p
    session_id = whole(p.get("ticketNumber"))
    ticket_id = whole(p.get("ticket_id"))
    if ticket_id is None:
        ticket_id = whole(p.get("tiket"))

    def plate(v):
        t = text(v)
        return None if t is None or t.strip() == "" else t.strip()

    lookup = plate(p.get("ticket_number"))
    if lookup is None and not id_key:
        lookup = plate(p.get("plat_no"))
    verify = (plate(p.get("plat_no")) or plate(p.get("plat"))) if id_key else None
    if session_id is None and ticket_id is None and lookup is None:
        return (None, None, None, None, True)
    return (session_id, ticket_id, lookup, verify, False)
