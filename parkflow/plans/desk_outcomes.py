"""Replay of all desk requests in time order over one shared state, with an outcome and a reason for each.

One request may depend on any earlier one, but only through what both touch. So the state is replayed in
parts, each from the results of those before it:

1. operators by username and vehicles by plate: who holds the name or plate when it is asked for;
2. shifts by operator: which shift is active when the operator acts;
3. spots, with their sessions, by groups of spots that are linked through the numbers they have or ask for.

Groups of a part are replayed side by side, each in time order. Where a rule needs a row of another part, such
as the vehicle of a check-in, the row comes with the moments between which it exists.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..functions import tariffs, vocab
from ..functions.time import micros_between
from ..operators import desk
from ..operators.ingest import parse_exit_requests
from ..operators.shifts import totals_in_ranges
from ..sources import snapshots
from ..sources.parsing import integer_code, present, whole_number
from ..sources.tables import Tables, once_per_id

# The replay functions run on executors; ship this module's code with them rather than requiring the package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENT = "struct<ts:timestamp_ntz,id:bigint>"
OUTCOME = "request_id bigint, reason string"


def replay(rows: DataFrame, by: str, step: Callable[[list[dict]], list[dict]], schema: str) -> DataFrame:
    """Apply `step` to the rows of each group in time order (ts, request_id; rows without a time first)."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(table: pa.Table) -> pa.Table:
        made = step(sorted(table.to_pylist(), key=lambda r: (r["ts"] is not None, r["ts"], r["request_id"]) if r["ts"] else (False,)))
        return pa.Table.from_pylist(made, arrow)

    return rows.groupBy(by).applyInArrow(run, schema)


def _moment() -> Column:
    return F.struct("ts", F.col("request_id").alias("id"))


def settle_names(forms: DataFrame, deletions: DataFrame, rows: DataFrame) -> DataFrame:
    """Who gets a name that one row at a time may hold.

    `forms` (request_id, ts, name) ask for a name, `deletions` (request_id, ts, row_id) free that of a row, and
    `rows` (row_id, name) hold theirs from the start. Returns request_id, row_id and reason (null if accepted).
    """
    def step(events: list[dict]) -> list[dict]:
        holders, out = set(), []
        for e in events:
            reason = None
            if e["kind"] == "row":
                holders.add(e["row_id"])
                continue
            if e["kind"] == "form":
                reason = "already registered" if holders else None
                holders |= set() if holders else {e["row_id"]}
            elif e["row_id"] in holders:
                holders.remove(e["row_id"])
            else:
                reason = "unknown row"
            out.append({"request_id": e["request_id"], "row_id": e["row_id"], "reason": reason})
        return out

    asked = forms.select(F.lit("form").alias("kind"), "request_id", "ts", F.col("request_id").alias("row_id"), "name")
    names = rows.select("row_id", "name").unionByName(asked.select("row_id", "name"))
    freed = deletions.join(names, "row_id", "left").select(F.lit("deletion").alias("kind"), "request_id", "ts", "row_id", "name")
    requests = asked.unionByName(freed.filter("name IS NOT NULL"))
    held = rows.join(requests.select("name").distinct(), "name").select(
        F.lit("row").alias("kind"), F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("timestamp_ntz").alias("ts"), "row_id", "name")
    unknown = freed.filter("name IS NULL").select("request_id", "row_id", F.lit("unknown row").alias("reason"))
    return replay(requests.unionByName(held), "name", step, "request_id bigint, row_id bigint, reason string").unionByName(unknown)


def lifetimes(rows: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """row_id, born and gone (moments; null: from the start, for ever) of all `rows` (row_id) and those registered."""
    done = outcomes.filter("reason IS NULL").join(requests.select("request_id", "ts", "action"), "request_id").withColumn("at", _moment())
    born = done.filter(F.col("action").startswith("REGISTER")).select("row_id", F.col("at").alias("born"))
    gone = done.filter(F.col("action").startswith("DELETE")).select("row_id", F.col("at").alias("gone"))
    return rows.select("row_id", F.lit(None).cast(MOMENT).alias("born")).unionByName(born).join(gone, "row_id", "left")


def settle_shifts(requests: DataFrame, gone: DataFrame, shifts: DataFrame) -> DataFrame:
    """What each request finds, opens or ends among its operator's shifts, in time order.

    `requests` has request_id, ts, action and operator_id; `gone` (request_id, ts, operator_id) are deletions of operators.
    Returns request_id, shift_id, start_ts and operator_id; shift_id is null where a needed shift is missing or an open one is in the way.
    """
    def step(events: list[dict]) -> list[dict]:
        active, out = [], []
        for e in events:
            if e["action"] == "ACTIVE":
                active.append((e["start_ts"], e["shift_id"]))
                continue
            found = max(active, default=None)
            if e["action"] == "DELETE_OPERATOR":
                active = []
                continue
            if e["action"] == "SHIFT_START":
                found = None if active else (e["ts"], e["request_id"])
                active += [found] if found else []
            elif e["action"] == "SHIFT_END" and found:
                active.remove(found)
            out.append({"request_id": e["request_id"], "operator_id": e["operator_id"], "start_ts": found and found[0], "shift_id": found and found[1]})
        return out

    none = {"request_id": "bigint", "ts": "timestamp_ntz", "start_ts": "timestamp_ntz", "shift_id": "bigint"}
    null = lambda *names: [F.lit(None).cast(none[n]).alias(n) for n in names]
    acts = requests.filter(F.col("action").isin("SHIFT_START", "SHIFT_END", "CHECK_IN", "CHECK_OUT") & F.col("operator_id").isNotNull())
    rows = acts.select("request_id", "ts", "action", "operator_id", *null("start_ts", "shift_id")).unionByName(
        gone.select("request_id", "ts", F.lit("DELETE_OPERATOR").alias("action"), "operator_id", *null("start_ts", "shift_id"))).unionByName(
        shifts.filter("is_active AND end_ts IS NULL").select(*null("request_id", "ts"), F.lit("ACTIVE").alias("action"), "operator_id", "start_ts", F.col("id").alias("shift_id")))
    return replay(rows, "operator_id", step, "request_id bigint, operator_id bigint, start_ts timestamp_ntz, shift_id bigint")


def linked_spots(links: DataFrame, base: str) -> DataFrame:
    """spot_id and part: spots that share numbers, directly or through others, are in one part.

    Each round passes the smallest known part along the links and then looks up the part of that part, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    parts, n = links.select("spot_id", F.col("spot_id").alias("part")).distinct(), 0
    while True:
        least = links.join(parts, "spot_id").groupBy("number").agg(F.min("part").alias("least"))
        near = links.join(least, "number").groupBy("spot_id").agg(F.min("least").alias("near"))
        beyond = parts.select(F.col("spot_id").alias("near"), F.col("part").alias("beyond"))
        new = near.join(beyond, "near").join(parts, "spot_id").select("spot_id", F.least("near", "beyond").alias("part"), F.col("part").alias("before"))
        new = snapshots.write_and_reload(new, f"{base}/linked_spots/{n}")
        parts, n = new.select("spot_id", "part"), n + 1
        if new.filter("part <> before").isEmpty():
            return parts


def replay_spots(events: list[dict]) -> list[dict]:
    """Replay a part of linked spots; sessions last while their vehicle exists."""
    spots, sessions, out = {}, {}, []
    history: dict[int, list] = {}
    for e in events:
        me, spot, kind = (e["ts"], e["request_id"]), e["spot_id"], e["action"]
        gone = e["gone"] and (e["gone"]["ts"], e["gone"]["id"])
        if kind == "SPOT":
            spots[spot] = [e["number"], e["status"]]
            continue
        if kind in ("SESSION", "HISTORY"):
            if kind == "SESSION":
                sessions[e["session_id"]] = {"spot": spot, "gone": gone, "type": e["vehicle_type"], "open": e["open"], "order": (e["entry_ts"], e["session_id"])}
            else:
                history.setdefault(spot, []).append(gone)
            continue
        there = lambda until: until is None or until > me
        parked = [s for s in sessions.values() if s["spot"] == spot and s["open"] and there(s["gone"])]
        taken = any(i != spot and s[0] == e["number"] for i, s in spots.items())
        reason = e["fault"]
        if reason:
            pass
        elif kind == "REGISTER_SPOT":
            reason = "spot number already used" if taken else None
            if not reason:
                spots[spot] = [e["number"], "AVAILABLE"]
        elif kind == "CHECK_OUT":
            session = sessions.get(e["session_id"])
            if session is None or not there(session["gone"]):
                reason = "session is unknown or not active"
            else:
                del sessions[e["session_id"]]
                history.setdefault(spot, []).append(session["gone"])
                if spot in spots:
                    spots[spot][1] = "AVAILABLE"
        elif spot not in spots:
            reason = "unknown spot"
        elif kind == "CHECK_IN":
            if spots[spot][1] != "AVAILABLE":
                reason = "spot is not available"
            else:
                spots[spot][1] = "OCCUPIED"
                sessions[e["request_id"]] = {"spot": spot, "gone": gone, "type": e["vehicle_type"], "open": True, "order": me}
        elif kind == "DELETE_SPOT":
            reason = "spot is in use" if parked else "spot has history" if any(map(there, history.get(spot, []))) else None
            if not reason:
                del spots[spot]
        elif parked:
            newest = max(parked, key=lambda s: s["order"])
            reason = "spot is in use: its number stays, and its type is the vehicle's" if (e["number"], e["spot_type"]) != (spots[spot][0], newest["type"]) else None
        else:
            reason = "spot number already used" if taken else None
        if kind == "EDIT_SPOT" and not reason:
            spots[spot][0] = e["number"]
        out.append({"request_id": e["request_id"], "source": e["source"], "reason": reason})
    return out + [{"spot_id": i, "status": s[1]} for i, s in spots.items()]


SPOT_EVENT = ("source string, request_id bigint, ts timestamp_ntz, action string, spot_id bigint, number string, spot_type string, status string, session_id bigint, "
              f"vehicle_type string, gone {MOMENT}, open boolean, entry_ts timestamp_ntz, fault string")


def _event(rows: DataFrame, **values: Column) -> DataFrame:
    """`rows` in the columns of SPOT_EVENT; what isn't given is null."""
    return rows.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(SPOT_EVENT)))


def _first(*faults: tuple[Column, str]) -> Column:
    return F.coalesce(*(F.when(F.coalesce(failed, F.lit(True)), F.lit(text)) for failed, text in faults))


def desk_request_outcomes(spark: SparkSession, t: Tables, base: str) -> DataFrame:
    """Replay the desk requests, and exits that name a session, over the tables; returns request_id, action, accepted and reason.

    The new parking_sessions, parking_spots, vehicles, shifts and operators are written below `base`.
    """
    c, save = F.col, lambda name, df: snapshots.write_and_reload(df, f"{base}/replay/{name}")
    requests = save("requests", t.desk_requests.select("request_id", "ts", "action", "operator_id", "payload"))
    action = lambda name: desk.desk_actions(requests, name)

    # 1. Operators and vehicles.
    forms = {"operators": save("operator_forms", desk.operator_forms(requests).withColumn("name", c("username"))),
             "vehicles": save("vehicle_forms", desk.vehicle_forms(requests).withColumn("name", c("license_plate")))}
    named = {"operators": t.operators.select(c("id").alias("row_id"), c("username").alias("name")), "vehicles": t.vehicles.select(c("id").alias("row_id"), c("plate").alias("name"))}
    deletions = {"operators": action("DELETE_OPERATOR").select("request_id", "ts", whole_number(c("p.operator_id")).alias("row_id")),
                 "vehicles": action("DELETE_VEHICLE").select("request_id", "ts", whole_number(c("p.vehicle_id")).alias("row_id"))}
    settled = {k: save(f"{k}_settled", settle_names(forms[k].filter("fault IS NULL"), deletions[k], named[k])) for k in forms}
    lives = {k: save(f"{k}_lives", lifetimes(named[k], requests, settled[k])) for k in forms}

    # 2. Shifts.
    fired = lives["operators"].filter("gone IS NOT NULL").select(c("gone.id").alias("request_id"), c("gone.ts").alias("ts"), c("row_id").alias("operator_id"))
    on_shift = save("shifts_found", settle_shifts(requests, fired, t.shifts))
    shift_of = on_shift.select("request_id", "shift_id")

    # 3. Spots and sessions.
    cars = t.vehicles.select("id", "plate", "vehicle_type").unionByName(forms["vehicles"].select(c("request_id").alias("id"), c("license_plate").alias("plate"), "vehicle_type"))
    cars = save("cars", lives["vehicles"].join(cars.withColumnRenamed("id", "row_id"), "row_id").withColumnRenamed("row_id", "vehicle_id"))
    moment = _moment()
    check_ins = action("CHECK_IN").select("request_id", "ts", "operator_id", whole_number(c("p.vehicle_id")).alias("vehicle_id"), whole_number(c("p.spot_id")).alias("spot_id"))
    check_ins = check_ins.join(shift_of, "request_id", "left").join(cars, "vehicle_id", "left")
    exists = c("plate").isNotNull() & (c("born").isNull() | (c("born") < moment)) & (c("gone").isNull() | (c("gone") > moment))
    check_ins = save("check_ins", check_ins.withColumn("fault", _first(
        (c("vehicle_id").isNull() | c("spot_id").isNull(), "vehicle_id and spot_id must be whole numbers"), (c("shift_id").isNull(), "operator has no active shift"),
        (~exists, "unknown vehicle"))))
    old = t.parking_sessions.join(cars, "vehicle_id", "left")
    parked = old.select(c("id").alias("session_id"), "spot_id", "plate", "vehicle_type", "entry_ts").unionByName(
        check_ins.select(c("request_id").alias("session_id"), "spot_id", "plate", "vehicle_type", c("ts").alias("entry_ts")))
    leaving = action("CHECK_OUT").select(F.lit("desk").alias("source"), "request_id", "ts", "operator_id", whole_number(c("p.session_id")).alias("session_id"), present(c("p.plate")).alias("shown"))
    leaving = leaving.unionByName(parse_exit_requests(t.exit_requests).filter("session_id IS NOT NULL").select(
        F.lit("api").alias("source"), c("event_id").alias("request_id"), "ts", "session_id"), allowMissingColumns=True)
    by_desk = c("source") == "desk"
    leaving = save("check_outs", leaving.join(shift_of, "request_id", "left").join(parked, "session_id", "left").withColumn("fault", _first(
        (c("spot_id").isNull(), "unknown session"), (by_desk & c("shift_id").isNull(), "operator has no active shift"),
        (by_desk & c("shown").isNotNull() & ~F.coalesce(vocab.plate_key("shown") == vocab.plate_key("plate"), F.lit(False)), "plate does not match"))))
    spot_forms = save("spot_forms", desk.spot_forms(requests))
    edits = action("EDIT_SPOT").select("request_id", "ts", whole_number(c("p.spot_id")).alias("spot_id"), vocab.strip(c("p.spot_number")).alias("spot_number"),
                                       present(c("p.spot_type")).alias("spot_type"), integer_code(present(c("p.floor"))).alias("floor"))
    edits = save("edits", edits.withColumn("fault", _first(
        (c("spot_id").isNull(), "unknown spot"), (F.coalesce("spot_number", F.lit("")) == "", "missing field"), (c("floor").isNull(), "floor is missing or not an integer"),
        (~c("spot_type").isin(*vocab.VEHICLE_TYPES), "invalid spot type"))))
    removals = action("DELETE_SPOT").select("request_id", "ts", whole_number(c("p.spot_id")).alias("spot_id"))

    desk_event = lambda name: {"source": F.lit("desk"), "request_id": c("request_id"), "ts": c("ts"), "action": F.lit(name)}
    spot_row = {"number": c("spot_number"), "spot_type": c("spot_type"), "fault": c("fault")}
    history = old.filter("exit_ts IS NOT NULL").groupBy("spot_id").agg(F.max(F.struct(c("gone").isNull().alias("kept"), "gone")).alias("last"))
    events = [
        _event(t.parking_spots, action=F.lit("SPOT"), spot_id=c("id"), number=c("spot_number"), status=c("status")),
        _event(old.filter("is_active"), action=F.lit("SESSION"), spot_id=c("spot_id"), session_id=c("id"), vehicle_type=c("vehicle_type"), gone=c("gone"),
               open=c("exit_ts").isNull(), entry_ts=c("entry_ts")),
        _event(history, action=F.lit("HISTORY"), spot_id=c("spot_id"), gone=c("last.gone")),
        _event(spot_forms, spot_id=c("request_id"), **spot_row, **desk_event("REGISTER_SPOT")), _event(edits, spot_id=c("spot_id"), **spot_row, **desk_event("EDIT_SPOT")),
        _event(removals, spot_id=c("spot_id"), fault=F.when(c("spot_id").isNull(), F.lit("unknown spot")), **desk_event("DELETE_SPOT")),
        _event(check_ins, spot_id=c("spot_id"), vehicle_type=c("vehicle_type"), gone=c("gone"), fault=c("fault"), **desk_event("CHECK_IN")),
        _event(leaving, spot_id=c("spot_id"), session_id=c("session_id"), fault=c("fault"), **(desk_event("CHECK_OUT") | {"source": c("source")}))]
    every = events[0]
    for more in events[1:]:
        every = every.unionByName(more)
    every = save("spot_events", every)
    asked = every.filter("action IN ('REGISTER_SPOT', 'EDIT_SPOT') AND fault IS NULL").select("spot_id", "number")
    links = asked.unionByName(every.filter("action = 'SPOT'").select("spot_id", "number").join(asked.select("number").distinct(), "number", "left_semi"))
    parts = linked_spots(save("spot_numbers", links.distinct()), f"{base}/replay")
    refused = every.filter("fault IS NOT NULL")
    placed = every.filter("fault IS NULL").join(parts, "spot_id", "left").withColumn("part", F.coalesce("part", "spot_id"))
    done = save("spots_settled", replay(placed, "part", replay_spots, "request_id bigint, source string, reason string, spot_id bigint, status string"))
    judged = done.filter("request_id IS NOT NULL").select("request_id", "source", "reason").unionByName(refused.select("request_id", "source", c("fault").alias("reason")))
    judged = save("spot_outcomes", judged)

    # Outcomes.
    by_shift = requests.filter("action IN ('SHIFT_START', 'SHIFT_END')").join(shift_of, "request_id", "left").select("request_id", F.when(
        c("shift_id").isNull(), F.when((c("action") == "SHIFT_START") & c("operator_id").isNotNull(), F.lit("operator already has an active shift")).otherwise("no active shift or operator")).alias("reason"))
    reasons = judged.filter("source = 'desk'").select("request_id", "reason").unionByName(by_shift)
    for k in forms:
        reasons = reasons.unionByName(settled[k].select("request_id", "reason")).unionByName(forms[k].filter("fault IS NOT NULL").select("request_id", c("fault").alias("reason")))
    reasons = reasons.withColumn("known", F.lit(True))
    result = requests.select("request_id", "action").join(reasons, "request_id", "left").withColumn("reason", F.when(c("known"), c("reason")).otherwise("unknown action"))
    result = snapshots.write_and_reload(result.select("request_id", "action", c("reason").isNull().alias("accepted"), "reason"), f"{base}/outcomes")

    # New snapshots.
    accepted = result.filter("accepted").select("request_id")
    alive = {k: lives[k].filter("gone IS NULL").select(c("row_id").alias("id")) for k in forms}
    new_cars = forms["vehicles"].join(accepted, "request_id").select(c("request_id").alias("id"), c("license_plate").alias("plate"), "vehicle_type", "owner_name", "owner_contact", c("ts").alias("created_at"))
    snapshots.write_parquet(t.vehicles.unionByName(new_cars).join(alive["vehicles"], "id", "left_semi"), f"{base}/vehicles")
    new_staff = forms["operators"].join(accepted, "request_id").select(c("request_id").alias("id"), "username", *(F.coalesce(x, F.lit("")).alias(x) for x in ("first_name", "last_name", "email")))
    snapshots.write_parquet(t.operators.unionByName(new_staff).join(alive["operators"], "id", "left_semi"), f"{base}/operators")
    snapshots.write_parquet(_new_spots(t.parking_spots, spot_forms, edits, done, accepted), f"{base}/parking_spots")
    shift_ends = save("shift_ends", _ended_shifts(t, requests, on_shift))
    shifts = save("shifts", _new_shifts(t, requests, on_shift, shift_ends))
    left = fired.select("operator_id", moment.alias("left"))
    kept = shifts.join(left, "operator_id", "left").filter(c("left").isNull() | (F.struct("start_ts", c("id")) > c("left")))
    kept = save("shifts_kept", kept.select(shifts.columns))
    snapshots.write_parquet(kept, f"{base}/shifts")
    outs = leaving.join(judged.filter("reason IS NULL"), ["request_id", "source"])
    snapshots.write_parquet(_new_sessions(t.parking_sessions, check_ins.join(accepted, "request_id"), outs, cars, left, kept), f"{base}/parking_sessions")
    return result


def _new_spots(spots: DataFrame, forms: DataFrame, edits: DataFrame, done: DataFrame, accepted: DataFrame) -> DataFrame:
    new = forms.join(accepted, "request_id").select(F.col("request_id").alias("id"), "spot_number", "spot_type", F.lit("AVAILABLE").alias("status"),
                                                    F.col("floor").cast("int").alias("floor"), F.col("ts").alias("created_at"))
    edited = desk.spots_after_edits(spots.unionByName(new), edits.join(accepted, "request_id").withColumn("accepted", F.lit(True)))
    left = done.filter("spot_id IS NOT NULL").select(F.col("spot_id").alias("id"), F.col("status").alias("now"))
    return edited.join(left, "id").withColumn("status", F.col("now")).select(spots.columns)


def _shift_requests(requests: DataFrame, found: DataFrame, action: str) -> DataFrame:
    return found.filter("shift_id IS NOT NULL").join(requests.filter(F.col("action") == action).select("request_id", "ts", "payload"), "request_id")


def _ended_shifts(t: Tables, requests: DataFrame, found: DataFrame) -> DataFrame:
    """Shifts that requests end, with the totals of the tickets entered during them; `full_revenue` holds totals of any size."""
    ends = _shift_requests(requests, found, "SHIFT_END")
    tickets = once_per_id(t.gate_tickets.select("id", "entry_ts", "exit_ts", "fee"))
    totals = totals_in_ranges(ends.select("shift_id", "start_ts", F.col("ts").alias("range_end")), tickets,
                              {"n": F.lit(1), "revenue": F.when(F.col("exit_ts").isNotNull(), F.col("fee"))})
    total = F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    return ends.join(totals, "shift_id", "left").select(
        "shift_id", F.lit(True).alias("accepted"), F.col("ts").alias("end_ts"), desk.text_fields(F.col("payload"), ["notes"])["notes"].alias("notes"),
        F.coalesce("n", F.lit(0)).cast("int").alias("total_vehicles"), desk.stored_revenue(total).alias("total_revenue"), total.alias("full_revenue"))


def _new_shifts(t: Tables, requests: DataFrame, found: DataFrame, ended: DataFrame) -> DataFrame:
    """All shifts with those opened and ended."""
    started = _shift_requests(requests, found, "SHIFT_START").select("shift_id", "operator_id", "start_ts", F.lit(True).alias("accepted"))
    return desk.shifts_after(t.shifts, started, ended)


def _new_sessions(sessions: DataFrame, entered: DataFrame, left: DataFrame, cars: DataFrame, fired: DataFrame, shifts: DataFrame) -> DataFrame:
    """Sessions of vehicles that still exist, with check-ins and check-outs, and without references to operators and shifts deleted since."""
    c = F.col
    new = entered.select(c("request_id").alias("id"), "vehicle_id", "spot_id", c("ts").alias("entry_ts"), F.lit(True).alias("is_active"), c("ts").alias("created_at"),
                         c("operator_id").alias("created_by"), "shift_id")
    out = left.withColumn("stay", micros_between("entry_ts", "ts"))
    fee = F.when(c("source") == "desk", tariffs.incremental(c("stay"))).otherwise(tariffs.prorata(c("stay"), tariffs.hourly_rate(c("vehicle_type"))))
    out = out.select(c("session_id").alias("id"), c("ts").alias("left_ts"), fee.alias("new_fee"), c("operator_id").alias("by"))
    rows = snapshots.apply_updates(sessions.unionByName(new, allowMissingColumns=True), out, "id",
                                   {"exit_ts": c("left_ts"), "fee": c("new_fee"), "checked_out_by": c("by"), "is_active": False})
    rows = rows.join(cars.filter("gone IS NOT NULL").select("vehicle_id"), "vehicle_id", "left_anti")
    for who, when in (("created_by", "created_at"), ("checked_out_by", "exit_ts")):
        then = fired.select(c("operator_id").alias(who), c("left.ts").alias("fired_ts"))
        rows = rows.join(then, who, "left").withColumn(who, F.when(c("fired_ts").isNull() | (c(when) > c("fired_ts")), c(who))).drop("fired_ts")
    there = shifts.select(c("id").alias("shift_id"), F.lit(True).alias("there"))
    return rows.join(there, "shift_id", "left").withColumn("shift_id", F.when(c("there"), c("shift_id"))).select(sessions.columns)


def run_desk_request_replay_outcomes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return desk_request_outcomes(spark, Tables(spark, root), snapshots.new_location(spark, "desk_request_outcomes", out))
