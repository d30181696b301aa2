"""Desk actions applied in bulk: each operator takes a table of desk requests and the current
snapshots, gives every request exactly one outcome, and returns (or writes) new snapshots.

Requests take effect in (ts, request_id) order. Where a request's outcome depends on
earlier ones only through "the first valid request for this key wins" (a spot taken,
a plate registered, a session closed), the winner is a grouped minimum of
(ts, request_id) over the valid requests of each key. Shift starts and ends depend on
a per-operator count of active shifts, computed with a clamped-counter scan. Spot
edits can rename spots and so free or take numbers other requests want; they are
resolved by iterating a set-at-a-time rule to its fixed point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import tariffs, vocab
from ..functions.time import micros_between
from ..sources import snapshots
from ..sources.parsing import integer_code, present, text_fields, whole_number
from ..sources.tables import Tables, once_per_id, table_path
from .ingest import parse_exit_requests
from .ranking import clamped_counter, rank_within
from .shifts import totals_in_ranges

DESK_FIELDS = ["vehicle_id", "spot_id", "session_id", "plate", "notes", "license_plate", "vehicle_type", "owner_name",
               "owner_contact", "spot_number", "spot_type", "floor", "username", "first_name", "last_name", "email",
               "operator_id"]


def desk_actions(desk: DataFrame, action: str) -> DataFrame:
    """Requests of one action with their payload parsed into text fields (`p`)."""
    d = desk.filter(F.col("action") == action).select("request_id", "ts", "operator_id", "payload")
    return d.withColumn("p", text_fields(F.col("payload"), DESK_FIELDS)).drop("payload")


def first_wins(valid: DataFrame, key: str) -> DataFrame:
    """request_id of the first (ts, request_id) valid request per key, as a partial-aggregate minimum."""
    return (valid.groupBy(key).agg(F.min(F.struct("ts", "request_id")).alias("__w"))
            .select(key, F.col("__w.request_id").alias("__winner")))


def _reason(*checks: tuple[Column, str]) -> Column:
    """The text of the first failing check, NULL when all pass."""
    out = None
    for failed, text in checks:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


def active_shift_of_operator(shifts: DataFrame) -> DataFrame:
    """(operator_id, shift_id): each operator's newest shift with is_active true and no end."""
    g = (shifts.filter(F.col("is_active") & F.col("end_ts").isNull()).groupBy("operator_id")
         .agg(F.max(F.struct("start_ts", "id")).alias("m")))
    return g.select("operator_id", F.col("m.id").alias("shift_id"))


def shift_activity(shifts: DataFrame, started: DataFrame, ended: DataFrame) -> DataFrame:
    """(operator_id, shift_id, start_ts, active_from, active_until) of every shift active at some point of a replay.

    Snapshot shifts that are active have no `active_from` (active before the requests); shifts opened by accepted
    SHIFT_START requests are active from their request time. An accepted SHIFT_END sets `active_until`.
    """
    snap = shifts.filter(F.col("is_active") & F.col("end_ts").isNull()).select(
        "operator_id", F.col("id").alias("shift_id"), "start_ts", F.lit(None).cast("timestamp_ntz").alias("active_from"))
    opened = started.filter("accepted").select("operator_id", "shift_id", "start_ts",
                                               F.col("start_ts").alias("active_from"))
    until = ended.filter("accepted").select("shift_id", F.col("end_ts").alias("active_until"))
    return snap.unionByName(opened).join(until, "shift_id", "left")


def active_shift_at(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """`requests` (request_id, operator_id, ts) with `shift_id`: the operator's newest shift active at ts, or NULL.

    Only shifts active during the replay take part, a handful per operator, so the
    join on the operator stays small.
    """
    j = requests.select("request_id", "operator_id", "ts").join(activity, "operator_id", "inner")
    j = j.filter((F.col("active_from").isNull() | (F.col("active_from") <= F.col("ts")))
                 & (F.col("active_until").isNull() | (F.col("ts") < F.col("active_until"))))
    best = j.groupBy("request_id").agg(F.max(F.struct("start_ts", "shift_id")).alias("m"))
    return best.select("request_id", F.col("m.shift_id").alias("shift_id"))


# ----------------------------------------------------------------------------- sessions

def session_check_in(desk: DataFrame, vehicles: DataFrame, spots: DataFrame, shifts: DataFrame,
                     activity: DataFrame | None = None) -> DataFrame:
    """Outcome of every CHECK_IN: a known vehicle on an AVAILABLE spot under the operator's active shift.

    The active shift is taken from the shifts snapshot, or, with `activity` (see `shift_activity`), as of
    each request's time.
    """
    r = desk_actions(desk, "CHECK_IN").select("request_id", "ts", "operator_id",
                                              whole_number(F.col("p.vehicle_id")).alias("vehicle_id"),
                                              whole_number(F.col("p.spot_id")).alias("spot_id"))
    if activity is None:
        r = r.join(active_shift_of_operator(shifts), "operator_id", "left")
    else:
        r = r.join(active_shift_at(r, activity), "request_id", "left")
    r = r.join(vehicles.select(F.col("id").alias("vehicle_id"), F.lit(True).alias("__v")), "vehicle_id", "left")
    r = r.join(spots.select(F.col("id").alias("spot_id"), F.col("status").alias("__status")), "spot_id", "left")
    static = _reason(
        (F.col("vehicle_id").isNull() | F.col("spot_id").isNull(), "vehicle_id and spot_id must be whole numbers"),
        (F.col("shift_id").isNull(), "operator has no active shift"),
        (F.col("__v").isNull(), "unknown vehicle"),
        (F.col("__status").isNull(), "unknown spot"),
        (F.col("__status") != "AVAILABLE", "spot is not available"),
    )
    r = r.withColumn("__static", static)
    winners = first_wins(r.filter(F.col("__static").isNull()), "spot_id")
    r = r.join(winners, "spot_id", "left")
    reason = F.coalesce(F.col("__static"), F.when(F.col("__winner") != F.col("request_id"),
                                                  F.lit("spot taken by an earlier request")))
    ok = reason.isNull()
    return r.select("request_id", ok.alias("accepted"), F.when(ok, F.col("request_id")).alias("session_id"),
                    "vehicle_id", "spot_id", F.when(ok, F.col("ts")).alias("entry_ts"),
                    F.when(ok, F.col("shift_id")).alias("shift_id"), reason.alias("reason"),
                    F.col("operator_id").alias("__operator"))


def sessions_after_check_in(sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    new = outcomes.filter("accepted").select(
        F.col("session_id").alias("id"), "vehicle_id", "spot_id", "entry_ts", F.lit(None).cast("timestamp_ntz").alias("exit_ts"),
        F.lit(None).cast("decimal(10,2)").alias("fee"), F.lit(True).alias("is_active"), F.col("entry_ts").alias("created_at"),
        F.col("__operator").alias("created_by"), F.lit(None).cast("long").alias("checked_out_by"), "shift_id")
    return sessions.unionByName(new)


def spots_with_status(spots: DataFrame, spot_ids: DataFrame, status: str) -> DataFrame:
    """Spots with the listed ids set to `status`."""
    hit = spot_ids.select(F.col("spot_id").alias("id")).distinct()
    return snapshots.apply_updates(spots, hit, "id", {"status": status})


def session_check_out(exit_requests: DataFrame, desk: DataFrame, sessions: DataFrame, vehicles: DataFrame,
                      shifts: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Outcome of every session check-out from the exit API (pro rata fee) and the desk form (incremental fee).

    Desk check-outs need the operator's active shift: from the shifts snapshot, or, with `activity`, as of the
    request's time.
    """
    api = (parse_exit_requests(exit_requests).filter(F.col("session_id").isNotNull())
           .select(F.col("event_id").alias("request_id"), "ts", F.lit("api").alias("path"), "session_id",
                   F.lit(None).cast("long").alias("operator_id"), F.lit(None).cast("string").alias("plate")))
    form = desk_actions(desk, "CHECK_OUT").select(
        "request_id", "ts", F.lit("desk").alias("path"), whole_number(F.col("p.session_id")).alias("session_id"),
        "operator_id", present(F.col("p.plate")).alias("plate"))
    r = api.unionByName(form)
    s = sessions.select(F.col("id").alias("session_id"), "vehicle_id", "spot_id", "entry_ts",
                        F.col("is_active").alias("__active"))
    r = r.join(s, "session_id", "left").join(
        vehicles.select(F.col("id").alias("vehicle_id"), F.col("plate").alias("__vplate"), "vehicle_type"),
        "vehicle_id", "left")
    if activity is None:
        r = r.join(active_shift_of_operator(shifts).withColumnRenamed("shift_id", "__shift"), "operator_id", "left")
    else:
        r = r.join(active_shift_at(r.filter(F.col("path") == "desk"), activity).withColumnRenamed("shift_id", "__shift"),
                   "request_id", "left")
    desk_path = F.col("path") == "desk"
    static = _reason(
        (F.col("session_id").isNull() | F.col("__active").isNull(), "unknown session"),
        (~F.col("__active"), "session is not active"),
        (desk_path & F.col("__shift").isNull(), "operator has no active shift"),
        (desk_path & F.col("plate").isNotNull()
         & ~F.coalesce(vocab.plate_key("plate") == vocab.plate_key("__vplate"), F.lit(False)), "plate does not match"),
    )
    r = r.withColumn("__static", static)
    winners = first_wins(r.filter(F.col("__static").isNull()), "session_id")
    r = r.join(winners, "session_id", "left")
    ok = F.col("__static").isNull() & (F.col("__winner") == F.col("request_id"))
    d = micros_between("entry_ts", "ts")
    fee = F.when(desk_path, tariffs.incremental(d)).otherwise(
        tariffs.prorata(d, tariffs.hourly_rate(F.col("vehicle_type"))))
    return r.select("request_id", "path", "session_id", ok.alias("accepted"), F.when(ok, F.col("ts")).alias("exit_ts"),
                    F.when(ok, fee).alias("fee"), F.col("operator_id").alias("__operator"),
                    F.col("spot_id").alias("__spot"))


def sessions_after_check_out(sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    upd = outcomes.filter("accepted").select(F.col("session_id").alias("id"), F.col("exit_ts").alias("__x"),
                                             F.col("fee").alias("__f"), F.col("__operator").alias("__by"))
    return snapshots.apply_updates(sessions, upd, "id", {"exit_ts": F.col("__x"), "fee": F.col("__f"),
                                                         "checked_out_by": F.col("__by"), "is_active": False})


# ----------------------------------------------------------------------------- shifts

def shift_request_states(desk: DataFrame, shifts: DataFrame) -> DataFrame:
    """SHIFT_START and SHIFT_END requests with their acceptance, applied together per operator.

    An operator's count of active shifts starts at the snapshot's count; a start is
    accepted at 0 (count becomes 1), an end is accepted above 0 (count - 1). As maps
    on the count: start is max(c - 0, 1) and end is max(c - 1, 0).
    """
    req = desk.filter(F.col("action").isin("SHIFT_START", "SHIFT_END")).select(
        "request_id", "ts", "operator_id", "action",
        text_fields(F.col("payload"), ["notes"])["notes"].alias("notes"))
    active = shifts.filter(F.col("is_active") & F.col("end_ts").isNull())
    c0 = active.groupBy("operator_id").agg(F.count(F.lit(1)).alias("__c0"))
    known = req.filter(F.col("operator_id").isNotNull()).join(c0, "operator_id", "left").withColumn(
        "__c0", F.coalesce("__c0", F.lit(0)))
    is_start = F.col("action") == "SHIFT_START"
    known = known.withColumn("__a", F.when(is_start, 0).otherwise(1)).withColumn("__bb", F.when(is_start, 1).otherwise(0))
    states = clamped_counter(known, ["operator_id"], ["ts", "request_id"], "__a", "__bb", "__c0", "__before")
    accepted = F.when(is_start, F.col("__before") == 0).otherwise(F.col("__before") > 0)
    states = states.withColumn("accepted", accepted).drop("__a", "__bb")
    orphan = req.filter(F.col("operator_id").isNull()).select(
        "request_id", "ts", "operator_id", "action", "notes", F.lit(0).cast("long").alias("__c0"),
        F.lit(None).cast("long").alias("__before"), F.lit(False).alias("accepted"))
    return states.unionByName(orphan)


def start_shifts(desk: DataFrame, shifts: DataFrame) -> DataFrame:
    """Outcome of every SHIFT_START: a new shift unless the operator has an active one at that point."""
    st = shift_request_states(desk, shifts).filter(F.col("action") == "SHIFT_START")
    return st.select("request_id", "operator_id", "accepted", F.when(F.col("accepted"), F.col("request_id")).alias("shift_id"),
                     F.when(F.col("accepted"), F.col("ts")).alias("start_ts"))


def _ended_shift_ids(states: DataFrame, shifts: DataFrame) -> DataFrame:
    """Which shift each accepted SHIFT_END closes.

    The first ends (as many as the operator had active shifts) close those shifts newest
    first; after that, starts and ends alternate, so the k-th later end closes the shift
    opened by the k-th accepted start.
    """
    acc = states.filter("accepted")
    ends = rank_within(acc.filter(F.col("action") == "SHIFT_END"), ["operator_id"], ["ts", "request_id"], "__j")
    starts = rank_within(acc.filter(F.col("action") == "SHIFT_START"), ["operator_id"], ["ts", "request_id"], "__k")
    initial = rank_within(
        shifts.filter(F.col("is_active") & F.col("end_ts").isNull()).select("operator_id", "id", "start_ts"),
        ["operator_id"], ["start_ts", "id"], "__j", descending=True)
    by_initial = ends.join(initial.select("operator_id", "__j", F.col("id").alias("__init")), ["operator_id", "__j"], "left")
    by_start = by_initial.withColumn("__k", F.col("__j") - F.col("__c0")).join(
        starts.select("operator_id", "__k", F.col("request_id").alias("__opened"), F.col("ts").alias("__opened_ts")),
        ["operator_id", "__k"], "left")
    return by_start.select("request_id", "ts", "operator_id", "notes",
                           F.coalesce("__init", "__opened").alias("shift_id"), "__opened_ts")


def end_shifts(desk: DataFrame, shifts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Outcome of every SHIFT_END: the operator's newest active shift ends, with notes and the totals of the tickets entered during it."""
    t = once_per_id(tickets.select("id", "entry_ts", "exit_ts", "fee"))
    return _end_shifts(desk, shifts, t, F.when(F.col("exit_ts").isNotNull(), F.col("fee")))


def end_shifts_own_sessions(desk: DataFrame, shifts: DataFrame, sessions: DataFrame) -> DataFrame:
    """`end_shifts` with the totals of the sessions that the shift's operator created during it."""
    own = sessions.filter(F.col("created_by").isNotNull()).select("created_by", "entry_ts", "fee")
    return _end_shifts(desk, shifts, own, F.col("fee"), (("operator_id", "created_by"),))


def stored_revenue(total: Column) -> Column:
    """A total as the shifts table can hold it: NULL beyond 99,999,999.99. Callers keep the full total beside it."""
    return total.try_cast("decimal(10,2)")


def _end_shifts(desk: DataFrame, shifts: DataFrame, stays: DataFrame, revenue: Column, keys: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    states = shift_request_states(desk, shifts)
    ended = _ended_shift_ids(states, shifts)
    starts = shifts.select(F.col("id").alias("shift_id"), F.col("start_ts").alias("__s"))
    ended = ended.join(starts, "shift_id", "left").withColumn("start_ts", F.coalesce("__s", "__opened_ts"))
    ranges = ended.select("shift_id", "operator_id", "start_ts", F.col("ts").alias("range_end"))
    totals = totals_in_ranges(ranges, stays, {"__n": F.lit(1), "__rev": revenue}, keys)
    ended = ended.join(totals, "shift_id", "left")
    all_ends = states.filter(F.col("action") == "SHIFT_END").select("request_id", "accepted")
    j = all_ends.join(ended.select("request_id", "shift_id", "ts", "notes", "__n", "__rev"), "request_id", "left")
    ok = F.col("accepted")
    total = F.when(ok, F.coalesce("__rev", F.lit(0))).cast("decimal(38,2)")
    return j.select("request_id", "accepted", F.when(ok, F.col("shift_id")).alias("shift_id"),
                    F.when(ok, F.col("ts")).alias("end_ts"), F.when(ok, F.col("notes")).alias("notes"),
                    F.when(ok, F.coalesce("__n", F.lit(0))).cast("int").alias("total_vehicles"),
                    stored_revenue(total).alias("total_revenue"), total.alias("__full_revenue"))


def shifts_after(shifts: DataFrame, started: DataFrame, ended: DataFrame) -> DataFrame:
    """The shifts snapshot with accepted starts added and accepted ends applied."""
    opened = started.filter("accepted").select(
        F.col("shift_id").alias("id"), "operator_id", "start_ts", F.lit(None).cast("timestamp_ntz").alias("end_ts"),
        F.lit(None).cast("string").alias("notes"), F.lit(True).alias("is_active"), F.lit(0).alias("total_vehicles"),
        F.lit(0).cast("decimal(10,2)").alias("total_revenue"))
    upd = ended.filter("accepted").select(F.col("shift_id").alias("id"), F.col("end_ts").alias("__e"),
                                          F.col("notes").alias("__n"), F.col("total_vehicles").alias("__v"),
                                          F.col("total_revenue").alias("__r"))
    return snapshots.apply_updates(shifts.unionByName(opened), upd, "id", {
        "end_ts": F.col("__e"), "notes": F.col("__n"), "total_vehicles": F.col("__v"), "total_revenue": F.col("__r"),
        "is_active": False})


# ----------------------------------------------------------------------------- registrations

def _length_ok(c: Column, n: int) -> Column:
    return F.char_length(c) <= n


def vehicle_forms(desk: DataFrame) -> DataFrame:
    """REGISTER_VEHICLE requests with what is wrong with each by itself in `fault`."""
    r = desk_actions(desk, "REGISTER_VEHICLE").select(
        "request_id", "ts", *[vocab.strip(F.col(f"p.{f}")).alias(f)
                              for f in ("license_plate", "vehicle_type", "owner_name", "owner_contact")])
    return r.withColumn("fault", _reason(
        (F.col("license_plate").isNull() | (F.col("license_plate") == "") | F.col("vehicle_type").isNull()
         | (F.col("vehicle_type") == "") | F.col("owner_name").isNull() | (F.col("owner_name") == "")
         | F.col("owner_contact").isNull() | (F.col("owner_contact") == ""), "missing field"),
        (~F.col("vehicle_type").isin(*vocab.VEHICLE_TYPES), "invalid vehicle type"),
        (~(_length_ok(F.col("license_plate"), 20) & _length_ok(F.col("owner_name"), 100)
           & _length_ok(F.col("owner_contact"), 20)), "value too long"),
    ))


def register_vehicles(desk: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Validated REGISTER_VEHICLE requests; duplicates of existing or earlier accepted plates are refused."""
    existing = vehicles.select(F.col("plate").alias("license_plate")).distinct().withColumn("__exists", F.lit(True))
    r = vehicle_forms(desk).join(existing, "license_plate", "left")
    r = r.withColumn("__static", F.coalesce("fault", F.when(F.col("__exists").isNotNull(), F.lit("plate already registered"))))
    r = r.join(first_wins(r.filter(F.col("__static").isNull()), "license_plate"), "license_plate", "left")
    ok = F.col("__static").isNull() & (F.col("__winner") == F.col("request_id"))
    ok = F.coalesce(ok, F.lit(False))
    return r.select("request_id", ok.alias("accepted"), F.when(ok, F.col("request_id")).alias("vehicle_id"),
                    F.when(ok, F.col("license_plate")).alias("plate"), F.when(ok, F.col("vehicle_type")).alias("vehicle_type"),
                    F.when(ok, F.col("owner_name")).alias("owner_name"), F.when(ok, F.col("ts")).alias("created_at"),
                    F.when(ok, F.col("owner_contact")).alias("__contact"))


def spot_forms(desk: DataFrame) -> DataFrame:
    """REGISTER_SPOT requests, floor 1 by default, with what is wrong with each by itself in `fault`."""
    r = desk_actions(desk, "REGISTER_SPOT").select(
        "request_id", "ts", vocab.strip(F.col("p.spot_number")).alias("spot_number"),
        F.col("p.spot_type").alias("spot_type"), present(F.col("p.floor")).alias("__floor_text"))
    r = r.withColumn("floor", F.coalesce(integer_code(F.col("__floor_text")), F.when(F.col("__floor_text").isNull(), 1)))
    return r.withColumn("fault", _reason(
        (F.col("spot_number").isNull() | (F.col("spot_number") == ""), "missing spot number"),
        (~_length_ok(F.col("spot_number"), 10), "spot number too long"),
        (~F.col("spot_type").isin(*vocab.VEHICLE_TYPES), "invalid spot type"),
        (F.col("floor").isNull(), "floor is not an integer"),
    ))


def register_spots(desk: DataFrame, spots: DataFrame) -> DataFrame:
    """Validated REGISTER_SPOT requests; spot numbers are unique; floor defaults to 1."""
    existing = spots.select("spot_number").distinct().withColumn("__exists", F.lit(True))
    r = spot_forms(desk).join(existing, "spot_number", "left")
    r = r.withColumn("__static", F.coalesce("fault", F.when(F.col("__exists").isNotNull(), F.lit("spot number already used"))))
    r = r.join(first_wins(r.filter(F.col("__static").isNull()), "spot_number"), "spot_number", "left")
    ok = F.coalesce(F.col("__static").isNull() & (F.col("__winner") == F.col("request_id")), F.lit(False))
    return r.select("request_id", ok.alias("accepted"), F.when(ok, F.col("request_id")).alias("spot_id"),
                    F.when(ok, F.col("spot_number")).alias("spot_number"), F.when(ok, F.col("spot_type")).alias("spot_type"),
                    F.when(ok, F.col("floor")).cast("int").alias("floor"), F.when(ok, F.lit("AVAILABLE")).alias("status"),
                    F.when(ok, F.col("ts")).alias("__created"))


def operator_forms(desk: DataFrame) -> DataFrame:
    """REGISTER_OPERATOR requests with what is wrong with each by itself in `fault`."""
    r = desk_actions(desk, "REGISTER_OPERATOR").select(
        "request_id", "ts", *[vocab.strip(F.col(f"p.{f}")).alias(f) for f in ("username", "first_name", "last_name", "email")])
    return r.withColumn("fault", _reason(
        (F.col("username").isNull() | (F.col("username") == ""), "missing username"),
        (~_length_ok(F.col("username"), 150), "username too long"),
    ))


def register_operators(desk: DataFrame, operators: DataFrame) -> DataFrame:
    """Validated REGISTER_OPERATOR requests; usernames are unique; names and email default to ''."""
    existing = operators.select("username").distinct().withColumn("__exists", F.lit(True))
    r = operator_forms(desk).join(existing, "username", "left")
    r = r.withColumn("__static", F.coalesce("fault", F.when(F.col("__exists").isNotNull(), F.lit("username already used"))))
    r = r.join(first_wins(r.filter(F.col("__static").isNull()), "username"), "username", "left")
    ok = F.coalesce(F.col("__static").isNull() & (F.col("__winner") == F.col("request_id")), F.lit(False))
    return r.select("request_id", ok.alias("accepted"), F.when(ok, F.col("request_id")).alias("operator_id"),
                    F.when(ok, F.col("username")).alias("username"),
                    *[F.when(ok, F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("first_name", "last_name", "email")])


def register_keep_existing(desk: DataFrame, vehicles: DataFrame, spots: DataFrame, operators: DataFrame) -> dict[str, DataFrame]:
    """Registrations that keep a row whose plate, number or username is asked for again, and give the request that row.

    Returns {'outcomes': one row per request} and the new vehicles, parking_spots and operators.
    """
    created = {
        "vehicles": register_vehicles(desk, vehicles).filter("accepted").select(
            F.col("vehicle_id").alias("id"), "plate", "vehicle_type", "owner_name", F.col("__contact").alias("owner_contact"), "created_at"),
        "parking_spots": register_spots(desk, spots).filter("accepted").select(
            F.col("spot_id").alias("id"), "spot_number", "spot_type", "status", "floor", F.col("__created").alias("created_at")),
        "operators": register_operators(desk, operators).filter("accepted").select(
            F.col("operator_id").alias("id"), "username", "first_name", "last_name", "email")}
    forms = [("REGISTER_VEHICLE", "license_plate", "vehicles", "plate", vehicles), ("REGISTER_SPOT", "spot_number", "parking_spots", "spot_number", spots),
             ("REGISTER_OPERATOR", "username", "operators", "username", operators)]
    outcomes = None
    for action, field, name, column, table in forms:
        r = desk_actions(desk, action).select("request_id", "ts", vocab.strip(F.col(f"p.{field}")).alias("key"))
        old = table.groupBy(F.col(column).alias("key")).agg(F.min("id").alias("old_id"))
        new = r.join(created[name].select(F.col("id").alias("request_id")), "request_id").select("key", F.struct("ts", "request_id").alias("made"))
        me = F.struct("ts", "request_id")
        outcome = (F.when(F.col("old_id").isNotNull() | (F.col("made") < me), "existing").when(F.col("made") == me, "created").otherwise("rejected"))
        judged = r.join(old, "key", "left").join(new, "key", "left").withColumn("outcome", outcome).select(
            "request_id", F.lit(name).alias("table_name"), "outcome",
            F.when(F.col("outcome") != "rejected", F.coalesce("old_id", "made.request_id")).alias("row_id"))
        outcomes = judged if outcomes is None else outcomes.unionByName(judged)
    tables = {"vehicles": vehicles, "parking_spots": spots, "operators": operators}
    return {"outcomes": outcomes} | {name: table.unionByName(created[name]) for name, table in tables.items()}


# ----------------------------------------------------------------------------- spot edits and deletions

def spots_in_use(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """(spot_id, in_use_type): spots with an open active session and the type of the newest one's vehicle."""
    open_s = sessions.filter(F.col("exit_ts").isNull() & F.col("is_active"))
    g = open_s.groupBy("spot_id").agg(F.max(F.struct("entry_ts", "id", "vehicle_id")).alias("m"))
    g = g.select("spot_id", F.col("m.vehicle_id").alias("vehicle_id"))
    return (g.join(vehicles.select(F.col("id").alias("vehicle_id"), F.col("vehicle_type").alias("in_use_type")),
                   "vehicle_id", "left").select("spot_id", "in_use_type", F.lit(True).alias("in_use")))


def delete_spots(desk: DataFrame, spots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Outcome of every DELETE_SPOT: refused for unknown spots, spots in use, or spots with any history."""
    r = desk_actions(desk, "DELETE_SPOT").select("request_id", "ts", whole_number(F.col("p.spot_id")).alias("spot_id"))
    flags = sessions.groupBy("spot_id").agg(
        F.max(F.col("exit_ts").isNull() & F.col("is_active")).alias("__in_use"),
        F.max(F.col("exit_ts").isNotNull()).alias("__history"))
    r = r.join(spots.select(F.col("id").alias("spot_id"), F.lit(True).alias("__known")), "spot_id", "left")
    r = r.join(flags, "spot_id", "left")
    static = _reason(
        (F.col("spot_id").isNull() | F.col("__known").isNull(), "unknown spot"),
        (F.coalesce("__in_use", F.lit(False)), "spot is in use"),
        (F.coalesce("__history", F.lit(False)), "spot has history"),
    )
    r = r.withColumn("__static", static)
    r = r.join(first_wins(r.filter(F.col("__static").isNull()), "spot_id"), "spot_id", "left")
    ok = F.coalesce(F.col("__static").isNull() & (F.col("__winner") == F.col("request_id")), F.lit(False))
    return r.select("request_id", "spot_id", ok.alias("accepted"))


def edit_spots(desk: DataFrame, spots: DataFrame, sessions: DataFrame, vehicles: DataFrame,
               out: str | None = None) -> DataFrame:
    """Outcome of every EDIT_SPOT, each seeing the numbers left by earlier accepted edits.

    Static checks (spot exists, fields given, valid type, in-use rules) need no order.
    A spot not in use may take a number no other spot holds at that moment; holders
    change as earlier edits are accepted. Given a guess of the accepted set, every
    request can be judged at once (a join on the wanted number against each spot's
    holding intervals). Starting from "all statically valid", the rule is re-applied
    until the accepted set stops changing: after k rounds the first k requests in time
    order are final, and a fixed point is the sequential answer.
    """
    spark = desk.sparkSession
    r = desk_actions(desk, "EDIT_SPOT").select(
        "request_id", "ts", whole_number(F.col("p.spot_id")).alias("spot_id"),
        vocab.strip(F.col("p.spot_number")).alias("spot_number"), present(F.col("p.spot_type")).alias("spot_type"),
        present(F.col("p.floor")).alias("__floor_text"))
    r = r.withColumn("floor", integer_code(F.col("__floor_text")))
    cur = spots.select(F.col("id").alias("spot_id"), F.col("spot_number").alias("__current"))
    r = r.join(cur, "spot_id", "left").join(spots_in_use(sessions, vehicles), "spot_id", "left")
    in_use = F.coalesce(F.col("in_use"), F.lit(False))
    static = _reason(
        (F.col("spot_id").isNull() | F.col("__current").isNull(), "unknown spot"),
        (F.col("spot_number").isNull() | (F.col("spot_number") == "") | F.col("spot_type").isNull()
         | F.col("__floor_text").isNull(), "missing field"),
        (F.col("floor").isNull(), "floor is not an integer"),
        (~F.col("spot_type").isin(*vocab.VEHICLE_TYPES), "invalid spot type"),
        (in_use & (F.col("spot_number") != F.col("__current")), "spot in use: number cannot change"),
        (in_use & ~F.coalesce(F.col("spot_type") == F.col("in_use_type"), F.lit(False)),
         "spot in use: type must match the parked vehicle"),
    )
    r = r.withColumn("__static", static).withColumn("__in_use", in_use)
    r = snapshots.write_and_reload(r.drop("in_use", "in_use_type"),
                                   snapshots.new_location(spark, "edit_spots_requests", out))
    candidates = r.filter(F.col("__static").isNull())
    # Renames can only conflict among not-in-use requests; in-use edits keep their number.
    accepted = candidates.select("request_id")
    initial = spots.select(F.col("id").alias("h_spot"), F.col("spot_number").alias("h_number"))
    while True:
        acc = candidates.join(accepted, "request_id", "left_semi").select(
            F.col("spot_id").alias("h_spot"), F.col("spot_number").alias("h_number"), "ts", "request_id")
        acc_t = acc.withColumn("__t", F.struct("ts", "request_id"))
        # Holding intervals: the snapshot number until the first accepted edit, then each edit's number
        # until the next accepted edit of the same spot.
        first = acc_t.groupBy("h_spot").agg(F.min("__t").alias("__first"))
        w = Window.partitionBy("h_spot").orderBy("ts", "request_id")
        hold = (acc_t.withColumn("__until", F.lead("__t").over(w))
                .select("h_spot", "h_number", F.col("__t").alias("__from"), "__until"))
        hold = hold.unionByName(initial.join(first, "h_spot", "left").select(
            "h_spot", "h_number", F.lit(None).cast(hold.schema["__from"].dataType).alias("__from"),
            F.col("__first").alias("__until")))
        req = candidates.filter(~F.col("__in_use")).withColumn("__me", F.struct("ts", "request_id"))
        clash = req.join(hold, (req["spot_number"] == hold["h_number"]) & (req["spot_id"] != hold["h_spot"]))
        clash = clash.filter((F.col("__from").isNull() | (F.col("__from") < F.col("__me")))
                             & (F.col("__until").isNull() | (F.col("__until") >= F.col("__me"))))
        blocked = clash.select("request_id").distinct()
        nxt = candidates.join(blocked, "request_id", "left_anti").select("request_id")
        nxt = snapshots.write_and_reload(nxt, snapshots.new_location(spark, "edit_spots_round", out))
        changed = (nxt.join(accepted, "request_id", "left_anti").count()
                   + accepted.join(nxt, "request_id", "left_anti").count())
        accepted = nxt
        if changed == 0:
            break
    out = r.join(accepted.withColumn("__ok", F.lit(True)), "request_id", "left")
    ok = F.coalesce(F.col("__ok"), F.lit(False))
    return out.select("request_id", "spot_id", ok.alias("accepted"), F.when(ok, F.col("spot_number")).alias("spot_number"),
                      F.when(ok, F.col("spot_type")).alias("spot_type"), F.when(ok, F.col("floor")).cast("int").alias("floor"),
                      "ts")


def spots_after_edits(spots: DataFrame, edits: DataFrame) -> DataFrame:
    """Spots with each spot's last accepted edit applied."""
    last = (edits.filter("accepted").groupBy("spot_id")
            .agg(F.max(F.struct("ts", "request_id", "spot_number", "spot_type", "floor")).alias("m"))
            .select(F.col("spot_id").alias("id"), F.col("m.spot_number").alias("__n"), F.col("m.spot_type").alias("__t"),
                    F.col("m.floor").alias("__f")))
    return snapshots.apply_updates(spots, last, "id", {"spot_number": F.col("__n"), "spot_type": F.col("__t"),
                                                       "floor": F.col("__f")})


def cascade_delete(desk: DataFrame, vehicles: DataFrame, operators: DataFrame, sessions: DataFrame,
                   shifts: DataFrame) -> dict[str, DataFrame]:
    """Vehicle and operator deletions with their cascades.

    Returns {'changes': one row per deleted or cleared row, and the four new tables}.
    """
    reqs = desk.filter(F.col("action").isin("DELETE_VEHICLE", "DELETE_OPERATOR")).select(
        "action", text_fields(F.col("payload"), ["vehicle_id", "operator_id"]).alias("p"))
    dv = (reqs.filter(F.col("action") == "DELETE_VEHICLE").select(whole_number(F.col("p.vehicle_id")).alias("id"))
          .join(vehicles.select("id"), "id", "left_semi").distinct())
    do = (reqs.filter(F.col("action") == "DELETE_OPERATOR").select(whole_number(F.col("p.operator_id")).alias("id"))
          .join(operators.select("id"), "id", "left_semi").distinct())
    ds_shifts = shifts.join(do.withColumnRenamed("id", "operator_id"), "operator_id", "left_semi").select("id")
    del_sessions = sessions.join(dv.withColumnRenamed("id", "vehicle_id"), "vehicle_id", "left_semi").select("id")
    kept = sessions.join(del_sessions, "id", "left_anti")
    op_ids = do.select(F.col("id").alias("__op"), F.lit(True).alias("__gone"))
    sh_ids = ds_shifts.select(F.col("id").alias("shift_id"), F.lit(True).alias("__sgone"))
    k = (kept.join(op_ids.withColumnRenamed("__op", "created_by").withColumnRenamed("__gone", "__cb"), "created_by", "left")
         .join(op_ids.withColumnRenamed("__op", "checked_out_by").withColumnRenamed("__gone", "__ob"), "checked_out_by", "left")
         .join(sh_ids, "shift_id", "left"))
    cleared = F.col("__cb").isNotNull() | F.col("__ob").isNotNull() | F.col("__sgone").isNotNull()
    new_sessions = k.select(*[
        F.when(F.col("__cb").isNotNull(), F.lit(None)).otherwise(F.col(c)).cast("long").alias(c) if c == "created_by" else
        F.when(F.col("__ob").isNotNull(), F.lit(None)).otherwise(F.col(c)).cast("long").alias(c) if c == "checked_out_by" else
        F.when(F.col("__sgone").isNotNull(), F.lit(None)).otherwise(F.col(c)).cast("long").alias(c) if c == "shift_id" else
        F.col(c) for c in sessions.columns])
    nulled = k.filter(cleared).select("id")
    changes = (dv.select(F.lit("vehicles").alias("table_name"), F.col("id").alias("row_id"), F.lit("deleted").alias("change"))
               .unionByName(do.select(F.lit("operators"), F.col("id"), F.lit("deleted")).toDF("table_name", "row_id", "change"))
               .unionByName(ds_shifts.select(F.lit("shifts"), F.col("id"), F.lit("deleted")).toDF("table_name", "row_id", "change"))
               .unionByName(del_sessions.select(F.lit("parking_sessions"), F.col("id"), F.lit("deleted"))
                            .toDF("table_name", "row_id", "change"))
               .unionByName(nulled.select(F.lit("parking_sessions"), F.col("id"), F.lit("nulled"))
                            .toDF("table_name", "row_id", "change")))
    return {
        "changes": changes,
        "vehicles": vehicles.join(dv, "id", "left_anti"),
        "operators": operators.join(do, "id", "left_anti"),
        "shifts": shifts.join(ds_shifts, "id", "left_anti"),
        "parking_sessions": new_sessions,
    }


# ----------------------------------------------------------------------------- jobs over a data root

def _public(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("__")])


def run_session_check_in(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "check_in", out)
    outcomes = snapshots.write_and_reload(session_check_in(t.desk_requests, t.vehicles, t.parking_spots, t.shifts),
                                          base + "/outcomes")
    # Check-ins only add sessions: the new sessions snapshot is the table as it was plus the new rows.
    new_rows = sessions_after_check_in(t.parking_sessions.limit(0), outcomes)
    snapshots.write_parquet(new_rows, base + "/new_sessions")
    snapshots.write_listing(spark, base + "/parking_sessions", [table_path(root, "parking_sessions"), base + "/new_sessions"])
    snapshots.write_parquet(spots_with_status(t.parking_spots, outcomes.filter("accepted"), "OCCUPIED"),
                            base + "/parking_spots")
    return _public(outcomes)


def run_session_check_out(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "check_out", out)
    outcomes = snapshots.write_and_reload(
        session_check_out(t.exit_requests, t.desk_requests, t.parking_sessions, t.vehicles, t.shifts), base + "/outcomes")
    snapshots.write_parquet(sessions_after_check_out(t.parking_sessions, outcomes), base + "/parking_sessions")
    freed = outcomes.filter("accepted").select(F.col("__spot").alias("spot_id"))
    snapshots.write_parquet(spots_with_status(t.parking_spots, freed, "AVAILABLE"), base + "/parking_spots")
    return _public(outcomes)


def run_start_shifts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "start_shifts", out)
    started = snapshots.write_and_reload(start_shifts(t.desk_requests, t.shifts), base + "/outcomes")
    no_ends = spark.createDataFrame([], "shift_id bigint, accepted boolean, end_ts timestamp_ntz, notes string, "
                                         "total_vehicles int, total_revenue decimal(10,2)")
    snapshots.write_parquet(shifts_after(t.shifts, started, no_ends), base + "/shifts")
    return started


def run_end_shifts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "end_shifts", out)
    ended = snapshots.write_and_reload(end_shifts(t.desk_requests, t.shifts, t.gate_tickets), base + "/outcomes")
    started = start_shifts(t.desk_requests, t.shifts)
    snapshots.write_parquet(shifts_after(t.shifts, started, ended), base + "/shifts")
    return _public(ended)


def run_end_shifts_own_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "end_shifts_own_sessions", out)
    ended = snapshots.write_and_reload(end_shifts_own_sessions(t.desk_requests, t.shifts, t.parking_sessions), base + "/outcomes")
    snapshots.write_parquet(shifts_after(t.shifts, start_shifts(t.desk_requests, t.shifts), ended), base + "/shifts")
    return _public(ended)


def run_register_keep_existing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "register_keep_existing", out)
    made = register_keep_existing(t.desk_requests, t.vehicles, t.parking_spots, t.operators)
    for name in ("vehicles", "parking_spots", "operators"):
        snapshots.write_parquet(made[name], f"{base}/{name}")
    return snapshots.write_and_reload(made["outcomes"], base + "/outcomes")


def run_register_vehicles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "register_vehicles", out)
    res = snapshots.write_and_reload(register_vehicles(t.desk_requests, t.vehicles), base + "/outcomes")
    new = res.filter("accepted").select(F.col("vehicle_id").alias("id"), "plate", "vehicle_type", "owner_name",
                                        F.col("__contact").alias("owner_contact"), "created_at")
    snapshots.write_parquet(t.vehicles.unionByName(new), base + "/vehicles")
    return _public(res)


def run_register_spots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "register_spots", out)
    res = snapshots.write_and_reload(register_spots(t.desk_requests, t.parking_spots), base + "/outcomes")
    new = res.filter("accepted").select(F.col("spot_id").alias("id"), "spot_number", "spot_type", "status", "floor",
                                        F.col("__created").alias("created_at"))
    snapshots.write_parquet(t.parking_spots.unionByName(new), base + "/parking_spots")
    return _public(res)


def run_register_operators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "register_operators", out)
    res = snapshots.write_and_reload(register_operators(t.desk_requests, t.operators), base + "/outcomes")
    new = res.filter("accepted").select(F.col("operator_id").alias("id"), "username", "first_name", "last_name", "email")
    snapshots.write_parquet(t.operators.unionByName(new), base + "/operators")
    return res


def run_delete_spots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "delete_spots", out)
    res = snapshots.write_and_reload(delete_spots(t.desk_requests, t.parking_spots, t.parking_sessions), base + "/outcomes")
    gone = res.filter("accepted").select(F.col("spot_id").alias("id"))
    snapshots.write_parquet(t.parking_spots.join(gone, "id", "left_anti"), base + "/parking_spots")
    return res


def run_edit_spots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "edit_spots", out)
    res = snapshots.write_and_reload(edit_spots(t.desk_requests, t.parking_spots, t.parking_sessions, t.vehicles, out),
                                     base + "/outcomes")
    snapshots.write_parquet(spots_after_edits(t.parking_spots, res), base + "/parking_spots")
    return res.drop("ts")


def run_cascade_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "cascade_delete", out)
    res = cascade_delete(t.desk_requests, t.vehicles, t.operators, t.parking_sessions, t.shifts)
    for name in ("vehicles", "operators", "parking_sessions", "shifts"):
        snapshots.write_parquet(res[name], f"{base}/{name}")
    return snapshots.write_and_reload(res["changes"], base + "/changes")
