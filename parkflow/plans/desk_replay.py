"""Replay of every desk action against the snapshots, one outcome per request, all snapshots rewritten.

Action families are applied in dependency order, each against the snapshots the
previous families produced: registrations (vehicles, spots, operators), shift starts
and ends, check-ins, check-outs (desk form and exit API), spot edits, spot
deletions, then vehicle and operator deletions with their cascades. Within a family
requests take effect in (ts, request_id) order, as in the single-family operators.
Check-ins and desk check-outs see the operator's shifts as of their own time: a shift
started earlier in the replay counts, one ended earlier does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import desk
from ..sources import snapshots
from ..sources.tables import Tables


def _outcomes(df: DataFrame, action: str, source: str = "desk") -> DataFrame:
    return df.select("request_id", F.lit(source).alias("source"), F.lit(action).alias("action"), "accepted")


def desk_request_replay(spark: SparkSession, t: Tables, base: str) -> DataFrame:
    d = snapshots.write_and_reload(t.desk_requests, base + "/requests")

    def save(name: str, df: DataFrame) -> DataFrame:
        return snapshots.write_and_reload(df, f"{base}/{name}")

    veh = save("reg_vehicles", desk.register_vehicles(d, t.vehicles))
    vehicles = save("vehicles_1", t.vehicles.unionByName(veh.filter("accepted").select(
        F.col("vehicle_id").alias("id"), "plate", "vehicle_type", "owner_name", F.col("__contact").alias("owner_contact"),
        "created_at")))
    spt = save("reg_spots", desk.register_spots(d, t.parking_spots))
    spots = save("spots_1", t.parking_spots.unionByName(spt.filter("accepted").select(
        F.col("spot_id").alias("id"), "spot_number", "spot_type", "status", "floor", F.col("__created").alias("created_at"))))
    ops = save("reg_operators", desk.register_operators(d, t.operators))
    operators = save("operators_1", t.operators.unionByName(ops.filter("accepted").select(
        F.col("operator_id").alias("id"), "username", "first_name", "last_name", "email")))

    started = save("shift_starts", desk.start_shifts(d, t.shifts))
    ended = save("shift_ends", desk.end_shifts(d, t.shifts, t.gate_tickets))
    shifts = save("shifts_1", desk.shifts_after(t.shifts, started, ended))

    activity = save("shift_activity", desk.shift_activity(t.shifts, started, ended))
    cin = save("check_ins", desk.session_check_in(d, vehicles, spots, t.shifts, activity))
    sessions = save("sessions_1", desk.sessions_after_check_in(t.parking_sessions, cin))
    spots = save("spots_2", desk.spots_with_status(spots, cin.filter("accepted"), "OCCUPIED"))
    cout = save("check_outs", desk.session_check_out(t.exit_requests, d, sessions, vehicles, t.shifts, activity))
    sessions = save("sessions_2", desk.sessions_after_check_out(sessions, cout))
    spots = save("spots_3", desk.spots_with_status(
        spots, cout.filter("accepted").select(F.col("__spot").alias("spot_id")), "AVAILABLE"))

    edits = save("edits", desk.edit_spots(d, spots, sessions, vehicles))
    spots = save("spots_4", desk.spots_after_edits(spots, edits))
    dels = save("spot_deletes", desk.delete_spots(d, spots, sessions))
    spots = save("spots_5", spots.join(dels.filter("accepted").select(F.col("spot_id").alias("id")), "id", "left_anti"))

    cascade = desk.cascade_delete(d, vehicles, operators, sessions, shifts)
    for name in ("vehicles", "operators", "parking_sessions", "shifts"):
        snapshots.write_parquet(cascade[name], f"{base}/final/{name}")
    snapshots.write_parquet(spots, f"{base}/final/parking_spots")
    deletes = d.filter(F.col("action").isin("DELETE_VEHICLE", "DELETE_OPERATOR")).select(
        "request_id", F.lit("desk").alias("source"), "action", F.lit(True).alias("accepted"))

    out = (_outcomes(veh, "REGISTER_VEHICLE").unionByName(_outcomes(spt, "REGISTER_SPOT"))
           .unionByName(_outcomes(ops, "REGISTER_OPERATOR")).unionByName(_outcomes(started, "SHIFT_START"))
           .unionByName(_outcomes(ended, "SHIFT_END")).unionByName(_outcomes(cin, "CHECK_IN"))
           .unionByName(cout.select("request_id", F.when(F.col("path") == "desk", "desk").otherwise("exit_api").alias("source"),
                                    F.lit("CHECK_OUT").alias("action"), "accepted"))
           .unionByName(_outcomes(edits, "EDIT_SPOT")).unionByName(_outcomes(dels, "DELETE_SPOT"))
           .unionByName(deletes))
    return snapshots.write_and_reload(out, base + "/outcomes")


def run_desk_request_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return desk_request_replay(spark, Tables(spark, root), snapshots.new_location(spark, "desk_replay", out))
