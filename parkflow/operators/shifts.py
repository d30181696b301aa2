"""Operator shifts: listings, current shifts, ticket and session totals per shift, hourly activity,
duration bands, paging and the shift report export.

A ticket belongs to every shift whose [start, end] holds its entry time. Totals come
from running sums along one timeline, so no pair of shift and ticket is ever formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.time import MICROS_PER_HOUR, as_date, as_datetime, hour_floor, micros_between, ts_lit
from ..sources import snapshots
from ..sources.tables import Tables, once_per_id
from .ingest import local_tickets
from .tickets import AS_OF, zero_money


def filter_shifts(shifts: DataFrame, status: str = "completed", date_from="2025-02-01", date_to="2025-02-28") -> DataFrame:
    """Shifts by status (active: no end; completed: ended; all) and inclusive start-date range, newest first.

    The date range applies only when both bounds are given.
    """
    s = shifts
    if status == "active":
        s = s.filter(F.col("end_ts").isNull())
    elif status == "completed":
        s = s.filter(F.col("end_ts").isNotNull())
    elif status != "all":
        raise ValueError(f"status must be 'active', 'completed' or 'all', got {status!r}")
    if date_from is not None and date_to is not None:
        lo = dt.datetime.combine(as_date(date_from), dt.time())
        hi = dt.datetime.combine(as_date(date_to) + dt.timedelta(days=1), dt.time())
        s = s.filter((F.col("start_ts") >= ts_lit(lo)) & (F.col("start_ts") < ts_lit(hi)))
    return (s.select("id", "operator_id", "start_ts", "end_ts", "is_active")
            .orderBy(F.col("start_ts").desc(), F.col("id").desc()))


def current_shifts(shifts: DataFrame, scope: str = "operator") -> DataFrame:
    """'operator': each operator's newest shift flagged active. 'site': the newest shift with no end."""
    if scope == "operator":
        g = (shifts.filter(F.col("is_active")).groupBy("operator_id")
             .agg(F.max(F.struct("start_ts", "id")).alias("m")))
        return g.select("operator_id", F.col("m.id").alias("shift_id"), F.col("m.start_ts").alias("start_ts"))
    if scope == "site":
        g = shifts.filter(F.col("end_ts").isNull()).agg(F.max(F.struct("start_ts", "id", "operator_id")).alias("m"))
        return g.filter(F.col("m").isNotNull()).select(F.col("m.operator_id").alias("operator_id"),
                                                       F.col("m.id").alias("shift_id"),
                                                       F.col("m.start_ts").alias("start_ts"))
    raise ValueError(f"scope must be 'operator' or 'site', got {scope!r}")


# ----------------------------------------------------------------------------- interval join

def _hours_of_range(start: Column, end: Column) -> Column:
    """Array of the clock hours [trunc(start), trunc(end)]; empty when end < start or either is NULL."""
    lo, hi = hour_floor(start), hour_floor(end)
    return F.when(start.isNotNull() & end.isNotNull() & (hi >= lo),
                  F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).otherwise(F.array().cast("array<timestamp_ntz>"))


def shift_ranges(shifts: DataFrame, as_of=AS_OF) -> DataFrame:
    """(shift_id, operator_id, start_ts, range_end) with open shifts running to as_of."""
    return shifts.select(F.col("id").alias("shift_id"), "operator_id", "start_ts",
                         F.coalesce(F.col("end_ts"), ts_lit(as_datetime(as_of))).alias("range_end"))


def totals_in_ranges(ranges: DataFrame, stays: DataFrame, sums: dict[str, Column], keys: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Per shift_id, the `sums` over the stays with start_ts <= entry_ts <= range_end; no row for an empty or open range.

    Starts, stays and ends stand on one timeline with running sums, and a shift's total is the value at its
    end minus that before its start, so the work grows with shifts plus stays and not with their pairs. Sums
    run within each hour, and over the hours as a whole. `keys` adds (range column, stay column) pairs that
    must be equal.
    """
    names, by = list(sums), [a for a, _ in keys]
    valid = ranges.filter(F.col("start_ts") <= F.col("range_end"))
    nothing = [F.lit(None).cast(stays.select(c.alias("c")).schema["c"].dataType).alias(n) for n, c in sums.items()]
    mark = lambda at, order, sign: valid.select(*by, F.col(at).alias("at"), F.lit(order).alias("order"), F.lit(sign).alias("sign"), "shift_id", *nothing)
    line = (mark("start_ts", 0, -1).unionByName(mark("range_end", 2, 1))
            .unionByName(stays.filter(F.col("entry_ts").isNotNull()).select(
                *[F.col(b).alias(a) for a, b in keys], F.col("entry_ts").alias("at"), F.lit(1).alias("order"), F.lit(0).alias("sign"),
                F.lit(None).cast(ranges.schema["shift_id"].dataType).alias("shift_id"), *[c.alias(n) for n, c in sums.items()]))
            .withColumn("hour", hour_floor("at")))
    hours = line.groupBy(*by, "hour").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    earlier = Window.partitionBy(*by).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*by, "hour", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in names])
    so_far = Window.partitionBy(*by, "hour").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = line.withColumns({n: F.coalesce(F.sum(n).over(so_far), F.lit(0)) for n in names}).filter("sign <> 0").join(hours, [*by, "hour"])
    return marks.groupBy("shift_id").agg(*[F.sum(F.col("sign") * (F.col(n) + F.col(f"{n}_before"))).alias(n) for n in names])


def shift_totals(shifts: DataFrame, tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per shift: tickets entered within [start, end or as_of] and the fees (NULL as 0) of those exited."""
    t = once_per_id(tickets.select("id", "entry_ts", "exit_ts", "fee"))
    ranges = shift_ranges(shifts, as_of)
    agg = totals_in_ranges(ranges, t, {"vehicles": F.lit(1), "revenue": F.when(F.col("exit_ts").isNotNull(), F.col("fee"))})
    return (ranges.select("shift_id").join(agg, "shift_id", "left")
            .select("shift_id", F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
                    zero_money(F.col("revenue")).alias("revenue")))


def shift_source_totals(shifts: DataFrame, tickets: DataFrame, offline: DataFrame, as_of=AS_OF) -> DataFrame:
    """Shift totals split into server and local tickets, with the shift length as 'H hours, M minutes'."""
    server = once_per_id(tickets.select("id", "entry_ts", "exit_ts", "fee")).withColumn("source", F.lit("server"))
    local = local_tickets(offline).select("id", "entry_ts", "exit_ts", "fee").withColumn("source", F.lit("local"))
    ranges = shift_ranges(shifts, as_of)
    exited_fee = F.when(F.col("exit_ts").isNotNull(), F.col("fee"))
    agg = totals_in_ranges(ranges, server.unionByName(local), {
        f"{source}_{name}": F.when(F.col("source") == source, value)
        for source in ("server", "local") for name, value in (("vehicles", F.lit(1)), ("revenue", exited_fee))})
    base = shifts.select(F.col("id").alias("shift_id"), "start_ts", "end_ts")
    d = micros_between("start_ts", F.coalesce(F.col("end_ts"), ts_lit(as_datetime(as_of))))
    label = F.concat(labels.hours_minutes_comma(d), F.when(F.col("end_ts").isNull(), F.lit(" (ongoing)")).otherwise(""))
    return base.join(agg, "shift_id", "left").select(
        "shift_id",
        F.coalesce("server_vehicles", F.lit(0)).cast("long").alias("server_vehicles"),
        zero_money(F.col("server_revenue")).alias("server_revenue"),
        F.coalesce("local_vehicles", F.lit(0)).cast("long").alias("local_vehicles"),
        zero_money(F.col("local_revenue")).alias("local_revenue"),
        label.alias("duration"))


def shift_operator_totals(shifts: DataFrame, sessions: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per shift: sessions created by its own operator with entry in [start, end or as_of], and their fees."""
    ranges = shift_ranges(shifts, as_of)
    s = sessions.filter(F.col("created_by").isNotNull()).select("created_by", "entry_ts", "fee")
    agg = totals_in_ranges(ranges, s, {"vehicles": F.lit(1), "revenue": F.col("fee")}, keys=(("operator_id", "created_by"),))
    return (ranges.select("shift_id").join(agg, "shift_id", "left")
            .select("shift_id", F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
                    zero_money(F.col("revenue")).alias("revenue")))


# ----------------------------------------------------------------------------- per-shift activity

def shift_hourly_activity(shifts: DataFrame, sessions: DataFrame) -> DataFrame:
    """For each ended shift, check-ins and check-outs of its sessions per hour over the shift, zero-filled."""
    ended = shifts.filter(F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts")))
    spine = ended.select(F.col("id").alias("shift_id"),
                         F.explode(_hours_of_range(F.col("start_ts"), F.col("end_ts"))).alias("hour_start"))
    s = sessions.filter(F.col("shift_id").isNotNull()).select("shift_id", "entry_ts", "exit_ts")
    ev = s.select("shift_id", F.inline(F.array(
        F.struct(F.lit(1).alias("i"), F.lit(0).alias("o"), hour_floor("entry_ts").alias("hour_start")),
        F.struct(F.lit(0).alias("i"), F.lit(1).alias("o"), hour_floor("exit_ts").alias("hour_start")))))
    counts = (ev.filter(F.col("hour_start").isNotNull()).groupBy("shift_id", "hour_start")
              .agg(F.sum("i").alias("check_ins"), F.sum("o").alias("check_outs")))
    return spine.join(counts, ["shift_id", "hour_start"], "left").select(
        "shift_id", "hour_start", F.coalesce("check_ins", F.lit(0)).cast("long").alias("check_ins"),
        F.coalesce("check_outs", F.lit(0)).cast("long").alias("check_outs"))


# Stay-length bands of the shift report: (label, lower bound in hours, upper bound, exclusive; None open).
DURATION_BANDS = [("0-1", None, 1), ("1-2", 1, 2), ("2-4", 2, 4), ("4+", 4, None)]


def revenue_by_duration_band(shifts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per shift, fees of its closed sessions in four strict stay-length bands; all bands always present."""
    d = micros_between("entry_ts", "exit_ts")
    band = None
    for name, lo, hi in DURATION_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo * MICROS_PER_HOUR)
        if hi is not None:
            cond = cond & (d < hi * MICROS_PER_HOUR)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    s = sessions.filter(F.col("exit_ts").isNotNull() & F.col("shift_id").isNotNull())
    agg = (s.select("shift_id", band.alias("band"), "fee").groupBy("shift_id", "band")
           .agg(F.sum(F.coalesce(F.col("fee"), F.lit(0))).alias("revenue")))
    spine = shifts.select(F.col("id").alias("shift_id"),
                          F.explode(F.array(*[F.lit(n) for n, _, _ in DURATION_BANDS])).alias("band"))
    return spine.join(agg, ["shift_id", "band"], "left").select("shift_id", "band",
                                                                 zero_money(F.col("revenue")).alias("revenue"))


SHIFT_SORT_KEYS = {"start": "start_ts", "vehicles": "total_vehicles", "revenue": "total_revenue"}


def shift_page(shifts: DataFrame, sort: str = "start", descending: bool = True, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the shift list sorted by start, vehicles or revenue; position is the overall rank."""
    if sort not in SHIFT_SORT_KEYS or page < 1 or size < 1:
        raise ValueError("sort must be 'start', 'vehicles' or 'revenue'; page and size must be positive")
    key = F.col(SHIFT_SORT_KEYS[sort])
    order = [key.desc(), F.col("id").desc()] if descending else [key.asc(), F.col("id").asc()]
    top = shifts.orderBy(*order).limit(page * size)
    # At most page * size rows reach this window.
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return (ranked.filter(F.col("position") > (page - 1) * size)
            .select("position", F.col("id").alias("shift_id"), "operator_id", "start_ts", "end_ts", "total_vehicles",
                    "total_revenue").orderBy("position"))


# ----------------------------------------------------------------------------- export

def shift_report_summary(shifts: DataFrame, operators: DataFrame) -> DataFrame:
    """One display row per shift: operator name, start, end or 'Ongoing', vehicles, 'Rp' revenue, status, notes."""
    ops = operators.select(F.col("id").alias("operator_id"),
                           F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("operator"))
    j = shifts.join(ops, "operator_id", "left")
    return j.select(
        F.col("id").alias("shift_id"), "operator",
        F.date_format("start_ts", "yyyy-MM-dd HH:mm").alias("start"),
        F.coalesce(F.date_format("end_ts", "yyyy-MM-dd HH:mm"), F.lit("Ongoing")).alias("end"),
        "total_vehicles",
        labels.rupiah_plain(F.col("total_revenue")).alias("total_revenue"),
        F.when(F.col("is_active"), "Active").otherwise("Completed").alias("status"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"))


def shift_report_detail(sessions: DataFrame, vehicles: DataFrame, spots: DataFrame) -> DataFrame:
    """One row per session that belongs to a shift: in, out, plate, spot, duration, fee, status."""
    s = sessions.filter(F.col("shift_id").isNotNull()).select(
        "shift_id", F.col("id").alias("session_id"), "vehicle_id", "spot_id", "entry_ts", "exit_ts", "fee")
    s = (s.join(vehicles.select(F.col("id").alias("vehicle_id"), "plate"), "vehicle_id", "left")
         .join(spots.select(F.col("id").alias("spot_id"), "spot_number"), "spot_id", "left"))
    return s.select("shift_id", "session_id", F.col("entry_ts").alias("entry"), F.col("exit_ts").alias("exit"), "plate",
                    "spot_number",
                    F.when(F.col("exit_ts").isNotNull(), labels.jam_menit(micros_between("entry_ts", "exit_ts")))
                    .alias("duration"),
                    "fee", F.when(F.col("exit_ts").isNull(), "Active").otherwise("Completed").alias("status"))


def export_shift_report(shifts: DataFrame, operators: DataFrame, sessions: DataFrame, vehicles: DataFrame,
                        spots: DataFrame, path: str) -> DataFrame:
    """Write the shift summary and the per-shift session detail, one file per shift, under `path`; return the summary."""
    summary = snapshots.write_and_reload(shift_report_summary(shifts, operators), path + "/summary")
    # A shift's sessions are brought together first; else every task would write a file for nearly every shift.
    tasks = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    detail = shift_report_detail(sessions, vehicles, spots).repartition(tasks, "shift_id")
    snapshots.write_parquet(detail, path + "/detail", partition_by=["shift_id"])
    return summary


# ----------------------------------------------------------------------------- jobs over a data root

def run_filter_shifts(spark: SparkSession, root: str) -> DataFrame:
    return filter_shifts(Tables(spark, root).shifts)


def run_current_shifts(spark: SparkSession, root: str) -> DataFrame:
    return current_shifts(Tables(spark, root).shifts)


def run_shift_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shift_totals(t.shifts, t.gate_tickets)


def run_shift_source_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shift_source_totals(t.shifts, t.gate_tickets, t.offline_tickets)


def run_shift_operator_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shift_operator_totals(t.shifts, t.parking_sessions)


def run_shift_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shift_hourly_activity(t.shifts, t.parking_sessions)


def run_revenue_by_duration_band(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_by_duration_band(t.shifts, t.parking_sessions)


def run_shift_page(spark: SparkSession, root: str) -> DataFrame:
    return shift_page(Tables(spark, root).shifts)


def run_export_shift_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return export_shift_report(t.shifts, t.operators, t.parking_sessions, t.vehicles, t.parking_spots,
                               snapshots.new_location(spark, "shift_report", out))


# ----------------------------------------------------------------------------- operator workload

def operator_workload(shifts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per operator and day: shifts started, desk check-ins and check-outs, and the fees of the check-outs.

    Sessions are read once: each yields its check-in (by created_by, on the entry date) and,
    once closed, its check-out (by checked_out_by, on the exit date); both reduce with
    partial aggregates before the shuffle. Days with activity of any kind appear.
    """
    ev = sessions.select(F.inline(F.array(
        F.struct(F.col("created_by").alias("operator_id"), F.to_date("entry_ts").alias("day"), F.lit(1).alias("i"),
                 F.lit(0).alias("o"), F.lit(None).cast("decimal(10,2)").alias("fee")),
        F.struct(F.col("checked_out_by").alias("operator_id"), F.to_date("exit_ts").alias("day"), F.lit(0).alias("i"),
                 F.lit(1).alias("o"), F.col("fee").alias("fee")))))
    ev = ev.filter(F.col("operator_id").isNotNull() & F.col("day").isNotNull())
    desk = ev.groupBy("operator_id", "day").agg(
        F.sum("i").cast("long").alias("check_ins"), F.sum("o").cast("long").alias("check_outs"),
        F.sum(F.when(F.col("o") == 1, F.coalesce(F.col("fee"), F.lit(0)))).alias("checkout_fees"))
    worked = (shifts.select("operator_id", F.to_date("start_ts").alias("day")).groupBy("operator_id", "day")
              .agg(F.count(F.lit(1)).alias("shifts")))
    j = worked.join(desk, ["operator_id", "day"], "full")
    return j.select("operator_id", "day", F.coalesce("shifts", F.lit(0)).cast("long").alias("shifts"),
                    F.coalesce("check_ins", F.lit(0)).cast("long").alias("check_ins"),
                    F.coalesce("check_outs", F.lit(0)).cast("long").alias("check_outs"),
                    zero_money(F.col("checkout_fees")).alias("checkout_fees"))


def run_operator_workload(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return operator_workload(t.shifts, t.parking_sessions)
