"""Operators over desk sessions and their dimensions (vehicles, spots, operators):
listings, the activity log, traffic and revenue reports, and per-vehicle statistics.

Dimension lookups are plain left equi-joins. Spark's adaptive execution turns a
join into a broadcast only when the runtime size of the dimension is under the
broadcast threshold, and otherwise keeps a sort-merge join; its skew-join split
handles the shuttle vehicle that appears in a large share of sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tariffs
from ..functions.time import (as_date, as_datetime, hour_floor, hours_of, hours_rounded_2, micros_between, ts_lit,
                              whole_hours)
from ..sources import snapshots
from ..sources.tables import Tables
from .ranking import top_k
from .tickets import AS_OF, MONEY_SUM, count_if, on_day, zero_money


def _between_days(c: str, date_from, date_to):
    """c's date within [date_from, date_to], both included; either bound may be None."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(c) >= ts_lit(dt.datetime.combine(as_date(date_from), dt.time())))
    if date_to is not None:
        cond = cond & (F.col(c) < ts_lit(dt.datetime.combine(as_date(date_to) + dt.timedelta(days=1), dt.time())))
    return cond


def _vehicles(vehicles: DataFrame, *cols: str) -> DataFrame:
    return vehicles.select(F.col("id").alias("vehicle_id"), *cols)


def _spots(spots: DataFrame, *cols: str) -> DataFrame:
    return spots.select(F.col("id").alias("spot_id"), *cols)


# ----------------------------------------------------------------------------- listings

def active_sessions(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Sessions flagged active with their vehicle's plate and type, newest first; no vehicle, no row."""
    s = sessions.filter(F.col("is_active")).select(F.col("id").alias("session_id"), "vehicle_id", "entry_ts", "exit_ts")
    j = s.join(_vehicles(vehicles, "plate", "vehicle_type"), "vehicle_id", "inner")
    return (j.select("session_id", F.col("session_id").cast("string").alias("ticket_number"), "plate", "vehicle_type",
                     "entry_ts", "exit_ts")
            .orderBy(F.col("entry_ts").desc(), F.col("session_id").desc()))


def session_details(sessions: DataFrame, vehicles: DataFrame, spots: DataFrame, operators: DataFrame,
                    shift_id: int | None = None, plate: str | None = None, date_from=None, date_to=None) -> DataFrame:
    """Sessions with vehicle, spot, operator, hours, fee and status; optional shift, plate and date filters."""
    s = sessions.filter(_between_days("entry_ts", date_from, date_to))
    if shift_id is not None:
        s = s.filter(F.col("shift_id") == F.lit(shift_id))
    s = s.select(F.col("id").alias("session_id"), "vehicle_id", "spot_id", "created_by", "entry_ts", "exit_ts", "fee")
    v = _vehicles(vehicles, "plate", "vehicle_type")
    if plate is not None:
        v = v.filter(F.col("plate") == plate)
        s = s.join(v, "vehicle_id", "inner")
    else:
        s = s.join(v, "vehicle_id", "left")
    s = s.join(_spots(spots, "spot_number", "floor"), "spot_id", "left")
    s = s.join(operators.select(F.col("id").alias("created_by"), F.col("username").alias("operator")), "created_by", "left")
    return s.select(
        "session_id", "plate", "vehicle_type", "spot_number", "floor", "operator", "entry_ts", "exit_ts",
        F.when(F.col("exit_ts").isNotNull(), hours_of(micros_between("entry_ts", "exit_ts"))).alias("hours"),
        "fee",
        F.when(F.col("exit_ts").isNull(), "Active").otherwise("Completed").alias("status"),
    )


def search_vehicles(vehicles: DataFrame, text: str | None = "b10", vehicle_type: str | None = None) -> DataFrame:
    """Vehicles whose space-free plate or owner name contains the text (case-insensitive); optional type."""
    v = vehicles.select("id", "plate", "vehicle_type", "owner_name")
    if text:
        plate_hit = F.lower(F.regexp_replace("plate", " ", "")).contains(text.replace(" ", "").lower())
        owner_hit = F.lower(F.col("owner_name")).contains(text.lower())
        v = v.filter(plate_hit | owner_hit)
    if vehicle_type is not None:
        v = v.filter(F.col("vehicle_type") == vehicle_type)
    return v


def search_spots(spots: DataFrame, text: str | None = "-1-", spot_type: str | None = None,
                 status: str | None = "AVAILABLE", floor: int | None = None) -> DataFrame:
    """Spots by number substring and by type, status and floor; status AVAILABLE gives check-in candidates."""
    s = spots.select("id", "spot_number", "spot_type", "status", "floor")
    if text:
        s = s.filter(F.lower(F.col("spot_number")).contains(text.lower()))
    for c, v in (("spot_type", spot_type), ("status", status), ("floor", floor)):
        if v is not None:
            s = s.filter(F.col(c) == F.lit(v))
    return s.orderBy("floor", "spot_number")


def search_sessions(sessions: DataFrame, vehicles: DataFrame, spots: DataFrame, text: str | None = "b 1",
                    is_active: bool | None = True, date_from="2025-03-01", date_to="2025-03-24") -> DataFrame:
    """Sessions whose plate or spot number contains the text, by activity flag and entry dates."""
    s = sessions.filter(_between_days("entry_ts", date_from, date_to))
    if is_active is not None:
        s = s.filter(F.col("is_active") == F.lit(is_active))
    s = s.select("id", "vehicle_id", "spot_id", "entry_ts", "is_active")
    s = s.join(_vehicles(vehicles, "plate"), "vehicle_id", "left").join(_spots(spots, "spot_number"), "spot_id", "left")
    if text:
        t = text.lower()
        s = s.filter(F.coalesce(F.lower("plate").contains(t), F.lit(False))
                     | F.coalesce(F.lower("spot_number").contains(t), F.lit(False)))
    return s.select("id", "plate", "spot_number", "entry_ts", "is_active")


# ----------------------------------------------------------------------------- activity log

def _events(sessions: DataFrame) -> DataFrame:
    """One IN row per session and one OUT row per closed session, in a single scan (no union)."""
    s = sessions.select(
        "id", "vehicle_id",
        F.array(
            F.struct(F.lit("IN").alias("event"), F.col("entry_ts").alias("event_ts"), F.col("created_by").alias("actor_id")),
            F.struct(F.lit("OUT").alias("event"), F.col("exit_ts").alias("event_ts"),
                     F.col("checked_out_by").alias("actor_id")),
        ).alias("ev"))
    e = s.select(F.col("id").alias("session_id"), "vehicle_id", F.inline("ev"))
    return e.filter(F.col("event_ts").isNotNull())


def _actors(events: DataFrame, vehicles: DataFrame, operators: DataFrame) -> DataFrame:
    e = events.join(_vehicles(vehicles, "plate"), "vehicle_id", "left")
    e = e.join(operators.select(F.col("id").alias("actor_id"), F.col("username")), "actor_id", "left")
    return e.select("session_id", "event", "event_ts", "plate", F.coalesce("username", F.lit("System")).alias("actor"))


def session_events(sessions: DataFrame, vehicles: DataFrame, operators: DataFrame) -> DataFrame:
    """The activity log: IN per session, OUT per closed session, with plate and acting operator or 'System'."""
    return _actors(_events(sessions), vehicles, operators)


def recent_sessions(sessions: DataFrame, vehicles: DataFrame, spots: DataFrame, k: int = 10) -> DataFrame:
    """The k newest check-ins with plate and spot number; lookups run on the k rows only."""
    top = top_k(sessions.select("id", "vehicle_id", "spot_id", "entry_ts"),
                [F.col("entry_ts").desc(), F.col("id").desc()], k)
    j = top.join(_vehicles(vehicles, "plate"), "vehicle_id", "left").join(_spots(spots, "spot_number"), "spot_id", "left")
    return j.select(F.col("position").cast("int"), F.col("id").alias("session_id"), "plate", "spot_number",
                    "entry_ts").orderBy("position")


def recent_activity(sessions: DataFrame, vehicles: DataFrame, operators: DataFrame, k: int = 10) -> DataFrame:
    """The dashboard's two-stage feed: the k newest check-ins, expanded to IN/OUT events, newest k kept."""
    top = top_k(sessions.select("id", "vehicle_id", "entry_ts", "exit_ts", "created_by", "checked_out_by"),
                [F.col("entry_ts").desc(), F.col("id").desc()], k).drop("position")
    ev = _actors(_events(top), vehicles, operators)
    out = top_k(ev, [F.col("event_ts").desc(), F.col("session_id").desc(),
                     F.when(F.col("event") == "OUT", 0).otherwise(1).asc()], k)
    return out.select(F.col("position").cast("int"), "session_id", "event", "event_ts", "plate", "actor").orderBy("position")


# ----------------------------------------------------------------------------- pricing

def price_prorata(sessions: DataFrame, vehicles: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every session pro rata by the hour at its vehicle's rate, to the cent, ties to even."""
    s = sessions.select(F.col("id").alias("session_id"), "vehicle_id", "entry_ts", "exit_ts")
    s = s.join(_vehicles(vehicles, "vehicle_type"), "vehicle_id", "left")
    d = micros_between("entry_ts", F.coalesce(F.col("exit_ts"), ts_lit(as_datetime(as_of))))
    rate = tariffs.hourly_rate(F.col("vehicle_type"))
    return s.select("session_id", hours_of(d).alias("hours"), rate.alias("rate"), tariffs.prorata(d, rate).alias("fee"))


def price_incremental(sessions: DataFrame, as_of=AS_OF, base: int = tariffs.INCREMENTAL_BASE,
                      step: int = tariffs.INCREMENTAL_STEP) -> DataFrame:
    """Every session under the web checkout tariff: base + step per whole hour after the first."""
    d = micros_between("entry_ts", F.coalesce(F.col("exit_ts"), ts_lit(as_datetime(as_of))))
    return sessions.select(F.col("id").alias("session_id"), whole_hours(d).alias("whole_hours"),
                           tariffs.incremental(d, base, step).alias("fee"))


# ----------------------------------------------------------------------------- traffic

def hourly_traffic(sessions: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per finished hour of today, check-ins and check-outs, each by its own time, zero-filled."""
    as_of = as_datetime(as_of)
    midnight = dt.datetime.combine(as_of.date(), dt.time())
    n_hours = int((as_of - midnight) // dt.timedelta(hours=1))
    spark = sessions.sparkSession
    spine = spark.range(n_hours).select(
        F.timestamp_add("HOUR", F.col("id"), ts_lit(midnight)).alias("hour_start"))
    end = midnight + dt.timedelta(hours=n_hours)

    def in_range(c):
        return (F.col(c) >= ts_lit(midnight)) & (F.col(c) < ts_lit(end))

    s = sessions.filter(in_range("entry_ts") | in_range("exit_ts")).select("entry_ts", "exit_ts")
    ev = s.select(F.inline(F.array(F.struct(F.lit(1).alias("i"), F.lit(0).alias("o"), F.col("entry_ts").alias("t")),
                                   F.struct(F.lit(0).alias("i"), F.lit(1).alias("o"), F.col("exit_ts").alias("t")))))
    ev = ev.filter(in_range("t"))
    counts = ev.groupBy(hour_floor("t").alias("hour_start")).agg(
        F.sum("i").cast("long").alias("check_ins"), F.sum("o").cast("long").alias("check_outs"))
    return (spine.join(counts, "hour_start", "left")
            .select("hour_start", F.coalesce("check_ins", F.lit(0)).cast("long").alias("check_ins"),
                    F.coalesce("check_outs", F.lit(0)).cast("long").alias("check_outs"))
            .orderBy("hour_start"))


def realtime_traffic(sessions: DataFrame, as_of=AS_OF) -> DataFrame:
    """Entries and exits today and since as_of - 1 h, in one pass."""
    as_of = as_datetime(as_of)
    hour_ago = ts_lit(as_of - dt.timedelta(hours=1))
    return sessions.agg(
        count_if(on_day("entry_ts", as_of.date())).alias("entries_today"),
        count_if(on_day("exit_ts", as_of.date())).alias("exits_today"),
        count_if(F.col("entry_ts") >= hour_ago).alias("entries_last_hour"),
        count_if(F.col("exit_ts") >= hour_ago).alias("exits_last_hour"),
    )


def dashboard_kpis(sessions: DataFrame, spots: DataFrame, as_of=AS_OF) -> DataFrame:
    """Entries today, active sessions, revenue by exit today, spots, available spots, truncated occupancy."""
    today = as_datetime(as_of).date()
    s = sessions.agg(
        count_if(on_day("entry_ts", today)).alias("entries_today"),
        count_if(F.col("is_active")).alias("active_sessions"),
        zero_money(F.sum(F.when(on_day("exit_ts", today), F.col("fee")))).alias("revenue_today"),
    )
    # The spot counts are one scalar subquery over the spots: no join between the two aggregates.
    p = spots.agg(F.struct(F.count(F.lit(1)).alias("t"), count_if(F.col("status") == "AVAILABLE").alias("a"))).scalar()
    s = s.select("*", p["t"].alias("total_spots"), p["a"].alias("available_spots"))
    occ = F.when(F.col("total_spots") == 0, F.lit(0)).otherwise(
        F.floor((F.col("total_spots") - F.col("available_spots")).cast("double") / F.col("total_spots").cast("double")
                * F.lit(100.0))).cast("int")
    return s.withColumn("occupancy", occ)


def trailing_revenue_kpis(vehicles: DataFrame, sessions: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Registered vehicles, active sessions, revenue of closed sessions exiting in the trailing window, and /30."""
    today = as_datetime(as_of).date()
    since = F.col("exit_ts") >= ts_lit(dt.datetime.combine(today - dt.timedelta(days=days), dt.time()))
    registered = vehicles.agg(F.count(F.lit(1))).scalar()
    s = sessions.agg(
        count_if(F.col("is_active")).alias("active_sessions"),
        zero_money(F.sum(F.when(~F.col("is_active") & since, F.col("fee")))).alias("revenue"))
    return s.select(registered.alias("total_vehicles"), "active_sessions", "revenue",
                    (F.col("revenue").cast("double") / F.lit(float(days))).alias("daily_average"))


def revenue_by_day(sessions: DataFrame, as_of=AS_OF, days: int = 30, window_days: int = 30) -> DataFrame:
    """Revenue per exit date of closed sessions in the trailing window; the newest `days` dates, no zero fill."""
    today = as_datetime(as_of).date()
    s = sessions.filter(~F.col("is_active")
                        & (F.col("exit_ts") >= ts_lit(dt.datetime.combine(today - dt.timedelta(days=window_days), dt.time()))))
    g = s.groupBy(F.to_date("exit_ts").alias("day")).agg(F.sum("fee").cast(MONEY_SUM).alias("revenue"))
    return g.orderBy(F.col("day").desc()).limit(days)


# ----------------------------------------------------------------------------- reports

def daily_report(sessions: DataFrame, vehicles: DataFrame, day="2025-03-23") -> DataFrame:
    """Sessions entered on `day`: vehicles, revenue of closed ones, mean closed stay, busiest hour, per-type counts."""
    s = sessions.filter(on_day("entry_ts", day)).select("vehicle_id", "entry_ts", "exit_ts", "fee")
    s = s.join(_vehicles(vehicles, "vehicle_type"), "vehicle_id", "left")
    closed = F.col("exit_ts").isNotNull()
    return s.agg(
        F.count(F.lit(1)).alias("vehicles"),
        zero_money(F.sum(F.when(closed, F.col("fee")))).alias("revenue"),
        F.avg(F.when(closed, hours_of(micros_between("entry_ts", "exit_ts")))).alias("avg_hours"),
        F.mode(F.hour("entry_ts"), deterministic=True).alias("busiest_hour"),
        count_if(F.col("vehicle_type") == "CAR").alias("cars"),
        count_if(F.col("vehicle_type") == "MOTORCYCLE").alias("motorcycles"),
        count_if(F.col("vehicle_type") == "TRUCK").alias("trucks"),
    )


def revenue_by_hour(sessions: DataFrame, day="2025-03-23") -> DataFrame:
    """Closed sessions entered on `day`, per entry hour: count and revenue (NULL fee as 0)."""
    s = sessions.filter(on_day("entry_ts", day) & F.col("exit_ts").isNotNull())
    return (s.groupBy(F.hour("entry_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sessions"), zero_money(F.sum(F.coalesce("fee", F.lit(0)))).alias("revenue"))
            .orderBy("hour"))


def monthly_report(sessions: DataFrame, vehicles: DataFrame, month: str = "2025-02", by: str = "type") -> DataFrame:
    """Sessions entered in a calendar month, in total ('total'), per vehicle type ('type') or per day ('day')."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    s = sessions.filter((F.col("entry_ts") >= ts_lit(dt.datetime.combine(first, dt.time())))
                        & (F.col("entry_ts") < ts_lit(dt.datetime.combine(nxt, dt.time()))))
    s = s.select("vehicle_id", "entry_ts", "exit_ts", "fee")
    if by == "type":
        s = s.join(_vehicles(vehicles, "vehicle_type"), "vehicle_id", "left")
        key = F.col("vehicle_type")
    elif by == "day":
        key = F.date_format("entry_ts", "yyyy-MM-dd")
    elif by == "total":
        key = F.lit("ALL")
    else:
        raise ValueError(f"by must be 'total', 'type' or 'day', got {by!r}")
    closed = F.col("exit_ts").isNotNull()
    return s.groupBy(key.alias("group_key")).agg(
        F.count(F.lit(1)).alias("vehicles"),
        zero_money(F.sum(F.when(closed, F.col("fee")))).alias("revenue"),
        F.avg(F.when(closed, hours_of(micros_between("entry_ts", "exit_ts")))).alias("avg_hours"),
        count_if(closed).alias("transactions"),
    )


def vehicle_visit_stats(sessions: DataFrame, spots: DataFrame) -> DataFrame:
    """Per vehicle: visits, mean closed stay, revenue, favourite entry hour and most used floor (ties lowest).

    All statistics are partial aggregates (mode keeps a value-count map per task),
    so a vehicle with a large share of sessions is combined map-side.
    """
    s = sessions.select("vehicle_id", "spot_id", "entry_ts", "exit_ts", "fee").join(
        _spots(spots, "floor"), "spot_id", "left")
    closed = F.col("exit_ts").isNotNull()
    return s.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.when(closed, hours_of(micros_between("entry_ts", "exit_ts")))).alias("avg_hours"),
        zero_money(F.sum("fee")).alias("revenue"),
        F.mode(F.hour("entry_ts"), deterministic=True).alias("top_hour"),
        F.mode("floor", deterministic=True).alias("top_floor"),
    )


def notification_messages(sessions: DataFrame, vehicles: DataFrame, spots: DataFrame) -> DataFrame:
    """One JSON message per session entry and per session exit, for outside subscribers."""
    s = sessions.select(F.col("id").alias("session_id"), "vehicle_id", "spot_id", "entry_ts", "exit_ts", "fee")
    s = s.join(_vehicles(vehicles, "plate"), "vehicle_id", "left").join(_spots(spots, "spot_number"), "spot_id", "left")

    def iso(c):
        return F.when(F.date_format(c, "SSSSSS") == "000000", F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
            F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))

    entry_msg = F.to_json(F.struct(F.lit("entry").alias("event"), F.col("plate"), iso(F.col("entry_ts")).alias("time"),
                                   F.col("spot_number").alias("spot")), {"ignoreNullFields": "false"})
    exit_msg = F.to_json(F.struct(F.lit("exit").alias("event"), F.col("plate"), iso(F.col("exit_ts")).alias("time"),
                                  hours_rounded_2(micros_between("entry_ts", "exit_ts")).alias("hours"),
                                  F.col("fee").cast("double").alias("fee")), {"ignoreNullFields": "false"})
    ev = s.select("session_id", "plate", F.inline(F.array(
        F.struct(F.lit("entry").alias("event"), F.col("entry_ts").alias("event_ts"), entry_msg.alias("message")),
        F.struct(F.lit("exit").alias("event"), F.col("exit_ts").alias("event_ts"), exit_msg.alias("message")))))
    return ev.filter(F.col("event_ts").isNotNull()).select("session_id", "event", "event_ts", "plate", "message")


def notification_events(sessions: DataFrame, vehicles: DataFrame, spots: DataFrame, path: str) -> DataFrame:
    """Write the notification messages as text lines under `path`; return the message rows."""
    rows = snapshots.write_and_reload(notification_messages(sessions, vehicles, spots), path + "/rows")
    snapshots.write_text_lines(rows, "message", path + "/messages")
    return rows


# ----------------------------------------------------------------------------- jobs over a data root

def run_active_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return active_sessions(t.parking_sessions, t.vehicles)


def run_session_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return session_details(t.parking_sessions, t.vehicles, t.parking_spots, t.operators)


def run_search_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return search_vehicles(Tables(spark, root).vehicles)


def run_search_spots(spark: SparkSession, root: str) -> DataFrame:
    return search_spots(Tables(spark, root).parking_spots)


def run_search_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return search_sessions(t.parking_sessions, t.vehicles, t.parking_spots)


def run_session_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return session_events(t.parking_sessions, t.vehicles, t.operators)


def run_recent_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recent_sessions(t.parking_sessions, t.vehicles, t.parking_spots)


def run_recent_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recent_activity(t.parking_sessions, t.vehicles, t.operators)


def run_price_prorata(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_prorata(t.parking_sessions, t.vehicles)


def run_price_incremental(spark: SparkSession, root: str) -> DataFrame:
    return price_incremental(Tables(spark, root).parking_sessions)


def run_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return hourly_traffic(Tables(spark, root).parking_sessions)


def run_realtime_traffic(spark: SparkSession, root: str) -> DataFrame:
    return realtime_traffic(Tables(spark, root).parking_sessions)


def run_dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboard_kpis(t.parking_sessions, t.parking_spots)


def run_trailing_revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trailing_revenue_kpis(t.vehicles, t.parking_sessions)


def run_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_day(Tables(spark, root).parking_sessions)


def run_daily_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_report(t.parking_sessions, t.vehicles)


def run_revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_hour(Tables(spark, root).parking_sessions)


def run_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_report(t.parking_sessions, t.vehicles)


def run_vehicle_visit_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vehicle_visit_stats(t.parking_sessions, t.parking_spots)


def run_notification_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return notification_events(t.parking_sessions, t.vehicles, t.parking_spots,
                               snapshots.new_location(spark, "notifications", out))
