"""Operators over the gate ticket table: listings, day summaries, open-ticket statistics,
pricing under each tariff, labels, receipts and exports.

Every operator takes the raw ticket table, which may hold whole-row copies of a
ticket (re-synchronisation leaves them). Each one filters and projects first and
then keeps one row per id, so the de-duplicating shuffle carries only what the
operator needs. Day filters are written as ranges on the raw timestamp so they
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels, tariffs, vocab
from ..functions.time import (MICROS_PER_HOUR, MICROS_PER_SECOND, as_date, as_datetime, floor_div,
                              hours_of, hours_rounded_2, micros_between, ts_lit)
from ..sources import snapshots
from ..sources.tables import Tables, once_per_id
from .ranking import global_positions, top_k_distinct

AS_OF = dt.datetime(2025, 3, 24, 18, 0, 0)
MONEY_SUM = "decimal(20,2)"


# ----------------------------------------------------------------------------- helpers

def on_day(c: str, day: dt.date | str) -> Column:
    """c falls on calendar day `day`, as a range on the raw column (pushed to the scan)."""
    d = as_date(day)
    start = dt.datetime.combine(d, dt.time())
    return (F.col(c) >= ts_lit(start)) & (F.col(c) < ts_lit(start + dt.timedelta(days=1)))


def since_midnight(c: str, day: dt.date | str) -> Column:
    return F.col(c) >= ts_lit(dt.datetime.combine(as_date(day), dt.time()))


def stay_micros(as_of: dt.datetime | str) -> Column:
    """Length of a stay so far: (exit_ts, or as_of while open) - entry_ts, in microseconds."""
    return micros_between("entry_ts", F.coalesce(F.col("exit_ts"), ts_lit(as_datetime(as_of))))


def open_tickets(tickets: DataFrame, *cols: str) -> DataFrame:
    """Open tickets (exit_ts NULL), once per id, with the given columns."""
    keep = list(dict.fromkeys(["id", *cols]))
    return once_per_id(tickets.filter(F.col("exit_ts").isNull()).select(*keep))


def zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# ----------------------------------------------------------------------------- listings

def active_tickets(tickets: DataFrame, by: str = "exit") -> DataFrame:
    """Vehicles inside, newest entry first. by='exit': exit_ts NULL; 'status': status ACTIVE; 'both': both."""
    st = vocab.status("status")
    conds = {"exit": F.col("exit_ts").isNull(), "status": st == "ACTIVE",
             "both": F.col("exit_ts").isNull() & (st == "ACTIVE")}
    if by not in conds:
        raise ValueError(f"by must be one of {sorted(conds)}, got {by!r}")
    kept = tickets.filter(conds[by]).select("id", "plate", "entry_ts", "entry_gate", "vehicle_type", "status")
    return once_per_id(kept).orderBy(F.col("entry_ts").desc(), F.col("id").desc())


def completed_tickets(tickets: DataFrame, day: dt.date | str = "2025-03-23", by: str = "entry") -> DataFrame:
    """Tickets completed on `day`: by entry day, exit day (status COMPLETED) or capture day."""
    st = vocab.status("status")
    if by == "entry":
        cond, order = F.col("exit_ts").isNotNull() & on_day("entry_ts", day), "exit_ts"
    elif by == "exit":
        cond, order = (st == "COMPLETED") & on_day("exit_ts", day), "exit_ts"
    elif by == "capture":
        cond, order = (st == "COMPLETED") & on_day("entry_ts", day), "entry_ts"
    else:
        raise ValueError(f"by must be 'entry', 'exit' or 'capture', got {by!r}")
    kept = tickets.filter(cond).select("id", "plate", "entry_ts", "exit_ts", "fee", "vehicle_type")
    return once_per_id(kept).orderBy(F.col(order).desc(), F.col("id").desc())


def ticket_list_page(tickets: DataFrame) -> DataFrame:
    """Every ticket as the ticket list page shows it: gates fall back to MAIN, type to CAR, number to the id."""
    t = once_per_id(tickets.select("id", "ticket_no", "plate", "entry_ts", "exit_ts", "entry_gate", "exit_gate",
                                   "vehicle_type", "fee", "status"))
    return t.select(
        "id",
        F.coalesce(vocab.blank_to_null("ticket_no"), F.col("id").cast("string")).alias("ticket_number"),
        "plate", "entry_ts", "exit_ts",
        vocab.with_fallback("entry_gate", "MAIN").alias("entry_gate"),
        F.when(F.col("exit_ts").isNotNull(), vocab.with_fallback("exit_gate", "MAIN")).alias("exit_gate"),
        vocab.with_fallback("vehicle_type", "CAR").alias("vehicle_type"),
        "fee", "status",
    ).orderBy(F.col("id").desc())


def ticket_feed(tickets: DataFrame) -> DataFrame:
    """The open-ticket feed with display fallbacks for NULL or blank fields."""
    t = open_tickets(tickets, "ticket_no", "plate", "entry_ts", "entry_gate", "operator", "status", "vehicle_type")
    return t.select(
        "id",
        F.coalesce(vocab.blank_to_null("ticket_no"), F.col("id").cast("string")).alias("ticket_number"),
        "plate",
        labels.clock(F.col("entry_ts")).alias("entry_time"),
        vocab.with_fallback("entry_gate", "GATE-1").alias("entry_gate"),
        vocab.with_fallback("operator", "SYSTEM").alias("operator"),
        vocab.with_fallback("status", "ACTIVE").alias("status"),
        vocab.with_fallback("vehicle_type", "CAR").alias("vehicle_type"),
    )


def capture_feed(tickets: DataFrame) -> DataFrame:
    """Every ticket with its image, recognition, weather, visit and device details as stored, newest entry first."""
    t = once_per_id(tickets.select("id", "plate", "entry_ts", "image_path", "status", "vehicle_type", "confidence_score", "entry_gate",
                                   "operator", "weather_condition", "is_regular", "visit_count", "entry_method", "device_info"))
    whole = F.date_trunc("second", "entry_ts").cast("timestamp_ntz") == F.col("entry_ts")
    iso = F.when(whole, F.date_format("entry_ts", "yyyy-MM-dd'T'HH:mm:ss")).otherwise(F.date_format("entry_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return t.orderBy(F.col("entry_ts").desc(), F.col("id").desc()).select(
        "id", F.col("plate").alias("ticket_number"), "image_path", iso.alias("capture_time"), "status", "vehicle_type",
        F.col("plate").alias("plate_number"), "confidence_score", "entry_gate", "operator", "weather_condition", "is_regular", "visit_count",
        "entry_method", "device_info")


# Duration bands of the ticket search, in hours; both ends included.
SEARCH_BANDS = {"0-1": (0, 1), "1-2": (1, 2), "2-4": (2, 4)}


def search_tickets(tickets: DataFrame, as_of=AS_OF, text: str | None = "b 1", state: str = "open",
                   band: str | None = "1-2") -> DataFrame:
    """Tickets by plate substring (case-insensitive), state (all/open/exited) and duration band."""
    t = tickets.select("id", "plate", "entry_ts", "exit_ts")
    if text:
        t = t.filter(F.lower(F.col("plate")).contains(text.lower()))
    if state == "open":
        t = t.filter(F.col("exit_ts").isNull())
    elif state == "exited":
        t = t.filter(F.col("exit_ts").isNotNull())
    elif state != "all":
        raise ValueError(f"state must be 'all', 'open' or 'exited', got {state!r}")
    t = t.withColumn("__d", stay_micros(as_of))
    if band == "4+":
        t = t.filter(F.col("__d") > 4 * MICROS_PER_HOUR)
    elif band:
        lo, hi = SEARCH_BANDS[band]
        t = t.filter(F.col("__d").between(lo * MICROS_PER_HOUR, hi * MICROS_PER_HOUR))
    return once_per_id(t.select("id", "plate", "entry_ts", hours_of(F.col("__d")).alias("hours")))


def latest_open_ticket(tickets: DataFrame) -> DataFrame:
    """Per plate key, the newest open ticket (the one an exit by plate closes) and the number open.

    A grouped max of (entry_ts, id) runs as partial aggregates, so a hot plate is
    combined map-side rather than gathered in one task.
    """
    t = open_tickets(tickets, "plate", "entry_ts").withColumn("plate_key", vocab.plate_key("plate"))
    t = t.filter(F.col("plate_key") != "")
    g = t.groupBy("plate_key").agg(F.max(F.struct("entry_ts", "id")).alias("m"), F.count(F.lit(1)).alias("open_count"))
    return g.select("plate_key", F.col("m.id").alias("id"), F.col("m.entry_ts").alias("entry_ts"), "open_count")


def recent_tickets(tickets: DataFrame, k: int = 10, day: dt.date | str | None = None) -> DataFrame:
    """The k newest entries (optionally within `day`), position 1..k."""
    t = tickets.filter(F.col("entry_ts").isNotNull())
    if day is not None:
        t = t.filter(on_day("entry_ts", day))
    top = top_k_distinct(t.select("id", "plate", "entry_ts", "exit_ts", "status"),
                         [F.col("entry_ts").desc(), F.col("id").desc()], k)
    return top.select(F.col("position").cast("int"), "id", "plate", "entry_ts", "exit_ts", "status")


def recent_ticket_activity(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k most recent movements: exit time, or entry time while inside."""
    t = tickets.select("id", "plate", F.coalesce("exit_ts", "entry_ts").alias("activity_ts"),
                       F.when(F.col("exit_ts").isNotNull(), "OUT").otherwise("IN").alias("kind"))
    top = top_k_distinct(t, [F.col("activity_ts").desc(), F.col("id").desc()], k)
    return top.select(F.col("position").cast("int"), "id", "plate", "activity_ts", "kind")


LISTING_KEYS = {"id": "id", "plate": "plate", "entry": "entry_ts", "fee": "fee", "duration": "__d"}


def open_ticket_listing(tickets: DataFrame, as_of=AS_OF, key: str = "duration", descending: bool = True) -> DataFrame:
    """Open tickets sorted by id, plate, entry, fee or duration in either direction, NULLs last, with positions."""
    if key not in LISTING_KEYS:
        raise ValueError(f"key must be one of {sorted(LISTING_KEYS)}, got {key!r}")
    t = open_tickets(tickets, "plate", "entry_ts", "fee")
    d = micros_between("entry_ts", ts_lit(as_datetime(as_of)))
    t = t.withColumn("__d", d).withColumn("fee", tariffs.live_estimate(F.col("fee"), d))
    c = F.col(LISTING_KEYS[key])
    order = [c.desc_nulls_last() if descending else c.asc_nulls_last(),
             F.col("id").desc() if descending else F.col("id").asc()]
    ranked = global_positions(t, order)
    return ranked.select("position", "id", "plate", "entry_ts", "fee").orderBy("position")


# ----------------------------------------------------------------------------- day summaries

def daily_ticket_summary(tickets: DataFrame, day: dt.date | str = "2025-03-24") -> DataFrame:
    """Tickets entered on `day`: total, open, exited, revenue of the exited, motorcycles and cars."""
    t = once_per_id(tickets.filter(on_day("entry_ts", day)).select("id", "exit_ts", "fee", "vehicle_type"))
    vt = vocab.vehicle_type("vehicle_type")
    exited = F.col("exit_ts").isNotNull()
    return t.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(~exited).alias("open"),
        count_if(exited).alias("exited"),
        zero_money(F.sum(F.when(exited, F.col("fee")))).alias("revenue"),
        count_if(vt == "MOTORCYCLE").alias("motorcycles"),
        count_if(vt == "CAR").alias("cars"),
    )


def ticket_stats_since(tickets: DataFrame, day: dt.date | str = "2025-03-18") -> DataFrame:
    """Tickets entered on or after `day`: counts and every recorded fee; revenue NULL when none."""
    t = once_per_id(tickets.filter(since_midnight("entry_ts", day)).select("id", "exit_ts", "fee"))
    exited = F.col("exit_ts").isNotNull()
    return t.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(~exited).alias("open"),
        count_if(exited).alias("exited"),
        F.sum(F.coalesce(F.col("fee"), F.lit(0).cast("decimal(10,2)"))).cast(MONEY_SUM).alias("revenue"),
    )


def daily_status_summary(tickets: DataFrame, day: dt.date | str = "2025-03-23") -> DataFrame:
    """Tickets entered on `day` or completed on it: total, active, completed that day, revenue by exit day."""
    st = vocab.status("status")
    kept = tickets.filter(on_day("entry_ts", day) | ((st == "COMPLETED") & on_day("exit_ts", day)))
    t = once_per_id(kept.select("id", "entry_ts", "exit_ts", "fee", "status"))
    done = (st == "COMPLETED") & on_day("exit_ts", day)
    return t.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(st == "ACTIVE").alias("active"),
        count_if(done).alias("completed"),
        zero_money(F.sum(F.when(done, F.col("fee")))).alias("revenue"),
    )


def daily_status_counts(tickets: DataFrame, day: dt.date | str = "2025-03-23") -> DataFrame:
    """Tickets captured on `day`, counted per normalised status."""
    t = once_per_id(tickets.filter(on_day("entry_ts", day)).select("id", "status"))
    return t.groupBy(vocab.status("status").alias("status")).agg(F.count(F.lit(1)).alias("tickets"))


def hourly_entry_cohorts(tickets: DataFrame, day: dt.date | str = "2025-03-24") -> DataFrame:
    """Per entry hour of `day`: entries and how many of them have exited since."""
    t = once_per_id(tickets.filter(on_day("entry_ts", day)).select("id", "entry_ts", "exit_ts"))
    g = t.groupBy(F.hour("entry_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"), count_if(F.col("exit_ts").isNotNull()).alias("exited"))
    return g.select("hour", F.format_string("%02d:00", F.col("hour")).alias("label"), "entries", "exited").orderBy("hour")


def entry_monitor_stats(tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    """Tickets entered today and in the hour up to as_of."""
    as_of = as_datetime(as_of)
    midnight = dt.datetime.combine(as_of.date(), dt.time())
    hour_ago = as_of - dt.timedelta(hours=1)
    lo, hi = min(midnight, hour_ago), max(midnight + dt.timedelta(days=1), as_of + dt.timedelta(microseconds=1))
    t = once_per_id(tickets.filter((F.col("entry_ts") >= ts_lit(lo)) & (F.col("entry_ts") < ts_lit(hi)))
                    .select("id", "entry_ts"))
    return t.agg(
        count_if(on_day("entry_ts", as_of.date())).alias("today"),
        count_if(F.col("entry_ts").between(ts_lit(hour_ago), ts_lit(as_of))).alias("last_hour"),
    )


# ----------------------------------------------------------------------------- open-ticket statistics

def active_ticket_stats(tickets: DataFrame, as_of=AS_OF, threshold_hours: float = 4) -> DataFrame:
    """Open tickets: how many, how many entered today, how many parked longer than the threshold."""
    as_of = as_datetime(as_of)
    t = open_tickets(tickets, "entry_ts")
    return t.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(on_day("entry_ts", as_of.date())).alias("entered_today"),
        count_if(micros_between("entry_ts", ts_lit(as_of)) > int(threshold_hours * MICROS_PER_HOUR)).alias("long_stays"),
    )


def accrued_fees(tickets: DataFrame, as_of=AS_OF, tariff: str = "live") -> DataFrame:
    """Per open ticket: seconds and hours parked so far and the fee owed if it left now.

    tariff='live': a stored non-zero fee, else the tiered tariff. 'backup': whole-rupiah pro rata.
    """
    t = open_tickets(tickets, "entry_ts", "fee", "vehicle_type")
    d = micros_between("entry_ts", ts_lit(as_datetime(as_of)))
    if tariff == "live":
        fee = tariffs.live_estimate(F.col("fee"), d)
    elif tariff == "backup":
        fee = tariffs.prorata_whole(d, tariffs.hourly_rate(vocab.vehicle_type("vehicle_type")))
    else:
        raise ValueError(f"tariff must be 'live' or 'backup', got {tariff!r}")
    return t.select("id", floor_div(d, MICROS_PER_SECOND).alias("elapsed_seconds"), hours_of(d).alias("hours"),
                    fee.alias("fee"))


def estimated_revenue(tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    """Sum of the live accrued fee over all open tickets (0 when none), and their number."""
    t = open_tickets(tickets, "entry_ts", "fee")
    d = micros_between("entry_ts", ts_lit(as_datetime(as_of)))
    return t.agg(F.count(F.lit(1)).alias("open_tickets"),
                 zero_money(F.sum(tariffs.live_estimate(F.col("fee"), d))).alias("revenue"))


def active_by_vehicle_type(tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    """Open tickets per normalised type (NULL its own group): count and mean hours parked so far."""
    t = open_tickets(tickets, "entry_ts", "vehicle_type")
    d = micros_between("entry_ts", ts_lit(as_datetime(as_of)))
    return t.groupBy(vocab.vehicle_type("vehicle_type").alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("tickets"), F.avg(hours_of(d)).alias("avg_hours"))


def capacity_by_type(tickets: DataFrame, spots: DataFrame) -> DataFrame:
    """Per type with open tickets: occupied, spots of that type, and the percentage used (may exceed 100)."""
    occ = (open_tickets(tickets, "vehicle_type")
           .groupBy(vocab.vehicle_type("vehicle_type").alias("vehicle_type"))
           .agg(F.count(F.lit(1)).alias("occupied")))
    cap = spots.groupBy(F.col("spot_type").alias("vehicle_type")).agg(F.count(F.lit(1)).alias("total_spots"))
    j = occ.join(cap, "vehicle_type", "left").withColumn("total_spots", F.coalesce("total_spots", F.lit(0)).cast("long"))
    pct = F.when(F.col("total_spots") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("occupied").cast("decimal(20,0)") * 100 / F.col("total_spots"), 2).cast("double"))
    return j.select("vehicle_type", "occupied", "total_spots", pct.alias("pct"))


# ----------------------------------------------------------------------------- revenue and traffic

REPORT_PERIODS = {"today": 0, "week": 7, "month": 30}


def revenue_report(tickets: DataFrame, as_of=AS_OF, period: str = "week") -> DataFrame:
    """Exited tickets per normalised type for today, the past week or month: count, total, mean fee."""
    if period not in REPORT_PERIODS:
        raise ValueError(f"period must be one of {sorted(REPORT_PERIODS)}, got {period!r}")
    today = as_datetime(as_of).date()
    if period == "today":
        cond = on_day("exit_ts", today)
    else:
        cond = since_midnight("exit_ts", today - dt.timedelta(days=REPORT_PERIODS[period]))
    t = once_per_id(tickets.filter(F.col("exit_ts").isNotNull() & cond).select("id", "fee", "vehicle_type"))
    return t.groupBy(vocab.vehicle_type("vehicle_type").alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("fee").cast(MONEY_SUM).alias("total"),
        F.avg(F.col("fee").cast("double")).alias("avg_fee"))


def peak_hours(tickets: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Entries per (hour of day, normalised type) since midnight `days` ago: a histogram."""
    if not isinstance(days, int) or isinstance(days, bool) or not 1 <= days <= 30:
        raise ValueError(f"days must be an integer from 1 to 30, got {days!r}")
    since = as_datetime(as_of).date() - dt.timedelta(days=days)
    t = once_per_id(tickets.filter(since_midnight("entry_ts", since)).select("id", "entry_ts", "vehicle_type"))
    return (t.groupBy(F.hour("entry_ts").alias("hour"), vocab.vehicle_type("vehicle_type").alias("vehicle_type"))
            .agg(F.count(F.lit(1)).alias("entries")).orderBy("hour", "vehicle_type"))


# ----------------------------------------------------------------------------- pricing

def price_tiered(tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every ticket under the four-tier tariff; the stored fee and vehicle type are ignored."""
    t = once_per_id(tickets.select("id", "entry_ts", "exit_ts"))
    return t.select("id", tariffs.tiered(stay_micros(as_of)).alias("fee"))


def price_prorata_whole(tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every ticket pro rata by the hour at its type's rate, to the whole rupiah (ties to even)."""
    t = once_per_id(tickets.select("id", "entry_ts", "exit_ts", "vehicle_type"))
    d = stay_micros(as_of)
    rate = tariffs.hourly_rate(vocab.vehicle_type("vehicle_type"))
    return t.select("id", hours_rounded_2(d).alias("hours"), tariffs.prorata_whole(d, rate).alias("fee"))


def price_incremental_by_type(tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every ticket under the exit booth's per-type rate card; unknown types pay the motorcycle rate."""
    t = once_per_id(tickets.select("id", "entry_ts", "exit_ts", "vehicle_type"))
    vt = vocab.vehicle_type("vehicle_type")
    return t.select("id", vt.alias("vehicle_type"), tariffs.booth(stay_micros(as_of), vt).alias("fee"))


def tariff_comparison(tickets: DataFrame) -> DataFrame:
    """Per exit month and vehicle type, the recorded fees beside what each ticket tariff would have charged."""
    t = once_per_id(tickets.filter(F.col("exit_ts").isNotNull()).select("id", "entry_ts", "exit_ts", "vehicle_type", "fee"))
    t = t.withColumn("vehicle_type", vocab.vehicle_type("vehicle_type"))
    d, vt = micros_between("entry_ts", "exit_ts"), F.col("vehicle_type")
    would = {"tiered": tariffs.tiered(d), "prorata": tariffs.prorata_whole(d, tariffs.hourly_rate(vt)), "by_type": tariffs.booth(d, vt),
             "incremental": tariffs.incremental(d)}
    total = lambda c, name: F.sum(c).cast("decimal(20,2)").alias(name)
    return t.groupBy(F.date_format("exit_ts", "yyyy-MM").alias("month"), "vehicle_type").agg(
        F.count("*").alias("tickets"), F.count_if(F.coalesce("fee", F.lit(0)) == 0).alias("unpriced"),
        total(F.coalesce("fee", F.lit(0)), "recorded"), *(total(fee, name) for name, fee in would.items()))


# ----------------------------------------------------------------------------- labels, receipts, exports

def label_stays(tickets: DataFrame, style: str = "receipt") -> DataFrame:
    """Duration and money labels of closed stays (exit at or after entry) in one of three styles."""
    t = once_per_id(tickets.filter(F.col("exit_ts") >= F.col("entry_ts")).select("id", "entry_ts", "exit_ts", "fee"))
    d = micros_between("entry_ts", "exit_ts")
    styles = {
        "receipt": (labels.jam_menit, labels.rupiah_grouped),
        "web": (labels.minutes_or_hours, labels.rupiah_indonesian),
        "report": (labels.menit_or_jam, labels.rupiah_plain),
    }
    if style not in styles:
        raise ValueError(f"style must be one of {sorted(styles)}, got {style!r}")
    dur, money = styles[style]
    return t.select("id", dur(d).alias("duration_label"), money(F.col("fee")).alias("fee_label"))


def exit_receipts(tickets: DataFrame) -> DataFrame:
    """One printable receipt per closed stay."""
    t = once_per_id(tickets.filter(F.col("exit_ts").isNotNull())
                    .select("id", "ticket_no", "plate", "vehicle_type", "entry_ts", "exit_ts", "fee"))
    r = t.select(
        "id",
        F.coalesce(vocab.blank_to_null("ticket_no"), F.col("id").cast("string")).alias("ticket"),
        "plate", "vehicle_type",
        labels.clock(F.col("entry_ts")).alias("entry_time"),
        labels.clock(F.col("exit_ts")).alias("exit_time"),
        labels.jam_menit(micros_between("entry_ts", "exit_ts")).alias("duration"),
        "fee",
    )
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Tiket: "), F.col("ticket")),
        F.concat(F.lit("Plat: "), F.coalesce(F.col("plate"), F.lit(""))),
        F.concat(F.lit("Jenis: "), F.coalesce(F.col("vehicle_type"), F.lit("-"))),
        F.concat(F.lit("Masuk: "), F.col("entry_time")),
        F.concat(F.lit("Keluar: "), F.col("exit_time")),
        F.concat(F.lit("Durasi: "), F.col("duration")),
        F.concat(F.lit("Biaya: "), F.coalesce(labels.rupiah_grouped(F.col("fee")), F.lit("-"))),
    )
    return r.withColumn("receipt_text", text)


def active_ticket_export(tickets: DataFrame, as_of=AS_OF, text: str | None = None, band: str | None = None) -> DataFrame:
    """Rows of the open-ticket export: duration label, estimated fee, location (entry gate)."""
    t = open_tickets(tickets, "plate", "entry_ts", "fee", "entry_gate", "vehicle_type", "status")
    d = micros_between("entry_ts", ts_lit(as_datetime(as_of)))
    if text:
        t = t.filter(F.lower(F.col("plate")).contains(text.lower()))
    if band == "4+":
        t = t.filter(d > 4 * MICROS_PER_HOUR)
    elif band:
        lo, hi = SEARCH_BANDS[band]
        t = t.filter(d.between(lo * MICROS_PER_HOUR, hi * MICROS_PER_HOUR))
    return t.select("id", "plate", "entry_ts", labels.minutes_or_hours(d).alias("duration"),
                    tariffs.live_estimate(F.col("fee"), d).alias("estimated_fee"),
                    F.col("entry_gate").alias("location"), "vehicle_type", "status")


def export_active_tickets(tickets: DataFrame, path: str, as_of=AS_OF, text: str | None = None,
                          band: str | None = None) -> DataFrame:
    """Write the open-ticket export as a fully quoted CSV with a header at `path`; return its rows."""
    rows = active_ticket_export(tickets, as_of, text, band)
    snapshots.write_csv_quoted(rows.orderBy("id"), path)
    return snapshots.read_csv_quoted(rows.sparkSession, path, rows.schema)


def snapshot_tickets(tickets: DataFrame, path: str) -> DataFrame | None:
    """Copy the eleven core columns of the server tickets (once per id) to a new snapshot at `path`.

    An empty source writes nothing and returns None, so the previous copy stays in use.
    """
    core = once_per_id(tickets.select("id", "ticket_no", "plate", "entry_ts", "exit_ts", "entry_gate", "exit_gate",
                                      "vehicle_type", "fee", "operator", "status"))
    if tickets.isEmpty():
        return None
    return snapshots.write_and_reload(core, path)


# ----------------------------------------------------------------------------- visit counts

def visit_counts(tickets: DataFrame) -> DataFrame:
    """Each ticket's visit number: 1 + earlier tickets (by entry_ts, id) with exactly the same plate text.

    Ranked per plate with the two-level ranking, so the unreadable-plate placeholder
    (a tenth of all tickets) is spread over hourly buckets.
    """
    from .ranking import rank_within

    t = once_per_id(tickets.select("id", "plate", "entry_ts"))
    r = rank_within(t, ["plate"], ["entry_ts", "id"], "visit_count")
    return r.select("id", "plate", F.col("visit_count").cast("int"), (F.col("visit_count") > 1).alias("is_regular"))


# ----------------------------------------------------------------------------- jobs over a data root

def run_active_tickets(spark: SparkSession, root: str) -> DataFrame:
    return active_tickets(Tables(spark, root).gate_tickets)


def run_completed_tickets(spark: SparkSession, root: str) -> DataFrame:
    return completed_tickets(Tables(spark, root).gate_tickets)


def run_capture_feed(spark: SparkSession, root: str) -> DataFrame:
    return capture_feed(Tables(spark, root).gate_tickets)


def run_tariff_comparison(spark: SparkSession, root: str) -> DataFrame:
    return tariff_comparison(Tables(spark, root).gate_tickets)


def run_ticket_feed(spark: SparkSession, root: str) -> DataFrame:
    return ticket_feed(Tables(spark, root).gate_tickets)


def run_search_tickets(spark: SparkSession, root: str) -> DataFrame:
    return search_tickets(Tables(spark, root).gate_tickets)


def run_latest_open_ticket(spark: SparkSession, root: str) -> DataFrame:
    return latest_open_ticket(Tables(spark, root).gate_tickets)


def run_recent_tickets(spark: SparkSession, root: str) -> DataFrame:
    return recent_tickets(Tables(spark, root).gate_tickets)


def run_recent_ticket_activity(spark: SparkSession, root: str) -> DataFrame:
    return recent_ticket_activity(Tables(spark, root).gate_tickets)


def run_open_ticket_listing(spark: SparkSession, root: str) -> DataFrame:
    return open_ticket_listing(Tables(spark, root).gate_tickets)


def run_daily_ticket_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_ticket_summary(Tables(spark, root).gate_tickets)


def run_ticket_stats_since(spark: SparkSession, root: str) -> DataFrame:
    return ticket_stats_since(Tables(spark, root).gate_tickets)


def run_daily_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_status_summary(Tables(spark, root).gate_tickets)


def run_daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily_status_counts(Tables(spark, root).gate_tickets)


def run_hourly_entry_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return hourly_entry_cohorts(Tables(spark, root).gate_tickets)


def run_entry_monitor_stats(spark: SparkSession, root: str) -> DataFrame:
    return entry_monitor_stats(Tables(spark, root).gate_tickets)


def run_active_ticket_stats(spark: SparkSession, root: str) -> DataFrame:
    return active_ticket_stats(Tables(spark, root).gate_tickets)


def run_accrued_fees(spark: SparkSession, root: str) -> DataFrame:
    return accrued_fees(Tables(spark, root).gate_tickets)


def run_estimated_revenue(spark: SparkSession, root: str) -> DataFrame:
    return estimated_revenue(Tables(spark, root).gate_tickets)


def run_active_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    return active_by_vehicle_type(Tables(spark, root).gate_tickets)


def run_capacity_by_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capacity_by_type(t.gate_tickets, t.parking_spots)


def run_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue_report(Tables(spark, root).gate_tickets)


def run_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return peak_hours(Tables(spark, root).gate_tickets)


def run_price_tiered(spark: SparkSession, root: str) -> DataFrame:
    return price_tiered(Tables(spark, root).gate_tickets)


def run_price_prorata_whole(spark: SparkSession, root: str) -> DataFrame:
    return price_prorata_whole(Tables(spark, root).gate_tickets)


def run_price_incremental_by_type(spark: SparkSession, root: str) -> DataFrame:
    return price_incremental_by_type(Tables(spark, root).gate_tickets)


def run_label_stays(spark: SparkSession, root: str) -> DataFrame:
    return label_stays(Tables(spark, root).gate_tickets)


def run_exit_receipts(spark: SparkSession, root: str) -> DataFrame:
    return exit_receipts(Tables(spark, root).gate_tickets)


def run_export_active_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = snapshots.new_location(spark, "active_tickets_csv", out)
    return export_active_tickets(Tables(spark, root).gate_tickets, path)


def run_snapshot_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tickets = Tables(spark, root).gate_tickets
    copy = snapshot_tickets(tickets, snapshots.new_location(spark, "ticket_copy", out))
    if copy is None:
        return once_per_id(tickets.select("id", "ticket_no", "plate", "entry_ts", "exit_ts", "entry_gate", "exit_gate",
                                          "vehicle_type", "fee", "operator", "status"))
    return copy


def run_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    return visit_counts(Tables(spark, root).gate_tickets)


def run_ticket_list_page(spark: SparkSession, root: str) -> DataFrame:
    return ticket_list_page(Tables(spark, root).gate_tickets)


# ----------------------------------------------------------------------------- visitor and stay reports

def repeat_visitor_report(tickets: DataFrame, date_from="2025-03-01", date_to="2025-03-24") -> DataFrame:
    """Plates (exact text) with more than one stay entered in the date range: visits, first and last entry, fees.

    A grouped aggregate with partial combining, so the unreadable-plate placeholder, which
    has many stays, is summed map-side like any other plate.
    """
    lo = dt.datetime.combine(as_date(date_from), dt.time())
    hi = dt.datetime.combine(as_date(date_to) + dt.timedelta(days=1), dt.time())
    t = once_per_id(tickets.filter((F.col("entry_ts") >= ts_lit(lo)) & (F.col("entry_ts") < ts_lit(hi)))
                    .select("id", "plate", "entry_ts", "fee"))
    g = t.groupBy("plate").agg(F.count(F.lit(1)).alias("visits"), F.min("entry_ts").alias("first_entry"),
                               F.max("entry_ts").alias("last_entry"), zero_money(F.sum("fee")).alias("fees"))
    return g.filter(F.col("visits") > 1)


# Closed-stay bands of the histogram: label and inclusive upper bound in hours (None: no bound).
STAY_BANDS = [("0-1", 1), ("1-2", 2), ("2-4", 4), ("4+", None)]


def stay_duration_histogram(tickets: DataFrame, date_from="2025-03-01", date_to="2025-03-24") -> DataFrame:
    """Closed stays entered in the date range, per normalised vehicle type and duration band (bounds included)."""
    lo = dt.datetime.combine(as_date(date_from), dt.time())
    hi = dt.datetime.combine(as_date(date_to) + dt.timedelta(days=1), dt.time())
    t = once_per_id(tickets.filter((F.col("entry_ts") >= ts_lit(lo)) & (F.col("entry_ts") < ts_lit(hi))
                                   & F.col("exit_ts").isNotNull()).select("id", "entry_ts", "exit_ts", "vehicle_type"))
    d = micros_between("entry_ts", "exit_ts")
    band = None
    for name, hours in STAY_BANDS:
        cond = d <= hours * MICROS_PER_HOUR if hours is not None else F.lit(True)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return t.groupBy(vocab.vehicle_type("vehicle_type").alias("vehicle_type"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg(hours_of(d)).alias("avg_hours"))


def run_repeat_visitor_report(spark: SparkSession, root: str) -> DataFrame:
    return repeat_visitor_report(Tables(spark, root).gate_tickets)


def run_stay_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stay_duration_histogram(Tables(spark, root).gate_tickets)
