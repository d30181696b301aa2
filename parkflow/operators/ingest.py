"""Ingest: the local ticket dialect, the raw entry and exit feeds, merging, numbering and weather.

Raw feeds are (event_id, ts, payload) rows where the payload is JSON text sent by a
gate. Replays repeat a whole row under the same event_id, so each parser keeps one
row per event_id. Rejected rows are kept with a reason instead of being dropped, and
the jobs write them apart from the accepted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab
from ..sources import snapshots
from ..sources.parsing import (INTEGER_TYPES, has_key, integer_code, is_json_object, json_type, parse_iso_time,
                               present, text_fields, whole_number)
from ..sources.tables import SCHEMAS, Tables, once_per_id, table_path
from .ranking import rank_within

CANONICAL_COLUMNS = ["source", "id", "plate", "entry_ts", "exit_ts", "vehicle_type", "status", "fee", "entry_gate",
                     "operator"]


# ----------------------------------------------------------------------------- local ticket dialect

def normalize_offline_tickets(offline: DataFrame) -> DataFrame:
    """Map the local fallback dialect to canonical ticket columns, parsing its text times.

    reject_reason is NULL exactly when DateMasuk parses and DateKeluar is NULL or parses.
    """
    entry = parse_iso_time(F.col("DateMasuk"))
    exit_ = parse_iso_time(F.col("DateKeluar"))
    reason = (F.when(F.col("DateMasuk").isNull(), F.lit("missing entry time"))
              .when(entry.isNull(), F.lit("unreadable entry time"))
              .when(F.col("DateKeluar").isNotNull() & exit_.isNull(), F.lit("unreadable exit time")))
    return offline.select(
        "id",
        F.col("NoTicket").alias("ticket_no"),
        F.col("PlatNo").alias("plate"),
        entry.alias("entry_ts"),
        exit_.alias("exit_ts"),
        F.coalesce("GateMasuk", "entry_gate").alias("entry_gate"),
        vocab.vehicle_type(F.coalesce("JenisKendaraan", "vehicle_type")).alias("vehicle_type"),
        F.col("Biaya").alias("fee"),
        F.col("Operator").alias("operator"),
        vocab.status("Status").alias("status"),
        F.from_json("device_info", "map<string,string>", {"mode": "PERMISSIVE"}).alias("device_info"),
        "visit_count",
        F.coalesce(F.col("is_regular") == 1, F.lit(False)).alias("is_regular"),
        F.lit("local").alias("source"),
        reason.alias("reject_reason"),
    )


# Column names of each ticket dialect for the canonical columns (None: the dialect has no such column).
# snake: the lower-case server DDL; pascal: the server model; capture: the camera capture table.
DIALECT_COLUMNS = {
    "snake": {"id": "id", "ticket_no": None, "plate": "plat_no", "entry_ts": "date_masuk", "exit_ts": "date_keluar",
              "entry_gate": None, "exit_gate": None, "vehicle_type": "vehicle_type", "fee": "biaya", "operator": None,
              "status": "status", "created_at": "timestamp", "image_path": None},
    "pascal": {"id": "id", "ticket_no": "NoTicket", "plate": "PlatNo", "entry_ts": "DateMasuk", "exit_ts": "DateKeluar",
               "entry_gate": "GateMasuk", "exit_gate": "GateKeluar", "vehicle_type": "JenisKendaraan", "fee": "Biaya",
               "operator": "Operator", "status": "Status", "created_at": None, "image_path": None},
    "capture": {"id": "Id", "ticket_no": "TicketNumber", "plate": "plate_number", "entry_ts": "CaptureTime",
                "exit_ts": None, "entry_gate": None, "exit_gate": None, "vehicle_type": "vehicle_type", "fee": None,
                "operator": None, "status": "Status", "created_at": None, "image_path": "ImagePath"},
}
CANONICAL_TYPES = {"id": "bigint", "ticket_no": "string", "plate": "string", "entry_ts": "timestamp_ntz",
                   "exit_ts": "timestamp_ntz", "entry_gate": "string", "exit_gate": "string", "vehicle_type": "string",
                   "fee": "decimal(10,2)", "operator": "string", "status": "string", "created_at": "timestamp_ntz",
                   "image_path": "string"}


def normalize_tickets(df: DataFrame, dialect: str, source: str = "server", site_offset_minutes: int = 0) -> DataFrame:
    """Any server ticket dialect in canonical columns: renamed, times parsed, vocabularies mapped, gaps as NULLs.

    Column names match case-insensitively; a column the table lacks becomes a typed NULL.
    Text times are read as ISO text (an offset converts to site time); timestamps are kept.
    """
    if dialect == "offline":
        return normalize_offline_tickets(df).drop("reject_reason")
    names = DIALECT_COLUMNS[dialect]
    by_lower = {c.lower(): c for c in df.columns}
    types = dict(df.dtypes)
    cols = []
    for canon, ctype in CANONICAL_TYPES.items():
        raw = names.get(canon)
        present_col = by_lower.get(raw.lower()) if raw else None
        if present_col is None:
            c = F.lit(None).cast(ctype)
        elif ctype == "timestamp_ntz" and types[present_col] == "string":
            c = parse_iso_time(F.col(present_col), site_offset_minutes)
        else:
            c = F.col(present_col).cast(ctype)
        if canon == "vehicle_type":
            c = vocab.vehicle_type(c)
        elif canon == "status":
            c = vocab.status(c)
        cols.append(c.alias(canon))
    return df.select(*cols, F.lit(source).alias("source"))


def local_tickets(offline: DataFrame) -> DataFrame:
    """Readable local tickets in canonical form."""
    return normalize_offline_tickets(offline).filter(F.col("reject_reason").isNull())


def server_canonical(tickets: DataFrame) -> DataFrame:
    """Server tickets once per id in the canonical merge columns, type and status normalised."""
    t = once_per_id(tickets.select("id", "plate", "entry_ts", "exit_ts", "vehicle_type", "status", "fee", "entry_gate",
                                   "operator"))
    return t.select(F.lit("server").alias("source"), "id", "plate", "entry_ts", "exit_ts",
                    vocab.vehicle_type("vehicle_type").alias("vehicle_type"), vocab.status("status").alias("status"),
                    "fee", "entry_gate", "operator")


def merge_offline_tickets(tickets: DataFrame, offline: DataFrame) -> DataFrame:
    """One row per stay (plate text, entry_ts) from both sources: exited beats open, then server, then lowest id.

    The pick is a grouped minimum over a ranking struct, computed as partial aggregates.
    Applying the merge to its own output changes nothing.
    """
    local = local_tickets(offline).select(*CANONICAL_COLUMNS)
    return merge_canonical(server_canonical(tickets).unionByName(local))


def merge_canonical(rows: DataFrame) -> DataFrame:
    """Keep one row per (plate, entry_ts) of canonical ticket rows by the merge preference."""
    rank = F.struct(
        F.when(F.col("exit_ts").isNotNull(), 0).otherwise(1).alias("r_open"),
        F.when(F.col("source") == "server", 0).otherwise(1).alias("r_source"),
        F.col("id").alias("r_id"),
        *[F.col(c) for c in CANONICAL_COLUMNS if c not in ("plate", "entry_ts")],
    )
    best = rows.groupBy("plate", "entry_ts").agg(F.min(rank).alias("b"))
    return best.select(*[F.col(f"b.{c}").alias(c) if c not in ("plate", "entry_ts") else F.col(c)
                         for c in CANONICAL_COLUMNS])


def assign_ticket_numbers(tickets: DataFrame, offline: DataFrame) -> DataFrame:
    """PKR (server) or OFF (local) + entry date yyyyMMdd + a daily sequence per source, at least 4 digits."""
    server = once_per_id(tickets.select("id", "entry_ts")).withColumn("source", F.lit("server"))
    local = local_tickets(offline).select("id", "entry_ts").withColumn("source", F.lit("local"))
    both = server.unionByName(local).withColumn("day", F.to_date("entry_ts"))
    ranked = rank_within(both, ["source", "day"], ["entry_ts", "id"], "seq")
    prefix = F.when(F.col("source") == "server", "PKR").otherwise("OFF")
    number = F.concat(prefix, F.date_format("entry_ts", "yyyyMMdd"), F.format_string("%04d", F.col("seq")))
    return ranked.select("source", "id", number.alias("ticket_number"))


# ----------------------------------------------------------------------------- entry feed

ENTRY_FIELDS = ["plate_number", "plat", "vehicle_type", "jenis", "entry_gate", "entry_method", "operator",
                "confidence_score", "weather_code", "weather_main", "weather_condition"]


def parse_entry_events(raw: DataFrame, site_offset_minutes: int = 0, copies: bool = False) -> DataFrame:
    """Validate and type every entry request, one row per event_id (or, with `copies`, per row); rejects carry a reason.

    Accepted: the payload is a JSON object whose plate (plate_number, else plat) is
    text that is not blank. Defaults: type CAR (MOTORCYCLE for the short plat/jenis
    form), gate MAIN, method AUTOMATIC.
    """
    r = raw.select("event_id", "ts", "payload")
    r = r if copies else once_per_id(r, "event_id")
    # The payload is parsed once into columns; the fields below read those columns.
    v = F.try_parse_json(F.col("payload"))
    r = r.select("event_id", "ts", text_fields(F.col("payload"), ENTRY_FIELDS, maps=("device_info",)).alias("__p"),
                 is_json_object(F.col("payload")).alias("__obj"),
                 F.coalesce(json_type(v, "plate_number"), F.lit("VOID")).alias("__pn_type"),
                 json_type(v, "plat").alias("__plat_type"))
    # The plate is plate_number unless that is absent or null, then plat; either way it must be a JSON string.
    from_number = F.col("__pn_type") != "VOID"
    r = r.withColumn("__plate_is_text", F.when(from_number, F.col("__pn_type")).otherwise(F.col("__plat_type")) == "STRING")
    r = r.withColumn("__raw_plate", F.coalesce(F.col("__p.plate_number"), F.col("__p.plat")))
    r = r.withColumn("__plate", vocab.strip(F.col("__raw_plate")))
    p = F.col("__p")
    obj = F.col("__obj")
    raw_plate = F.col("__raw_plate")
    plate = F.col("__plate")
    reason = (F.when(~obj, F.lit("payload is not a JSON object"))
              .when(raw_plate.isNull(), F.lit("missing plate"))
              .when(~F.coalesce(F.col("__plate_is_text"), F.lit(False)), F.lit("plate is not text"))
              .when(plate == "", F.lit("blank plate")))
    default_type = F.when(p["plate_number"].isNotNull(), F.lit("CAR")).otherwise(F.lit("MOTORCYCLE"))
    vtype = vocab.vehicle_type(F.coalesce(present(p["vehicle_type"]), present(p["jenis"]), default_type))
    ok = reason.isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return r.select(
        "event_id", "ts",
        keep(plate).alias("plate"),
        keep(vtype).alias("vehicle_type"),
        keep(F.coalesce(present(p["entry_gate"]), F.lit("MAIN"))).alias("entry_gate"),
        keep(F.coalesce(present(p["entry_method"]), F.lit("AUTOMATIC"))).alias("entry_method"),
        keep(vocab.strip(p["confidence_score"]).try_cast("double")).alias("confidence_score"),
        keep(parse_iso_time(p["device_info"]["timestamp"], site_offset_minutes)).alias("device_ts"),
        reason.alias("reject_reason"),
        keep(present(p["operator"])).alias("operator"),
    )


# Weather condition code ranges and their classes (inclusive bounds).
WEATHER_CLASSES = [(200, 299, "THUNDERSTORM"), (300, 399, "DRIZZLE"), (500, 599, "RAINY"), (600, 699, "SNOW"),
                   (700, 799, "FOG"), (800, 800, "CLEAR")]
WEATHER_ABOVE_CLEAR = "CLOUDY"


def weather_class(code: Column, main: Column, condition: Column) -> Column:
    """Class of an integer code; any other code the upper-cased main label; no code the condition text."""
    by_code = None
    for lo, hi, name in WEATHER_CLASSES:
        cond = code.between(lo, hi)
        by_code = F.when(cond, F.lit(name)) if by_code is None else by_code.when(cond, F.lit(name))
    by_code = by_code.when(code > 800, F.lit(WEATHER_ABOVE_CLEAR)).otherwise(F.upper(vocab.strip(main)))
    out = F.when(code.isNotNull(), by_code).otherwise(F.upper(vocab.strip(condition)))
    return F.when(out == "", F.lit(None).cast("string")).otherwise(out)


def classify_weather(raw: DataFrame) -> DataFrame:
    """Weather class per entry request that reports a weather code, main label or condition."""
    r = once_per_id(raw.select("event_id", "payload"), "event_id")
    pl = F.col("payload")
    r = r.filter(is_json_object(pl) & (has_key(pl, "weather_code") | has_key(pl, "weather_main")
                                       | has_key(pl, "weather_condition")))
    p = text_fields(pl, ["weather_code", "weather_main", "weather_condition"])
    # Only a JSON integer is a code; text or fractional values count as no code.
    is_int = json_type(F.try_parse_json(pl), "weather_code").isin(*INTEGER_TYPES)
    code = F.when(is_int, integer_code(p["weather_code"]))
    return r.select("event_id", code.alias("weather_code"),
                    weather_class(code, p["weather_main"], p["weather_condition"]).alias("weather_class"))


def vehicle_entry(raw: DataFrame, tickets: DataFrame) -> DataFrame:
    """Open tickets for accepted entry requests, with visit counts continued from the plate's history.

    visit_count = 1 + snapshot tickets with the same trimmed plate + earlier accepted
    requests (by ts, event_id) with that plate. History is reduced to one count per
    plate (partial aggregates); requests are ranked per plate with the two-level
    ranking so a hot plate is split by hour.
    """
    return entry_tickets(parse_entry_events(raw), tickets)


def entry_tickets(parsed: DataFrame, tickets: DataFrame) -> DataFrame:
    """`vehicle_entry` over entry requests already parsed by `parse_entry_events`."""
    accepted = parsed.filter(F.col("reject_reason").isNull())
    history = (once_per_id(tickets.select("id", "plate"))
               .groupBy(vocab.strip("plate").alias("plate")).agg(F.count(F.lit(1)).alias("__hist")))
    ranked = rank_within(accepted, ["plate"], ["ts", "event_id"], "__seq")
    j = ranked.join(history, "plate", "left")
    visits = (F.coalesce(F.col("__hist"), F.lit(0)) + F.col("__seq")).cast("int")
    return j.select(
        F.col("event_id").alias("id"), "plate", F.col("ts").alias("entry_ts"), "vehicle_type", "entry_gate",
        "entry_method", "operator", F.lit("ACTIVE").alias("status"), visits.alias("visit_count"),
        (visits > 1).alias("is_regular"))


def as_ticket_rows(new_tickets: DataFrame) -> DataFrame:
    """New open tickets in the full server ticket schema (absent columns as typed NULLs)."""
    spark = new_tickets.sparkSession
    target = spark.createDataFrame([], SCHEMAS["gate_tickets"]).schema
    cols = []
    for f in target.fields:
        if f.name in new_tickets.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "created_at":
            cols.append(F.col("entry_ts").alias("created_at"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return new_tickets.select(*cols)


# ----------------------------------------------------------------------------- exit feed

EXIT_FIELDS = ["ticketNumber", "ticket_number", "ticket_id", "plat_no", "tiket", "plat"]


def parse_exit_requests(raw: DataFrame, copies: bool = False) -> DataFrame:
    """Unify the exit request forms into session_id, ticket_id, lookup_plate and verify_plate.

    {ticketNumber}: a desk session id. {ticket_id, plat_no?} and {tiket, plat?}: a ticket
    id (digits) with an optional plate to verify. {ticket_number} or {plat_no}: a plate
    to look up. Blank plates are NULL. A request without any usable key is rejected.
    One row per event_id, or, with `copies`, per row.
    """
    r = raw.select("event_id", "ts", "payload")
    r = r if copies else once_per_id(r, "event_id")
    pl = F.col("payload")
    # The payload is parsed once into columns; the keys below read those columns.
    r = r.select("event_id", "ts", text_fields(pl, EXIT_FIELDS).alias("__p"), is_json_object(pl).alias("__obj"),
                 (has_key(pl, "ticket_id") | has_key(pl, "tiket")).alias("__id_key"))
    p = F.col("__p")
    obj = F.col("__obj")
    id_key = F.col("__id_key")
    session_id = whole_number(p["ticketNumber"])
    ticket_id = F.coalesce(whole_number(p["ticket_id"]), whole_number(p["tiket"]))
    lookup = F.coalesce(present(vocab.strip(p["ticket_number"])),
                        F.when(~id_key, present(vocab.strip(p["plat_no"]))))
    verify = F.when(id_key, F.coalesce(present(vocab.strip(p["plat_no"])), present(vocab.strip(p["plat"]))))
    usable = obj & (session_id.isNotNull() | ticket_id.isNotNull() | lookup.isNotNull())
    reason = (F.when(~obj, F.lit("payload is not a JSON object"))
              .when(~usable, F.lit("no usable ticket, session or plate key")))

    def keep(c: Column) -> Column:
        return F.when(usable, c)

    return r.select("event_id", "ts", keep(session_id).alias("session_id"), keep(ticket_id).alias("ticket_id"),
                    keep(lookup).alias("lookup_plate"), keep(verify).alias("verify_plate"), reason.alias("reject_reason"))


# ----------------------------------------------------------------------------- jobs over a data root

def run_normalize_offline_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    rows = normalize_offline_tickets(Tables(spark, root).offline_tickets)
    base = snapshots.new_location(spark, "offline_tickets_normalized", out)
    written = snapshots.write_and_reload(rows, base + "/all")
    snapshots.write_parquet(written.filter(F.col("reject_reason").isNotNull()), base + "/rejected")
    return written


def run_merge_offline_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    merged = merge_offline_tickets(t.gate_tickets, t.offline_tickets)
    return snapshots.write_and_reload(merged, snapshots.new_location(spark, "merged_tickets", out))


def run_assign_ticket_numbers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assign_ticket_numbers(t.gate_tickets, t.offline_tickets)


def run_parse_entry_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    parsed = parse_entry_events(Tables(spark, root).entry_requests).drop("operator")
    base = snapshots.new_location(spark, "entry_events", out)
    written = snapshots.write_and_reload(parsed, base + "/all")
    snapshots.write_parquet(written.filter(F.col("reject_reason").isNull()), base + "/accepted")
    snapshots.write_parquet(written.filter(F.col("reject_reason").isNotNull()), base + "/rejected")
    return written


def run_parse_exit_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    parsed = parse_exit_requests(Tables(spark, root).exit_requests)
    base = snapshots.new_location(spark, "exit_requests_parsed", out)
    written = snapshots.write_and_reload(parsed, base + "/all")
    snapshots.write_parquet(written.filter(F.col("reject_reason").isNull()), base + "/accepted")
    snapshots.write_parquet(written.filter(F.col("reject_reason").isNotNull()), base + "/rejected")
    return written


def run_classify_weather(spark: SparkSession, root: str) -> DataFrame:
    return classify_weather(Tables(spark, root).entry_requests)


def run_vehicle_entry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Open tickets for the entry feed; the new ticket snapshot is the old table plus the new rows.

    The snapshot is recorded as a listing of two locations (the ticket table as it was, and the new
    rows in the full ticket schema), so appending costs the new rows only; `read_listing` reads it.
    """
    t = Tables(spark, root)
    raw, tickets = t.entry_requests, t.gate_tickets
    base = snapshots.new_location(spark, "vehicle_entry", out)
    parsed = snapshots.write_and_reload(parse_entry_events(raw), base + "/parsed")
    snapshots.write_parquet(parsed.filter(F.col("reject_reason").isNotNull()), base + "/quarantine")
    new = snapshots.write_and_reload(entry_tickets(parsed, tickets), base + "/new_tickets")
    snapshots.write_parquet(as_ticket_rows(new), base + "/new_ticket_rows")
    snapshots.write_listing(spark, base + "/tickets", [table_path(root, "gate_tickets"), base + "/new_ticket_rows"])
    return new
