"""Exit handling: resolving exit requests to tickets, closing and pricing them, and read-only quotes.

Requests are applied as a set, with the outcome each would get if processed one by
one in (ts, event_id) order:

* id requests first: per ticket, the earliest request whose plate check passes closes
  it (OK); earlier ones fail the plate check (INVALID_PLATE); later ones find it used
  (TICKET_USED). A grouped minimum per ticket decides this without ordering the feed.
* then plate requests: a plate's n-th request takes the plate's n-th newest ticket
  still open, an equi-join on (plate key, n) of two per-plate rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels, tariffs, vocab
from ..functions.time import hours_rounded_2, micros_between
from ..sources import snapshots
from ..sources.tables import Tables, once_per_id
from .ingest import parse_exit_requests
from .ranking import rank_within

NOT_FOUND, USED, INVALID_PLATE, OK = "TICKET_NOT_FOUND", "TICKET_USED", "INVALID_PLATE", "OK"


def _ticket_requests(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()
                         & (F.col("ticket_id").isNotNull() | F.col("lookup_plate").isNotNull()))


def match_exits(parsed: DataFrame, tickets: DataFrame) -> DataFrame:
    """Outcome and matched ticket of every ticket or plate exit request (see the module docstring)."""
    reqs = _ticket_requests(parsed).select("event_id", "ts", "ticket_id", "lookup_plate", "verify_plate")
    t = once_per_id(tickets.select("id", "plate", "entry_ts", "exit_ts"))

    by_id = reqs.filter(F.col("ticket_id").isNotNull()).join(
        t.select(F.col("id").alias("ticket_id"), F.col("plate").alias("t_plate"), F.col("exit_ts").alias("t_exit"),
                 F.lit(True).alias("found")), "ticket_id", "left")
    plate_ok = F.col("verify_plate").isNull() | (vocab.plate_key("verify_plate") == vocab.plate_key("t_plate"))
    by_id = by_id.withColumn("__ok", F.coalesce(F.col("found"), F.lit(False)) & F.col("t_exit").isNull() & plate_ok)
    closer = (by_id.filter("__ok").groupBy("ticket_id")
              .agg(F.min(F.struct("ts", "event_id")).alias("__closer")))
    by_id = by_id.join(closer, "ticket_id", "left")
    me = F.struct("ts", "event_id")
    outcome = (F.when(F.col("found").isNull(), F.lit(NOT_FOUND))
               .when(F.col("t_exit").isNotNull(), F.lit(USED))
               .when(F.col("__closer").isNotNull() & (me > F.col("__closer")), F.lit(USED))
               .when(F.col("__closer").isNotNull() & (me == F.col("__closer")), F.lit(OK))
               .otherwise(F.lit(INVALID_PLATE)))
    id_out = by_id.select("event_id", F.when(F.col("found"), F.col("ticket_id")).alias("ticket_id"),
                          outcome.alias("outcome"))

    closed_by_id = id_out.filter(F.col("outcome") == OK).select(F.col("ticket_id").alias("id"))
    still_open = (t.filter(F.col("exit_ts").isNull()).join(closed_by_id, "id", "left_anti")
                  .withColumn("plate_key", vocab.plate_key("plate")).filter(F.col("plate_key") != ""))
    open_ranked = rank_within(still_open.select("id", "plate_key", "entry_ts"), ["plate_key"], ["entry_ts", "id"], "n",
                              descending=True)
    by_plate = (reqs.filter(F.col("ticket_id").isNull())
                .withColumn("plate_key", vocab.plate_key("lookup_plate")).select("event_id", "ts", "plate_key"))
    req_ranked = rank_within(by_plate, ["plate_key"], ["ts", "event_id"], "n")
    plate_out = req_ranked.join(open_ranked.select("plate_key", "n", F.col("id").alias("ticket_id")),
                                ["plate_key", "n"], "left")
    plate_out = plate_out.select("event_id", "ticket_id",
                                 F.when(F.col("ticket_id").isNotNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND))
                                 .alias("outcome"))
    return id_out.unionByName(plate_out)


def vehicle_exit(parsed: DataFrame, tickets: DataFrame, tariff: str = "tiered") -> DataFrame:
    """Tickets closed by OK matches: exit time, hours (2 places, ties to even), fee, COMPLETED.

    `tariff` is 'tiered', or 'prorata' for the hourly rate of the vehicle's type to the whole rupiah.
    """
    if tariff not in ("tiered", "prorata"):
        raise ValueError(f"unknown tariff {tariff!r}")
    matches = match_exits(parsed, tickets).filter(F.col("outcome") == OK)
    closing = matches.join(parsed.select("event_id", "ts"), "event_id").select(F.col("ticket_id").alias("id"), "ts")
    t = once_per_id(tickets.select("id", "plate", "entry_ts", "exit_gate", "vehicle_type"))
    j = closing.join(t, "id")
    d = micros_between("entry_ts", "ts")
    fee = tariffs.tiered(d) if tariff == "tiered" else tariffs.prorata_whole(d, tariffs.hourly_rate(vocab.vehicle_type("vehicle_type")))
    return j.select("id", "plate", "entry_ts", F.col("ts").alias("exit_ts"), hours_rounded_2(d).alias("hours"),
                    fee.alias("fee"), F.lit("COMPLETED").alias("status"),
                    vocab.with_fallback("exit_gate", "MAIN").alias("exit_gate"))


def close_tickets(tickets: DataFrame, closed: DataFrame) -> DataFrame:
    """The ticket table with `closed` rows applied (exit time, fee, status, exit gate)."""
    upd = closed.select("id", F.col("exit_ts").alias("__exit"), F.col("fee").alias("__fee"),
                        F.col("status").alias("__status"), F.col("exit_gate").alias("__gate"))
    return snapshots.apply_updates(tickets, upd, "id", {"exit_ts": F.col("__exit"), "fee": F.col("__fee"),
                                                        "status": F.col("__status"), "exit_gate": F.col("__gate")})


def check_tickets(parsed: DataFrame, tickets: DataFrame) -> DataFrame:
    """Read-only quote per exit request, each judged alone: outcome, entry, duration, estimated fee, flags."""
    reqs = _ticket_requests(parsed).select("event_id", "ts", "ticket_id", "lookup_plate", "verify_plate")
    t = once_per_id(tickets.select("id", "plate", "entry_ts", "exit_ts"))
    # The newest open ticket per plate key, from the same de-duplicated tickets (one shuffle of the table).
    newest = (t.filter(F.col("exit_ts").isNull()).withColumn("plate_key", vocab.plate_key("plate"))
              .filter(F.col("plate_key") != "").groupBy("plate_key")
              .agg(F.max(F.struct("entry_ts", "id")).alias("m"))
              .select("plate_key", F.col("m.id").alias("__by_plate")))
    r = reqs.withColumn("plate_key", vocab.plate_key("lookup_plate")).join(newest, "plate_key", "left")
    r = r.withColumn("__tid", F.when(F.col("ticket_id").isNotNull(), F.col("ticket_id")).otherwise(F.col("__by_plate")))
    j = r.join(t.select(F.col("id").alias("__tid"), F.col("plate").alias("t_plate"), "entry_ts", "exit_ts",
                        F.lit(True).alias("found")), "__tid", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    bad_plate = F.col("verify_plate").isNotNull() & (vocab.plate_key("verify_plate") != vocab.plate_key("t_plate"))
    outcome = (F.when(~found, F.lit(NOT_FOUND)).when(F.col("exit_ts").isNotNull(), F.lit(USED))
               .when(bad_plate, F.lit(INVALID_PLATE)).otherwise(F.lit(OK)))
    d = micros_between("entry_ts", "ts")
    return j.select(
        "event_id", F.when(found, F.col("__tid")).alias("ticket_id"), outcome.alias("outcome"),
        F.when(found, F.col("entry_ts")).alias("entry_ts"),
        F.when(found, labels.jam_menit(d)).alias("duration"),
        F.when(found, tariffs.incremental(d)).alias("estimated_fee"),
        (found & F.col("exit_ts").isNull()).alias("is_parked"),
        (found & F.col("exit_ts").isNotNull()).alias("is_paid"),
        (outcome == OK).alias("is_valid"),
    )


def parsed_requests(spark: SparkSession, t: Tables, out: str | None, name: str) -> DataFrame:
    """The exit feed parsed once and written, so the several joins below read the parsed rows."""
    return snapshots.write_and_reload(parse_exit_requests(t.exit_requests), snapshots.new_location(spark, name, out))


def run_match_exits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return match_exits(parsed_requests(spark, t, out, "exit_requests_parsed"), t.gate_tickets)


def run_check_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return check_tickets(parsed_requests(spark, t, out, "exit_requests_parsed"), t.gate_tickets)


def run_vehicle_exit_prorata(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_vehicle_exit(spark, root, out, "prorata")


def run_vehicle_exit(spark: SparkSession, root: str, out: str | None = None, tariff: str = "tiered") -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "vehicle_exit", out)
    parsed = snapshots.write_and_reload(parse_exit_requests(t.exit_requests), base + "/requests")
    snapshots.write_parquet(parsed.filter(F.col("reject_reason").isNotNull()), base + "/quarantine")
    snapshots.write_parquet(match_exits(parsed, t.gate_tickets), base + "/outcomes")
    closed = snapshots.write_and_reload(vehicle_exit(parsed, t.gate_tickets, tariff), base + "/closed")
    snapshots.write_parquet(close_tickets(t.gate_tickets, closed), base + "/tickets")
    return closed
