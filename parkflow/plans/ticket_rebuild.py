"""Bringing the ticket table up to date after an outage, in one run.

Entries and exits from the feeds are applied to the server's tickets in time order, the tickets that gates
kept locally are merged in, and visits are numbered anew. Rows that can't be used are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import CANONICAL_COLUMNS, local_tickets, merge_canonical, normalize_offline_tickets, parse_entry_events, parse_exit_requests, server_canonical
from ..operators.ranking import rank_within
from ..sources import snapshots
from ..sources.tables import Tables, once_per_id
from ..streaming.common import read_stream
from ..streaming.lifecycle import settle_exits

SERVER_COLUMNS = [c for c in CANONICAL_COLUMNS if c != "source"]


def apply_feeds(tickets: DataFrame, entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Server tickets with an open ticket for each accepted entry, and closed where an exit's outcome is OK.

    `entries` are parsed entry requests; `outcomes` has outcome, ticket_id, ts and fee.
    """
    old = once_per_id(tickets.select(SERVER_COLUMNS))
    new = entries.filter(F.col("reject_reason").isNull()).select(
        F.col("event_id").alias("id"), "plate", F.col("ts").alias("entry_ts"), "vehicle_type", F.lit("ACTIVE").alias("status"), "entry_gate", "operator")
    closed = outcomes.filter(F.col("outcome") == "OK").select(F.col("ticket_id").alias("id"), F.col("ts").alias("closed_ts"), F.col("fee").alias("closed_fee"))
    return snapshots.apply_updates(old.unionByName(new, allowMissingColumns=True), closed, "id",
                                   {"exit_ts": F.col("closed_ts"), "fee": F.col("closed_fee"), "status": "COMPLETED"})


def number_visits(tickets: DataFrame) -> DataFrame:
    """`tickets` (one per plate and entry_ts) with visit_count, the plate's stays up to this one, and is_regular, from the second on."""
    ranked = rank_within(tickets, ["plate"], ["entry_ts"], "visit")
    return ranked.select(*tickets.columns, F.col("visit").cast("int").alias("visit_count"), (F.col("visit") > 1).alias("is_regular"))


def unusable_rows(entries: DataFrame, exits: DataFrame, local: DataFrame) -> DataFrame:
    """Rejected rows of the parsed feeds and the normalised local tickets: origin, id and reason."""
    rejected = lambda df, origin, key: df.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(origin).alias("origin"), F.col(key).alias("id"), F.col("reject_reason").alias("reason"))
    return rejected(entries, "entry_requests", "event_id").unionByName(rejected(exits, "exit_requests", "event_id")).unionByName(
        rejected(local, "offline_tickets", "id"))


def run_ticket_table_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, base = Tables(spark, root), snapshots.new_location(spark, "ticket_table_rebuild", out)
    outcomes = settle_exits(spark, *(read_stream(spark, root, name) for name in ("gate_tickets", "entry_requests", "exit_requests")), base + "/exits")
    entries = snapshots.write_and_reload(parse_entry_events(t.entry_requests), base + "/entries")
    snapshots.write_parquet(unusable_rows(entries, parse_exit_requests(t.exit_requests), normalize_offline_tickets(t.offline_tickets)), base + "/quarantine")
    server = server_canonical(apply_feeds(t.gate_tickets, entries, outcomes))
    merged = snapshots.write_and_reload(merge_canonical(server.unionByName(local_tickets(t.offline_tickets).select(*CANONICAL_COLUMNS))), base + "/merged")
    return snapshots.write_and_reload(number_visits(merged), base + "/tickets")
