"""Continuous ingest of the entry feed into the ticket table.

The feed is parsed with the same expressions as the batch parser. Replays are
dropped by event id with streaming de-duplication state (kept for every id, so a
replay is caught however late it comes). Accepted rows become open tickets, rejects
go to their own output; both survive restarts through the checkpoint.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..operators.ingest import parse_entry_events
from ..sources import snapshots
from .common import BATCH, latest_per_key, read_stream, run_available, tagged_writer

TICKET_COLUMNS = ["id", "plate", "entry_ts", "vehicle_type", "entry_gate", "entry_method", "status"]


def accepted_tickets(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).select(
        F.col("event_id").alias("id"), "plate", F.col("ts").alias("entry_ts"), "vehicle_type", "entry_gate",
        "entry_method", F.lit("ACTIVE").alias("status"))


def rejected_requests(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull()).select("event_id", "ts", "reject_reason")


def stream_entries(spark: SparkSession, raw_stream: DataFrame, base: str) -> DataFrame:
    """Run the entry stream to the end of the available input; return the ticket table written so far."""
    parsed = parse_entry_events(raw_stream)
    write = tagged_writer({"tickets": accepted_tickets, "rejects": rejected_requests}, base)
    run_available(parsed, write, posixpath.join(base, "_checkpoint"))
    schema = accepted_tickets(parsed).schema.add(StructField(BATCH, LongType()))
    return latest_per_key(spark.read.schema(schema).parquet(posixpath.join(base, "tickets")), ["id"])


def run_stream_entries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = snapshots.new_location(spark, "stream_entries", out)
    return stream_entries(spark, read_stream(spark, root, "entry_requests"), base)
