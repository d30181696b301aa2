"""Overstay alerts: vehicles that entered and sent no exit request within the threshold.

Both feeds are read as one stream (a tagged union, so one checkpoint covers both).
Each micro-batch lands its parsed entries and exits, tagged with the batch id. An
entry is matched by an exit naming its ticket id, or its plate (white space and case
ignored), at a time in [entry ts, entry ts + threshold]. When the input is drained,
every landed entry is judged against every landed exit: entries close to the end of
the feeds are reported when no match exists in the data, which a watermark alone
could never decide.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.time import MICROS_PER_HOUR, micros_between
from ..operators.ingest import parse_entry_events, parse_exit_requests
from ..operators.ranking import next_at_or_after
from ..sources import snapshots
from ..sources.tables import once_per_id
from .common import BATCH, read_stream, run_available, tagged_writer


def tagged_feeds(entries: DataFrame, exits: DataFrame) -> DataFrame:
    """The entry and exit feeds as one stream of (kind, event_id, ts, payload)."""
    return (entries.select(F.lit("entry").alias("kind"), "event_id", "ts", "payload")
            .unionByName(exits.select(F.lit("exit").alias("kind"), "event_id", "ts", "payload")))


def _entries(batch: DataFrame) -> DataFrame:
    raw = batch.filter(F.col("kind") == "entry").select("event_id", "ts", "payload")
    return (parse_entry_events(raw).filter(F.col("reject_reason").isNull())
            .select("event_id", "ts", "plate", vocab.plate_key("plate").alias("plate_key")))


def _exits(batch: DataFrame) -> DataFrame:
    raw = batch.filter(F.col("kind") == "exit").select("event_id", "ts", "payload")
    return (parse_exit_requests(raw).filter(F.col("reject_reason").isNull())
            .select("event_id", "ts", "ticket_id", vocab.plate_key("lookup_plate").alias("plate_key")))


def overstays(entries: DataFrame, exits: DataFrame, threshold_hours: float = 4) -> DataFrame:
    """Entries (once per event_id) with no matching exit within the threshold: (id, plate, entry_ts)."""
    e = once_per_id(entries, "event_id")
    x = once_per_id(exits, "event_id")
    limit = int(threshold_hours * MICROS_PER_HOUR)
    in_window = (F.col("x_ts") >= F.col("ts")) & (micros_between("ts", "x_ts") <= limit)
    by_id = (e.join(x.select(F.col("ticket_id").alias("event_id"), F.col("ts").alias("x_ts")), "event_id")
             .filter(in_window).select("event_id").distinct())
    by_plate = next_at_or_after(e.filter(F.col("plate_key") != ""), x.filter(F.col("plate_key").isNotNull()),
                                ["plate_key"], "ts", "ts", "x_ts")
    by_plate = by_plate.filter(F.col("x_ts").isNotNull() & in_window).select("event_id")
    matched = by_id.unionByName(by_plate)
    return (e.join(matched, "event_id", "left_anti")
            .select(F.col("event_id").alias("id"), "plate", F.col("ts").alias("entry_ts")))


def stream_overstays(spark: SparkSession, entries_stream: DataFrame, exits_stream: DataFrame, base: str,
                     threshold_hours: float = 4) -> DataFrame:
    """Run both feeds to the end of the available input, then judge every entry."""
    write = tagged_writer({"entries": _entries, "exits": _exits}, base)
    run_available(tagged_feeds(entries_stream, exits_stream), write, posixpath.join(base, "_checkpoint"))
    e = spark.read.parquet(posixpath.join(base, "entries")).drop(BATCH)
    x = spark.read.parquet(posixpath.join(base, "exits")).drop(BATCH)
    return snapshots.write_and_reload(overstays(e, x, threshold_hours), posixpath.join(base, "alerts", uuid.uuid4().hex))


def run_stream_overstays(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = snapshots.new_location(spark, "stream_overstays", out)
    return stream_overstays(spark, read_stream(spark, root, "entry_requests"), read_stream(spark, root, "exit_requests"),
                            base)
