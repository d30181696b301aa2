"""Windowed traffic over the ticket table read as a stream.

Each ticket is counted once per id (streaming de-duplication), then turned into its
entry and, once it has left, its exit event. Counts are windowed aggregates in
update mode: every micro-batch emits the windows it changed, so a late ticket
updates its old window instead of being dropped, and no window waits for a
watermark that the end of the input would never move.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..sources import snapshots
from .common import BATCH, latest_per_key, read_stream, run_available, tagged_writer


def ticket_events(tickets: DataFrame) -> DataFrame:
    """(ts, is_entry, is_exit, fee) rows: one per entry and one per exit of each ticket, counted once per id."""
    t = tickets.select("id", "entry_ts", "exit_ts", "fee").dropDuplicates(["id"])
    ev = t.select(F.inline(F.array(
        F.struct(F.col("entry_ts").alias("ts"), F.lit(1).alias("e"), F.lit(0).alias("x"),
                 F.lit(None).cast("decimal(10,2)").alias("fee")),
        F.struct(F.col("exit_ts").alias("ts"), F.lit(0).alias("e"), F.lit(1).alias("x"), F.col("fee").alias("fee")))))
    return ev.filter(F.col("ts").isNotNull())


def windowed_traffic(tickets: DataFrame, width: str = "1 hour", slide: str | None = None,
                     with_revenue: bool = True) -> DataFrame:
    w = F.window("ts", width, slide) if slide else F.window("ts", width)
    aggs = [F.sum("e").cast("long").alias("entries"), F.sum("x").cast("long").alias("exits")]
    if with_revenue:
        aggs.append(F.coalesce(F.sum(F.when(F.col("x") == 1, F.coalesce(F.col("fee"), F.lit(0)))), F.lit(0))
                    .cast("decimal(20,2)").alias("revenue"))
    g = ticket_events(tickets).groupBy(w.alias("w")).agg(*aggs)
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[a for a in ("entries", "exits", "revenue") if a != "revenue" or with_revenue])


def _run(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    write = tagged_writer({"windows": lambda b: b}, base)
    run_available(stream, write, posixpath.join(base, "_checkpoint"), mode="update")
    schema = stream.schema.add(StructField(BATCH, LongType()))
    out = latest_per_key(spark.read.schema(schema).parquet(posixpath.join(base, "windows")), ["window_start"])
    return out.filter((F.col("entries") > 0) | (F.col("exits") > 0))


def stream_traffic(spark: SparkSession, tickets_stream: DataFrame, base: str, width: str = "1 hour") -> DataFrame:
    """Entries, exits and exit revenue per tumbling window of `width`."""
    return _run(spark, windowed_traffic(tickets_stream, width), base)


def stream_last_hour(spark: SparkSession, tickets_stream: DataFrame, base: str, slide: str = "5 minutes") -> DataFrame:
    """Entries and exits in every trailing hour ending at a `slide` boundary (1 h windows sliding by `slide`)."""
    return _run(spark, windowed_traffic(tickets_stream, "1 hour", slide, with_revenue=False), base)


def run_stream_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = snapshots.new_location(spark, "stream_traffic", out)
    return stream_traffic(spark, read_stream(spark, root, "gate_tickets"), base)


def run_stream_last_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = snapshots.new_location(spark, "stream_last_hour", out)
    return stream_last_hour(spark, read_stream(spark, root, "gate_tickets"), base)
