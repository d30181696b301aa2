"""The daily ticket page as one job, over the merged server and local ticket table.

The merged table (each stay once, canonical vocabulary) is written first and read
back, so the four sections scan one de-duplicated snapshot instead of re-running the
merge, and a lost executor recomputes from those files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, tickets
from ..sources import snapshots
from ..sources.tables import Tables
from .manifest import write_sections


def daily_session_report(spark: SparkSession, ticket_table: DataFrame, offline: DataFrame, base: str,
                         day: dt.date | str = "2025-03-24") -> DataFrame:
    merged = snapshots.write_and_reload(ingest.merge_offline_tickets(ticket_table, offline), base + "/merged_tickets")
    # Ids are unique only within a source: local ids are folded into the negative range while the
    # per-id operators run, and unfolded in the listings.
    keyed = merged.withColumn("id", F.when(F.col("source") == "local", -F.col("id") - 1).otherwise(F.col("id")))
    sections = {
        "summary": tickets.daily_ticket_summary(keyed, day),
        "hourly_cohorts": tickets.hourly_entry_cohorts(keyed, day),
        "vehicles_inside": _unfold(tickets.active_tickets(keyed, "exit")),
        "completed": _unfold(tickets.completed_tickets(keyed, day, "entry")),
    }
    return write_sections(spark, base, sections)


def _unfold(df: DataFrame) -> DataFrame:
    local = F.col("id") < 0
    return df.select(F.when(local, "local").otherwise("server").alias("source"),
                     F.when(local, -F.col("id") - 1).otherwise(F.col("id")).alias("id"),
                     *[c for c in df.columns if c != "id"])


def run_daily_session_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return daily_session_report(spark, t.gate_tickets, t.offline_tickets, snapshots.new_location(spark, "daily_page", out))
