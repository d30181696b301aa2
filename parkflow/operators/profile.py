"""Load checks: row count and first and last time of each fact and feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.parsing import parse_iso_time
from ..sources.tables import Tables

# Table and the time column its profile spans.
PROFILED = [("gate_tickets", "entry_ts"), ("parking_sessions", "entry_ts"), ("shifts", "start_ts"),
            ("entry_requests", "ts"), ("exit_requests", "ts"), ("desk_requests", "ts"), ("offline_tickets", "DateMasuk")]


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: physical rows (repeats included) and the min and max of its time column.

    The local dialect's text entry times are parsed as the normaliser parses them;
    unreadable values are ignored.
    """
    parts = []
    for name, col in PROFILED:
        df = tables[name]
        ts = parse_iso_time(F.col(col)) if name == "offline_tickets" else F.col(col)
        parts.append(df.select(ts.alias("t")).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.min("t").alias("first_ts"), F.max("t").alias("last_ts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return table_profile({name: t[name] for name, _ in PROFILED})
