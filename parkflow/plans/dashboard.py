"""The dashboard refresh as one job: headline numbers, hourly traffic, recent activity, type mix, revenue trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import occupancy, sessions
from ..operators.tickets import AS_OF
from ..sources import snapshots
from ..sources.tables import Tables
from .manifest import write_sections


def dashboard_refresh(spark: SparkSession, t: Tables, base: str, as_of=AS_OF) -> DataFrame:
    s = t.parking_sessions
    sections = {
        "kpis": sessions.dashboard_kpis(s, t.parking_spots, as_of),
        "hourly_traffic": sessions.hourly_traffic(s, as_of),
        "recent_activity": sessions.recent_activity(s, t.vehicles, t.operators),
        "type_mix": occupancy.vehicle_type_distribution(t.vehicles),
        "revenue_trend": sessions.revenue_by_day(s, as_of, days=7),
    }
    return write_sections(spark, base, sections)


def run_dashboard_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return dashboard_refresh(spark, Tables(spark, root), snapshots.new_location(spark, "dashboard", out))
