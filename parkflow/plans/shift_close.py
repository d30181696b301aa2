"""Close-of-shift reporting as one job: totals, source split, hourly activity, duration bands and exports.

Server tickets are de-duplicated once and written, and the readable local tickets
are normalised once and written; both shift-total sections read those snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import shifts
from ..operators.tickets import AS_OF
from ..sources import snapshots
from ..sources.tables import Tables, once_per_id
from .manifest import write_sections


def shift_close_report(spark: SparkSession, t: Tables, base: str, as_of=AS_OF) -> DataFrame:
    server = snapshots.write_and_reload(once_per_id(t.gate_tickets.select("id", "entry_ts", "exit_ts", "fee")),
                                        base + "/server_tickets")
    offline = snapshots.write_and_reload(t.offline_tickets, base + "/offline_tickets")
    sh = t.shifts
    sections = {
        "totals": shifts.shift_totals(sh, server, as_of),
        "source_split": shifts.shift_source_totals(sh, server, offline, as_of),
        "hourly_activity": shifts.shift_hourly_activity(sh, t.parking_sessions),
        "duration_bands": shifts.revenue_by_duration_band(sh, t.parking_sessions),
        "export_summary": shifts.shift_report_summary(sh, t.operators),
        "export_detail": shifts.shift_report_detail(t.parking_sessions, t.vehicles, t.parking_spots),
    }
    return write_sections(spark, base, sections)


def run_shift_close_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return shift_close_report(spark, Tables(spark, root), snapshots.new_location(spark, "shift_close", out))
