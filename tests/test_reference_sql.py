"""Every query with reference SQL gives the same rows in Spark as the SQL gives in DuckDB."""

import os

import pytest

from parkflow.operators import exits, ingest, occupancy, sessions, shifts, tickets
from parkflow.operators.reference import reference_sql, reference_sql_names
from parkflow.sources.tables import Tables

from .compare import assert_same_rows, duckdb_rows

JOBS = {}
for module in (tickets, sessions, occupancy, shifts, ingest, exits):
    for attr in dir(module):
        if attr.startswith("run_"):
            JOBS.setdefault(attr[4:], getattr(module, attr))


# Reference SQL of non-default parameters: the operator call each file states.
VARIANTS = {
    "completed_tickets_by_exit_day": lambda s, r: tickets.completed_tickets(Tables(s, r).gate_tickets, "2025-03-23", "exit"),
    "completed_tickets_by_capture_day": lambda s, r: tickets.completed_tickets(Tables(s, r).gate_tickets, "2025-03-23",
                                                                               "capture"),
    "active_tickets_by_status": lambda s, r: tickets.active_tickets(Tables(s, r).gate_tickets, "status"),
    "active_tickets_by_status_and_exit": lambda s, r: tickets.active_tickets(Tables(s, r).gate_tickets, "both"),
    "revenue_report_today": lambda s, r: tickets.revenue_report(Tables(s, r).gate_tickets, period="today"),
    "revenue_report_month": lambda s, r: tickets.revenue_report(Tables(s, r).gate_tickets, period="month"),
    "monthly_report_by_day": lambda s, r: sessions.monthly_report(Tables(s, r).parking_sessions, Tables(s, r).vehicles,
                                                                  by="day"),
    "monthly_report_total": lambda s, r: sessions.monthly_report(Tables(s, r).parking_sessions, Tables(s, r).vehicles,
                                                                 by="total"),
    "accrued_fees_whole_rupiah": lambda s, r: tickets.accrued_fees(Tables(s, r).gate_tickets, tariff="backup"),
    "label_stays_web": lambda s, r: tickets.label_stays(Tables(s, r).gate_tickets, "web"),
    "label_stays_report": lambda s, r: tickets.label_stays(Tables(s, r).gate_tickets, "report"),
    "search_tickets_all_over_four_hours": lambda s, r: tickets.search_tickets(Tables(s, r).gate_tickets, state="all",
                                                                              band="4+"),
}
JOBS.update(VARIANTS)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = JOBS[name](spark, root)
    cols, rows = duckdb_rows(root, reference_sql(name))
    assert_same_rows(df.columns, df.collect(), cols, rows)
