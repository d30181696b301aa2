"""The rebuilt ticket table equals a one-by-one replay of the feeds, merged and numbered in plain Python."""

import os
from collections import defaultdict

from parkflow.operators import ingest
from parkflow.plans import ticket_rebuild
from parkflow.sources.tables import Tables

from .test_streaming import _brute_lifecycle


def test_rebuild_equals_a_replay(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    got = ticket_rebuild.run_ticket_table_rebuild(spark, root)
    rows = {(r.source, r.id): r for r in got.collect()}
    assert len(rows) == got.count()

    times = {r.event_id: r.ts for r in t.exit_requests.select("event_id", "ts").collect()}
    closed = {ticket: (times[event], fee) for event, (ticket, outcome, fee) in _brute_lifecycle(t).items() if outcome == "OK"}
    tickets = {r.id: r.asDict() for r in ingest.server_canonical(t.gate_tickets).collect()}
    for r in ingest.parse_entry_events(t.entry_requests).filter("reject_reason IS NULL").collect():
        tickets[r.event_id] = {"source": "server", "id": r.event_id, "plate": r.plate, "entry_ts": r.ts, "exit_ts": None, "vehicle_type": r.vehicle_type,
                               "status": None, "fee": None, "entry_gate": r.entry_gate, "operator": r.operator}
    for ticket, (ts, fee) in closed.items():
        tickets[ticket] |= {"exit_ts": ts, "fee": fee}
    stays = defaultdict(list)
    for r in [*tickets.values(), *(x.asDict() for x in ingest.local_tickets(t.offline_tickets).collect())]:
        stays[r["plate"], r["entry_ts"]].append(r)
    best = [min(s, key=lambda r: (r["exit_ts"] is None, r["source"] != "server", r["id"])) for s in stays.values()]
    entries = defaultdict(list)
    for r in best:
        entries[r["plate"]].append(r["entry_ts"])
    assert rows.keys() == {(r["source"], r["id"]) for r in best}
    for r in best:
        row, visits = rows[r["source"], r["id"]], 1 + sum(x < r["entry_ts"] for x in entries[r["plate"]])
        assert (row.exit_ts, row.fee, row.vehicle_type, row.operator, row.visit_count, row.is_regular) == (
            r["exit_ts"], r["fee"], r["vehicle_type"], r["operator"], visits, visits > 1)
        assert r["id"] not in closed or r["source"] != "server" or row.status == "COMPLETED"
