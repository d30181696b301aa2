"""Sinks are written and read back: notification lines, the shift report files and the ticket copy."""

import glob
import json
import os

from parkflow.operators import sessions, shifts, tickets
from parkflow.sources.tables import SCHEMAS, Tables


def test_notification_lines_read_back(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    path = str(tmp_path / "notifications")
    rows = sessions.notification_events(t.parking_sessions, t.vehicles, t.parking_spots, path)
    lines = [json.loads(x.value) for x in spark.read.text(path + "/messages").collect()]
    assert len(lines) == rows.count()
    assert {m["event"] for m in lines} <= {"entry", "exit"}
    assert sum(1 for m in lines if m["event"] == "entry") == t.parking_sessions.count()


def test_shift_report_files(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    path = str(tmp_path / "report")
    summary = shifts.export_shift_report(t.shifts, t.operators, t.parking_sessions, t.vehicles, t.parking_spots, path)
    assert summary.count() == t.shifts.count()
    detail = spark.read.parquet(path + "/detail")
    expected = t.parking_sessions.filter("shift_id IS NOT NULL").count()
    assert detail.count() == expected
    folders = glob.glob(os.path.join(path, "detail", "shift_id=*"))
    assert len(folders) == t.parking_sessions.filter("shift_id IS NOT NULL").select("shift_id").distinct().count()


def test_shift_report_has_one_file_per_shift(spark, tmp_path):
    sessions = spark.range(60, numPartitions=6).selectExpr("id", "id % 3 shift_id", "1L vehicle_id", "1L spot_id", "timestamp_ntz'2025-01-01 08:00' entry_ts",
                                                           "timestamp_ntz'2025-01-01 09:00' exit_ts", "1.00BD fee")
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("shifts", "operators", "vehicles", "parking_spots")}
    shifts.export_shift_report(empty["shifts"], empty["operators"], sessions, empty["vehicles"], empty["parking_spots"], str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report/detail")).count() == 60
    assert len(glob.glob(str(tmp_path / "report/detail/shift_id=*/*.parquet"))) == 3


def test_ticket_copy_and_empty_source(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    copy = tickets.snapshot_tickets(t.gate_tickets, str(tmp_path / "copy"))
    assert copy.count() == t.gate_tickets.select("id").distinct().count()
    assert copy.columns == ["id", "ticket_no", "plate", "entry_ts", "exit_ts", "entry_gate", "exit_gate",
                            "vehicle_type", "fee", "operator", "status"]
    empty_target = str(tmp_path / "untouched")
    assert tickets.snapshot_tickets(t.gate_tickets.limit(0), empty_target) is None
    assert not os.path.exists(empty_target)


def test_exit_snapshot_closes_exactly_the_matched_tickets(spark, sf0001, tmp_path):
    from parkflow.operators import exits

    out = str(tmp_path / "exit")
    closed = {r["id"]: r for r in exits.run_vehicle_exit(spark, sf0001, out).collect()}
    snap_path = [p for p in (tmp_path / "exit").rglob("tickets") if p.is_dir()][0]
    snap = spark.read.schema(SCHEMAS["gate_tickets"]).parquet(str(snap_path)).drop("device_info")
    old = Tables(spark, sf0001).gate_tickets.drop("device_info")
    assert snap.count() == old.count()
    for r in snap.collect():
        if r["id"] in closed:
            c = closed[r["id"]]
            assert (r["exit_ts"], r["fee"], r["status"], r["exit_gate"]) == (c["exit_ts"], c["fee"], "COMPLETED",
                                                                            c["exit_gate"])
    unchanged = snap.filter(~snap["id"].isin(list(closed))).exceptAll(old.filter(~old["id"].isin(list(closed))))
    assert unchanged.count() == 0
