"""Entry and exit request parsing, the local ticket dialect, merging and numbering, on hand-built rows."""

import datetime as dt
from decimal import Decimal

from parkflow.operators import exits, ingest

TS = dt.datetime(2025, 3, 25, 9, 0, 0)


def _entry(spark, rows):
    return spark.createDataFrame([(i, TS + dt.timedelta(minutes=i), p) for i, p in rows],
                                 "event_id bigint, ts timestamp_ntz, payload string")


def test_parse_entry_events(spark):
    # Gate payloads made up for the test, including malformed ones.
    raw = _entry(spark, [
        (1, '{"plate_number": " B 1234 CD ", "vehicle_type": "Mobil", "confidence_score": 0.87,'
            ' "device_info": {"timestamp": "2025-03-25T16:00:00+07:00"}}'),
        (2, '{"plat": "D 5678 EF", "jenis": "Motor"}'),
        (3, '{"plat": "F 9012 GH"}'),
        (4, '{"plate_number": "T 1 XY", "entry_gate": "", "entry_method": null}'),
        (5, '{"plate_number": "   "}'),
        (6, '{"plate_number": "AB 1 C"'),
        (7, "PING"),
        (8, "[]"),
        (9, "null"),
        (10, "{}"),
        (11, '{"plate_number": 1234}'),
        (12, '{"plate_number": null, "plat": "E 1 F"}'),
        (2, '{"plat": "D 5678 EF", "jenis": "Motor"}'),
    ])
    rows = {r["event_id"]: r for r in ingest.parse_entry_events(raw).collect()}
    assert len(rows) == 12
    assert rows[11]["reject_reason"] is not None
    assert (rows[12]["plate"], rows[12]["vehicle_type"]) == ("E 1 F", "MOTORCYCLE")
    assert (rows[1]["plate"], rows[1]["vehicle_type"], rows[1]["confidence_score"]) == ("B 1234 CD", "CAR", 0.87)
    assert rows[1]["device_ts"] == dt.datetime(2025, 3, 25, 9, 0, 0)
    assert (rows[2]["vehicle_type"], rows[3]["vehicle_type"]) == ("MOTORCYCLE", "MOTORCYCLE")
    assert (rows[4]["entry_gate"], rows[4]["entry_method"], rows[4]["vehicle_type"]) == ("MAIN", "AUTOMATIC", "CAR")
    for i in (5, 6, 7, 8, 9, 10):
        assert rows[i]["reject_reason"] is not None and rows[i]["plate"] is None
    for i in (1, 2, 3, 4):
        assert rows[i]["reject_reason"] is None


def test_parse_exit_requests(spark):
    # Exit payloads made up for the test.
    raw = _entry(spark, [
        (1, '{"ticket_id": 42, "plat_no": " b 1 x "}'),
        (2, '{"ticket_id": "43", "plat_no": ""}'),
        (3, '{"plat_no": "B 2 Y"}'),
        (4, '{"ticket_number": "B 3 Z"}'),
        (5, '{"tiket": "44", "plat": "C 1"}'),
        (6, '{"tiket": "ABC", "plat": "C 1"}'),
        (7, '{"ticketNumber": 99}'),
        (8, "{}"),
        (9, '{"ticket_id": 1'),
    ])
    rows = {r["event_id"]: r for r in ingest.parse_exit_requests(raw).collect()}
    assert (rows[1]["ticket_id"], rows[1]["verify_plate"], rows[1]["lookup_plate"]) == (42, "b 1 x", None)
    assert (rows[2]["ticket_id"], rows[2]["verify_plate"]) == (43, None)
    assert (rows[3]["lookup_plate"], rows[3]["verify_plate"]) == ("B 2 Y", None)
    assert rows[4]["lookup_plate"] == "B 3 Z"
    assert (rows[5]["ticket_id"], rows[5]["verify_plate"]) == (44, "C 1")
    assert rows[6]["reject_reason"] is not None
    assert rows[7]["session_id"] == 99 and rows[7]["reject_reason"] is None
    assert rows[8]["reject_reason"] is not None and rows[9]["reject_reason"] is not None


def test_match_exits_outcomes(spark):
    # Tickets and parsed requests made up for the test.
    tickets = spark.createDataFrame([
        (1, "B 1 X", dt.datetime(2025, 3, 25, 8), None),
        (2, "B 1 X", dt.datetime(2025, 3, 25, 7), None),
        (3, "C 2 Y", dt.datetime(2025, 3, 25, 6), dt.datetime(2025, 3, 25, 6, 30)),
        (4, "D 3 Z", dt.datetime(2025, 3, 25, 5), None),
    ], "id bigint, plate string, entry_ts timestamp_ntz, exit_ts timestamp_ntz")
    parsed = spark.createDataFrame([
        (10, TS, None, 4, None, "X 9 X", None),
        (11, TS + dt.timedelta(minutes=1), None, 4, None, "d3z", None),
        (12, TS + dt.timedelta(minutes=2), None, 4, None, None, None),
        (13, TS + dt.timedelta(minutes=3), None, 3, None, None, None),
        (14, TS + dt.timedelta(minutes=4), None, 77, None, None, None),
        (15, TS + dt.timedelta(minutes=5), None, None, "b1x", None, None),
        (16, TS + dt.timedelta(minutes=6), None, None, "B 1 X", None, None),
        (17, TS + dt.timedelta(minutes=7), None, None, "B 1 X", None, None),
    ], "event_id bigint, ts timestamp_ntz, session_id bigint, ticket_id bigint, lookup_plate string, "
       "verify_plate string, reject_reason string")
    got = {r["event_id"]: (r["ticket_id"], r["outcome"]) for r in exits.match_exits(parsed, tickets).collect()}
    assert got == {10: (4, "INVALID_PLATE"), 11: (4, "OK"), 12: (4, "TICKET_USED"), 13: (3, "TICKET_USED"),
                   14: (None, "TICKET_NOT_FOUND"), 15: (1, "OK"), 16: (2, "OK"), 17: (None, "TICKET_NOT_FOUND")}


def _offline(spark, rows):
    cols = ("id bigint, NoTicket string, PlatNo string, DateMasuk string, DateKeluar string, GateMasuk string, "
            "GateKeluar string, JenisKendaraan string, Biaya decimal(10,2), Operator string, Status string, "
            "visit_count int, confidence_score decimal(5,2), vehicle_type string, weather_condition string, "
            "entry_method string, device_info string, entry_gate string, image_path string, is_regular int")
    full = [(i, None, plate, din, dout, None, None, jenis, fee, None, status, None, None, vt, None, None, dev, gate, None, reg)
            for i, plate, din, dout, jenis, vt, status, fee, dev, gate, reg in rows]
    return spark.createDataFrame(full, cols)


def test_normalize_offline_tickets(spark):
    # Local tickets made up for the test, including deliberately unreadable and empty times.
    off = _offline(spark, [
        (1, "B 1 X", "2025-01-14 08:15:32.123456", None, None, "Mobil", "masuk", None, '{"os": "Windows"}', "SIDE", 1),
        (2, "B 2 X", "2025-01-14T15:15:32+07:00", "2025-01-14 10:00:00", "Motor", "CAR", "KELUAR", Decimal("3000"),
         '{"os": ', None, 0),
        (3, "B 3 X", "14/01/2025 08:15", None, None, None, "MASUK", None, None, None, None),
        (4, "B 4 X", "2025-01-14 08:00:00", "", None, None, "MASUK", None, None, None, None),
    ])
    rows = {r["id"]: r for r in ingest.normalize_offline_tickets(off).collect()}
    assert (rows[1]["vehicle_type"], rows[1]["status"], rows[1]["entry_gate"], rows[1]["is_regular"]) == (
        "CAR", "ACTIVE", "SIDE", True)
    assert rows[1]["device_info"] == {"os": "Windows"}
    assert rows[2]["entry_ts"] == dt.datetime(2025, 1, 14, 8, 15, 32) and rows[2]["device_info"] is None
    assert rows[2]["vehicle_type"] == "MOTORCYCLE" and rows[2]["status"] == "COMPLETED"
    assert rows[3]["reject_reason"] is not None and rows[3]["entry_ts"] is None
    assert rows[4]["reject_reason"] is not None
    assert rows[1]["reject_reason"] is None and rows[2]["reject_reason"] is None


def test_merge_is_idempotent_and_prefers_exited_then_server(spark):
    # Server and local tickets made up for the test; the same stays appear in both.
    server = spark.createDataFrame([
        (1, "B 1 X", dt.datetime(2025, 1, 1, 8), None, "CAR", "MASUK", None, "MAIN", "op1"),
        (2, "B 2 X", dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 10), "car", "KELUAR", Decimal("3000"), "MAIN", None),
        (2, "B 2 X", dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 10), "car", "KELUAR", Decimal("3000"), "MAIN", None),
    ], "id bigint, plate string, entry_ts timestamp_ntz, exit_ts timestamp_ntz, vehicle_type string, status string, "
       "fee decimal(10,2), entry_gate string, operator string")
    off = _offline(spark, [
        (1, "B 1 X", "2025-01-01 08:00:00", "2025-01-01 09:00:00", "CAR", None, "KELUAR", Decimal("3000"), None, None, 0),
        (5, "B 2 X", "2025-01-01 09:00:00", None, None, None, "MASUK", None, None, None, 0),
        (6, "B 6 X", "2025-01-01 11:00:00", None, None, None, "MASUK", None, None, None, 0),
    ])
    merged = ingest.merge_offline_tickets(server, off)
    rows = {(r["source"], r["id"]) for r in merged.collect()}
    assert rows == {("local", 1), ("server", 2), ("local", 6)}
    again = ingest.merge_canonical(merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_ticket_numbers_are_daily_sequences(spark):
    # Tickets made up for the test.
    server = spark.createDataFrame([(i, dt.datetime(2025, 1, 1 + i // 3, 8, i)) for i in range(7)],
                                   "id bigint, entry_ts timestamp_ntz")
    off = _offline(spark, [(1, "X", "2025-01-01 07:00:00", None, None, None, "MASUK", None, None, None, 0)])
    got = {(r["source"], r["id"]): r["ticket_number"] for r in ingest.assign_ticket_numbers(server, off).collect()}
    assert got[("server", 0)] == "PKR202501010001" and got[("server", 2)] == "PKR202501010003"
    assert got[("server", 3)] == "PKR202501020001" and got[("local", 1)] == "OFF202501010001"


def test_normalize_ticket_dialects(spark):
    # Rows of the snake-case and capture dialects made up for the test.
    snake = spark.createDataFrame(
        [(1, "B 1 X", "2025-01-14 08:15:32", None, "mobil", Decimal("3000"), "masuk")],
        "id bigint, plat_no string, date_masuk string, date_keluar string, vehicle_type string, biaya decimal(10,2), "
        "status string")
    rows = ingest.normalize_tickets(snake, "snake").collect()
    assert rows[0]["plate"] == "B 1 X" and rows[0]["vehicle_type"] == "CAR" and rows[0]["status"] == "ACTIVE"
    assert rows[0]["entry_ts"] == dt.datetime(2025, 1, 14, 8, 15, 32) and rows[0]["operator"] is None
    capture = spark.createDataFrame([(7, "TKT1", "D 2 Y", dt.datetime(2025, 2, 1, 9), "Motor", "KELUAR", "/img/7.jpg")],
                                    "Id bigint, TicketNumber string, plate_number string, CaptureTime timestamp_ntz, "
                                    "vehicle_type string, Status string, ImagePath string")
    r = ingest.normalize_tickets(capture, "capture", source="local").first()
    assert (r["id"], r["ticket_no"], r["vehicle_type"], r["status"], r["image_path"], r["source"], r["exit_ts"]) == (
        7, "TKT1", "MOTORCYCLE", "COMPLETED", "/img/7.jpg", "local", None)


def test_scan_table_formats(spark, sf0001, tmp_path):
    from parkflow.sources.tables import conform, read_table, scan_table

    vehicles = read_table(spark, sf0001, "vehicles")
    for fmt in ("json", "csv", "orc"):
        path = str(tmp_path / fmt)
        (vehicles.write.format(fmt).option("header", "true")
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").save(path))
        back = scan_table(spark, path, "vehicles", fmt)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, vehicles.collect()))
    lower = vehicles.select(*[vehicles[c].alias(c.upper()) for c in vehicles.columns]).drop("CREATED_AT")
    conformed = conform(lower, "vehicles")
    assert conformed.columns == vehicles.columns and conformed.first()["created_at"] is None


def test_vehicle_entry_snapshot_is_old_tickets_plus_new(spark, sf0001, tmp_path):
    from parkflow.sources import snapshots
    from parkflow.sources.tables import SCHEMAS, Tables

    out = str(tmp_path / "out")
    new = ingest.run_vehicle_entry(spark, sf0001, out)
    listing = [p for p in (tmp_path / "out").rglob("tickets") if p.is_dir()][0]
    snap = snapshots.read_listing(spark, str(listing), SCHEMAS["gate_tickets"])
    old = Tables(spark, sf0001).gate_tickets
    assert snap.count() == old.count() + new.count()
    assert snap.join(new.select("id"), "id", "left_semi").count() == new.count()
