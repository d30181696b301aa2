"""Streaming jobs equal their batch or one-by-one counterparts, also across a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parkflow.operators import ingest
from parkflow.sources.tables import Tables, read_table
from parkflow.streaming import entries, lifecycle, overstays, traffic
from parkflow.streaming.common import read_stream

from . import brute


def _brute_lifecycle(t):
    start = {r["id"]: (r["plate"], r["entry_ts"]) for r in
             t.gate_tickets.filter("exit_ts IS NULL").select("id", "plate", "entry_ts").dropDuplicates(["id"]).collect()}
    ent = [r.asDict() for r in ingest.parse_entry_events(t.entry_requests).filter("reject_reason IS NULL").collect()]
    ex = [r.asDict() for r in ingest.parse_exit_requests(t.exit_requests)
          .filter("reject_reason IS NULL AND (ticket_id IS NOT NULL OR lookup_plate IS NOT NULL)").collect()]
    return brute.lifecycle(start, ent, ex)


def _lifecycle_rows(df):
    return {r["event_id"]: (r["ticket_id"], r["outcome"], None if r["fee"] is None else int(r["fee"]))
            for r in df.collect()}


def test_lifecycle_equals_replay(spark, sf001):
    t = Tables(spark, sf001)
    base = tempfile.mkdtemp(prefix="lifecycle-")
    got = lifecycle.stream_ticket_lifecycle(spark, read_stream(spark, sf001, "gate_tickets"),
                                            read_stream(spark, sf001, "entry_requests"),
                                            read_stream(spark, sf001, "exit_requests"), base)
    assert _lifecycle_rows(got) == _brute_lifecycle(t)


def _split(spark, src_root, dst_root, name, parts, order_col):
    """Copy a table into `parts` files, in order of `order_col`, appended one by one; yield after each."""
    df = read_table(spark, src_root, name)
    # Small test tables: one ordered window is fine here.
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ranked.filter(F.col("__part") == k).drop("__part").coalesce(1).write.mode("append").parquet(
            os.path.join(dst_root, f"{name}.parquet"))
        yield k


@pytest.mark.parametrize("folder", ["odd"])
def test_streams_survive_restart(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    dst = tempfile.mkdtemp(prefix="feeds-")
    t = Tables(spark, src)
    names = [("entry_requests", "ts"), ("exit_requests", "ts"), ("gate_tickets", "id")]
    splits = [_split(spark, src, dst, n, 2, c) for n, c in names]
    bases = {k: tempfile.mkdtemp(prefix=f"{k}-") for k in ("entries", "traffic", "overstays", "lifecycle")}
    for _ in range(2):
        for s in splits:
            next(s)
        ent = entries.stream_entries(spark, read_stream(spark, dst, "entry_requests", 1), bases["entries"])
        trf = traffic.stream_traffic(spark, read_stream(spark, dst, "gate_tickets", 1), bases["traffic"])
        ovs = overstays.stream_overstays(spark, read_stream(spark, dst, "entry_requests", 1),
                                         read_stream(spark, dst, "exit_requests", 1), bases["overstays"])
        lfc = lifecycle.stream_ticket_lifecycle(spark, read_stream(spark, dst, "gate_tickets", 1), read_stream(spark, dst, "entry_requests", 1),
                                                read_stream(spark, dst, "exit_requests", 1), bases["lifecycle"])

    batch_entries = (ingest.parse_entry_events(t.entry_requests).filter("reject_reason IS NULL")
                     .select(F.col("event_id").alias("id"), "plate", F.col("ts").alias("entry_ts"), "vehicle_type",
                             "entry_gate", "entry_method", F.lit("ACTIVE").alias("status")))
    assert sorted(map(tuple, ent.collect())) == sorted(map(tuple, batch_entries.collect()))

    tk = t.gate_tickets.select("id", "entry_ts", "exit_ts", "fee").dropDuplicates(["id"]).collect()
    expected = {}
    for r in tk:
        h = r["entry_ts"].replace(minute=0, second=0, microsecond=0)
        expected.setdefault(h, [0, 0, 0.0])[0] += 1
        if r["exit_ts"] is not None:
            h = r["exit_ts"].replace(minute=0, second=0, microsecond=0)
            e = expected.setdefault(h, [0, 0, 0.0])
            e[1] += 1
            e[2] += float(r["fee"] or 0)
    got = {r["window_start"]: [r["entries"], r["exits"], float(r["revenue"])] for r in trf.collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-6
        assert dict((r["window_start"], r["window_end"]) for r in trf.collect())[k] == k + dt.timedelta(hours=1)

    ent_rows = [r.asDict() for r in ingest.parse_entry_events(t.entry_requests).filter("reject_reason IS NULL").collect()]
    ex_rows = [r.asDict() for r in ingest.parse_exit_requests(t.exit_requests).filter("reject_reason IS NULL").collect()]
    four = dt.timedelta(hours=4)
    expected_ids = set()
    for e in ent_rows:
        k = brute.plate_key(e["plate"])
        if not any(e["ts"] <= x["ts"] <= e["ts"] + four
                   and (x["ticket_id"] == e["event_id"] or (x["lookup_plate"] is not None and k != ""
                                                            and brute.plate_key(x["lookup_plate"]) == k))
                   for x in ex_rows):
            expected_ids.add(e["event_id"])
    assert {r["id"] for r in ovs.collect()} == expected_ids

    assert _lifecycle_rows(lfc) == _brute_lifecycle(t)


def test_lifecycle_takes_rows_in_any_order_and_goes_on_after_a_crash(spark, data_dir, monkeypatch):
    src, dst, base = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="lifecycle-")
    names = [("gate_tickets", "id"), ("entry_requests", "event_id"), ("exit_requests", "event_id")]
    splits = [_split(spark, src, dst, n, 3, F.xxhash64(c, F.lit(n))) for n, c in names]
    run = lambda: lifecycle.stream_ticket_lifecycle(spark, *(read_stream(spark, dst, n, 1) for n, _ in names), base)
    write = lifecycle._run
    for crash_at in ("outcomes", "routed", None):
        for s in splits:
            next(s)

        def failing(rows, folder, checkpoint):
            if crash_at and folder.endswith(crash_at):
                raise RuntimeError("lost")
            write(rows, folder, checkpoint)

        monkeypatch.setattr(lifecycle, "_run", failing)
        if crash_at:
            with pytest.raises(RuntimeError):
                run()
    assert _lifecycle_rows(run()) == _brute_lifecycle(Tables(spark, src))
    monkeypatch.setattr(lifecycle, "_run", write)
    assert _lifecycle_rows(run()) == _brute_lifecycle(Tables(spark, src))


def test_daily_traffic_windows(spark, sf0001):
    t = Tables(spark, sf0001)
    base = tempfile.mkdtemp(prefix="traffic-day-")
    got = {r["window_start"]: (r["entries"], r["exits"], float(r["revenue"]), r["window_end"])
           for r in traffic.stream_traffic(spark, read_stream(spark, sf0001, "gate_tickets"), base, width="1 day").collect()}
    expected = {}
    for r in t.gate_tickets.select("id", "entry_ts", "exit_ts", "fee").dropDuplicates(["id"]).collect():
        d = dt.datetime.combine(r["entry_ts"].date(), dt.time())
        expected.setdefault(d, [0, 0, 0.0])[0] += 1
        if r["exit_ts"] is not None:
            d = dt.datetime.combine(r["exit_ts"].date(), dt.time())
            e = expected.setdefault(d, [0, 0, 0.0])
            e[1] += 1
            e[2] += float(r["fee"] or 0)
    assert got.keys() == expected.keys()
    for k, (n_in, n_out, rev) in expected.items():
        assert got[k][:2] == (n_in, n_out) and abs(got[k][2] - rev) < 1e-6 and got[k][3] == k + dt.timedelta(days=1)


class _State:
    """A made-up state variable that counts its calls."""
    calls = 0

    def __init__(self):
        self.value = None

    def _call(self, value=None):
        _State.calls += 1
        return value

    exists = lambda self: self._call(self.value is not None)
    get = lambda self: self._call(self.value)
    clear = lambda self: self._call(setattr(self, "value", None))
    update = lambda self, value: self._call(setattr(self, "value", value))
    appendList = lambda self, rows: self._call(setattr(self, "value", [*(self.value or []), *rows]))


def test_neighbouring_tickets_share_their_state_calls():
    class Handle:
        getValueState = getListState = lambda self, name, schema: _State()

    at, _State.calls = dt.datetime(2025, 1, 1), 0
    router = lifecycle.TicketRouter()
    router.init(Handle())
    ticket = lambda i: lifecycle.EVENT("ticket", i, at, i, None, f"B {i}", f"B{i}", at, False)
    leave = lambda i: lifecycle.EVENT("exit", 900 + i, at, i, None, None, None, None, False)
    send = lambda *rows: [(r.event_id, r.plate, r.entry_ts) for r in router.handleInputRows((0,), iter(rows), None)]
    assert send(leave(1), leave(2)) == [(901, None, None), (902, None, None)]
    assert send(ticket(1), *map(ticket, range(3, 60)))[-1] == (901, "B 1", at)
    assert send(leave(3), ticket(2), ticket(2)) == [(2, "B 2", at), (903, "B 3", at), (902, "B 2", at)]
    assert _State.calls < 15


def test_plates_of_a_group_share_their_state_calls():
    class Days(_State):
        getValue = lambda self, key: self._call(self.value[key])
        updateValue = lambda self, key, value: self._call(setattr(self, "value", {**(self.value or {}), key: value}))

    class Handle:
        getValueState = lambda self, name, schema: _State()
        getMapState = lambda self, name, key, value: Days()

    day, _State.calls = lambda n: dt.datetime(2025, 1, n), 0
    plates = lifecycle.PlateTickets()
    plates.init(Handle())
    enter = lambda i, at: lifecycle.EVENT("ticket", i, at, i, None, f"B {i % 100}", f"B{i % 100}", at, False)
    leave = lambda i, at: lifecycle.EVENT("exit", 1000 + i, at, None, None, None, f"B{i % 100}", None, False)
    send = lambda *rows: {r.event_id: (r.revision, r.ticket_id, r.outcome) for r in plates.handleInputRows((0,), iter(rows), None)}
    assert send(*(enter(i, day(1)) for i in range(100)), *(leave(i, day(4)) for i in range(100))) == {1000 + i: (1, i, "OK") for i in range(100)}
    assert send(leave(107, day(5))) == {1107: (1, None, "TICKET_NOT_FOUND")}
    # An entry that comes late is the newest open ticket of its plate, so the older one is left for the last exit.
    assert send(enter(107, day(3)), enter(107, day(3))) == {1007: (2, 107, "OK"), 1107: (2, 7, "OK")}
    assert send(leave(207, day(2))) == {1207: (1, 7, "OK"), 1107: (3, None, "TICKET_NOT_FOUND")}
    assert _State.calls < 40
