"""Whole spot rows saved under their ids, against a one-by-one replay."""

import datetime as dt
import json
import os
import re

import pytest

from parkflow.plans import spot_replacement
from parkflow.sources.tables import SCHEMAS, Tables

from . import brute


def replayed(requests, spots):
    """Outcomes by request, and the spots (id: number, type, status, floor) that are left."""
    table, outcomes = {}, {}
    for s in spots:
        table.setdefault(s.id, []).append((s.spot_number, s.spot_type, s.status, s.floor))
    for r in sorted((r for r in requests if r.action == "EDIT_SPOT"), key=lambda r: (r.ts, r.request_id)):
        p = {k: brute.text(v) for k, v in (brute.payload(r.payload) or {}).items()}
        spot, number, floor = brute.strip(p.get("spot_id")) or "", brute.strip(p.get("spot_number")) or "", p.get("floor")
        spot = int(spot) if re.fullmatch("-?[0-9]{1,18}", spot) else None
        floor = 1 if floor is None else int(floor) if re.fullmatch("-?[0-9]{1,9}", floor.strip()) else None
        ok = spot is not None and 1 <= len(number) <= 10 and p.get("spot_type") in ("CAR", "MOTORCYCLE", "TRUCK") and floor is not None
        if ok and not any(row[0] == number for i, rows in table.items() if i != spot for row in rows):
            outcomes[r.request_id] = (spot, "replaced" if spot in table else "added", number, p["spot_type"], floor)
            table[spot] = [(number, p["spot_type"], "AVAILABLE", floor)]
        else:
            outcomes[r.request_id] = (spot, "rejected", None, None, None)
    return outcomes, sorted((i, *row) for i, rows in table.items() for row in rows)


def check(requests, spots, base):
    got = spot_replacement.replace_spots(requests, spots, str(base)).cache()
    outcomes, left = replayed(requests.collect(), spots.collect())
    assert {r.request_id: tuple(r)[1:6] for r in got.collect()} == outcomes
    after = spot_replacement.spots_after_replacement(spots, got).select("id", "spot_number", "spot_type", "status", "floor")
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(left, key=repr)
    return outcomes


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_saved_rows_equal_a_replay(spark, data_dir, tmp_path, name):
    t = Tables(spark, os.path.join(data_dir, name))
    assert check(t.desk_requests, t.parking_spots, tmp_path)


def test_a_replaced_spot_frees_its_number(spark, tmp_path):
    start = dt.datetime(2025, 3, 1)
    saves = [(1, "B1"), (1, "C1"), (2, "A1"), (3, "A1"), (9, "B1"), (2, "A2"), (3, "A1"), (9, " B1 "), (None, "X"), (4, ""), (5, "12345678901")]  # made up for the test
    payloads = [json.dumps({"spot_id": i, "spot_number": n, "spot_type": "CAR"}) for i, n in saves]
    payloads += [json.dumps({"spot_id": 7, "spot_number": "Z", "spot_type": "CAR", "floor": f}) for f in ("x", None, 3)] + ["no object", None]
    fields = {"request_id": None, "ts": None, "action": "EDIT_SPOT", "payload": None}
    requests = spark.createDataFrame([tuple((fields | {"request_id": n, "ts": start + dt.timedelta(minutes=n // 2), "payload": p}).values()) for n, p in enumerate(payloads)],
                                     "request_id long, ts timestamp_ntz, action string, payload string").selectExpr("*", "cast(null as bigint) operator_id")
    spots = spark.createDataFrame([(1, "A1", "CAR", "OCCUPIED", 1, start), (2, "B1", "TRUCK", "RESERVED", 2, start), (3, None, None, None, None, None)], SCHEMAS["parking_spots"])
    outcomes = check(requests, spots, tmp_path)
    assert [outcomes[n][1] for n in range(8)] == ["rejected", "replaced", "replaced", "rejected", "added", "replaced", "replaced", "replaced"]
    assert check(requests.limit(0), spots, tmp_path / "none") == {}
