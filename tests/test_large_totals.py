"""Shifts whose tickets bring in more than the shifts table can hold."""

import datetime as dt
import glob
from decimal import Decimal

import pytest

from parkflow.operators import desk
from parkflow.plans import desk_outcomes, desk_replay
from parkflow.sources.tables import SCHEMAS

START = dt.datetime(2025, 1, 1, 8)
FULL = Decimal("199999998.02")


@pytest.fixture
def root(spark, tmp_path):
    """Tables with made-up rows: a running shift with two tickets at the highest fee, and the request that ends it."""
    hour = lambda n: START + dt.timedelta(hours=n)
    fee = Decimal("99999999.01")
    rows = {"gate_tickets": [{"id": i, "plate": "B 1 A", "entry_ts": hour(i), "exit_ts": hour(i + 1), "fee": fee, "status": "COMPLETED"} for i in (1, 2)],
            "parking_sessions": [{"id": i, "vehicle_id": 1, "spot_id": 1, "entry_ts": hour(i), "exit_ts": hour(i + 1), "fee": fee, "is_active": False,
                                  "created_at": hour(i), "created_by": 7} for i in (1, 2)],
            "shifts": [{"id": 5, "operator_id": 7, "start_ts": START, "is_active": True, "total_vehicles": 0, "total_revenue": Decimal(0)}],
            "desk_requests": [{"request_id": 9, "ts": hour(5), "operator_id": 7, "action": "SHIFT_END", "payload": '{"notes": "ok"}'}]}
    for name, schema in SCHEMAS.items():
        columns = [c.split(" ")[0] for c in schema.replace("map<string,string>", "map").replace("(10,2)", "").replace("(5,2)", "").split(", ")]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows.get(name, [])], schema).write.parquet(str(tmp_path / f"in/{name}.parquet"))
    return str(tmp_path / "in")


def written(spark, out, name):
    return spark.read.parquet(*glob.glob(f"{out}/parkflow/*/*/{name}")).collect()


@pytest.mark.parametrize("run", [desk.run_end_shifts, desk.run_end_shifts_own_sessions])
def test_end_shifts(spark, root, tmp_path, run):
    out = str(tmp_path / "out")
    ended, = run(spark, root, out).collect()
    assert (ended.accepted, ended.shift_id, ended.total_vehicles, ended.total_revenue) == (True, 5, 2, None)
    assert [r["__full_revenue"] for r in written(spark, out, "outcomes")] == [FULL]
    assert [(r.id, r.total_vehicles, r.is_active) for r in written(spark, out, "shifts")] == [(5, 2, False)]


def test_replay(spark, root, tmp_path):
    out = str(tmp_path / "out")
    assert [(r.request_id, r.accepted) for r in desk_replay.run_desk_request_replay(spark, root, out).collect()] == [(9, True)]
    assert [r["__full_revenue"] for r in written(spark, out, "shift_ends")] == [FULL]
    assert [(r.id, r.total_vehicles) for r in written(spark, out, "final/shifts")] == [(5, 2)]


def test_replay_with_reasons(spark, root, tmp_path):
    out = str(tmp_path / "out")
    assert [(r.request_id, r.accepted) for r in desk_outcomes.run_desk_request_replay_outcomes(spark, root, out).collect()] == [(9, True)]
    assert [r.full_revenue for r in written(spark, out, "replay/shift_ends")] == [FULL]
    assert [(r.id, r.total_vehicles) for r in written(spark, out, "shifts")] == [(5, 2)]
