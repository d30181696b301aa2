"""The Spark parsers of the entry and exit feeds agree with a plain-Python reading of every payload."""

import os

import pytest

from parkflow.operators import ingest
from parkflow.sources.tables import Tables

from . import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entry_parser_equals_python(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    raw = {r["event_id"]: r["payload"] for r in t.entry_requests.collect()}
    got = {r["event_id"]: (r["plate"], r["vehicle_type"], r["entry_gate"], r["entry_method"], r["confidence_score"],
                           r["reject_reason"] is not None)
           for r in ingest.parse_entry_events(t.entry_requests).collect()}
    assert got.keys() == raw.keys()
    bad = {k: (got[k], brute.parse_entry(v)) for k, v in raw.items() if got[k] != brute.parse_entry(v)}
    assert not bad, list(bad.items())[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exit_parser_equals_python(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    raw = {r["event_id"]: r["payload"] for r in t.exit_requests.collect()}
    got = {r["event_id"]: (r["session_id"], r["ticket_id"], r["lookup_plate"], r["verify_plate"],
                           r["reject_reason"] is not None)
           for r in ingest.parse_exit_requests(t.exit_requests).collect()}
    assert got.keys() == raw.keys()
    bad = {k: (got[k], brute.parse_exit(v), raw[k]) for k, v in raw.items() if got[k] != brute.parse_exit(v)}
    assert not bad, list(bad.items())[:5]
