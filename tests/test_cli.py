"""The command line lists every job and runs one over a data folder."""

import os

from parkflow import cli


def test_cli_lists_and_runs(spark, sf0001, tmp_path, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"daily_ticket_summary", "stream_entries", "desk_request_replay", "table_profile"} <= set(listed)
    out = str(tmp_path / "summary")
    assert cli.main(["daily_ticket_summary", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert os.path.isdir(out)
