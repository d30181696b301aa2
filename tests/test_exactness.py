"""Results that must hold to the last row: positions, exports, payload checks, totals of shifts, overall rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parkflow.operators import occupancy, shifts
from parkflow.operators.ranking import global_positions
from parkflow.sources import snapshots
from parkflow.sources.parsing import is_json_object


def test_positions_of_millions_of_rows_are_each_given_once(spark):
    rows = spark.range(3_000_000, numPartitions=7).select(F.xxhash64("id").alias("key"), (F.col("id") % 5).alias("other"))
    placed = global_positions(rows, [F.col("key")], partitions=23).cache()
    assert placed.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first() == (3_000_000, 1, 3_000_000)
    after = placed.select((F.col("position") + 1).alias("position"), F.col("key").alias("before"))
    assert placed.join(after, "position").filter("before >= key").isEmpty()
    placed.unpersist()


def test_quoted_csv_gives_back_every_value(spark, tmp_path):
    # Texts made up for the test.
    texts = ["", None, " padded ", 'with "quotes"', "back\\slash", "two\nlines", "a,b", "\\", '"', "é "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    snapshots.write_csv_quoted(rows, f"{tmp_path}/csv")
    assert dict(snapshots.read_csv_quoted(spark, f"{tmp_path}/csv", rows.schema).collect()) == dict(enumerate(texts))


def test_only_a_lone_json_object_counts(spark):
    # Payloads made up for the test.
    cases = {'{"a": 1}': True, ' {"a": {"b": []}} ': True, '{"plat":"B 1"} junk': False, '{"a":1},{"b":2}': False, '{"a":1}]': False, '{"a":1}],0] x': False, "[]": False, "null": False, "": False, '{"a":': False}
    rows = spark.createDataFrame([(k,) for k in cases], "payload string").select("payload", is_json_object(F.col("payload")))
    assert dict(rows.collect()) == cases


def test_overall_row_without_spots(spark):
    spots = spark.createDataFrame([], "id long, floor int, spot_type string, status string")
    assert [tuple(r) for r in occupancy.availability_summary(spots).collect()] == [(None, 0, 0, 0, 0.0)]


def test_source_totals_equal_a_count_of_every_pair(spark):
    draw, start = random.Random(3), dt.datetime(2025, 1, 1)
    moment = lambda: start + dt.timedelta(minutes=draw.randrange(0, 2000, 10))
    stays = [(i, moment(), draw.choice([None, start]), draw.choice([None, Decimal(draw.randrange(9))])) for i in range(300)]
    ranges = [(i, *(moment(), moment())) for i in range(40)]
    t = spark.createDataFrame(stays, "id long, entry_ts timestamp_ntz, exit_ts timestamp_ntz, fee decimal(10,2)")
    r = spark.createDataFrame(ranges, "shift_id long, start_ts timestamp_ntz, range_end timestamp_ntz")
    got = shifts.totals_in_ranges(r, t, {"n": F.lit(1), "fees": F.when(F.col("exit_ts").isNotNull(), F.col("fee"))})
    expected = {}
    for i, a, b in ranges:
        inside = [s for s in stays if a <= s[1] <= b]
        if a <= b:
            expected[i] = (len(inside), sum((s[3] or 0 for s in inside if s[2]), Decimal(0)))
    assert {x.shift_id: (x.n, x.fees) for x in got.collect()} == expected


def test_cluster_jobs_need_a_shared_folder():
    class Stub:
        """Stands for the session of a cluster without any shared folder."""
        sparkContext = conf = None
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def get(self, key, default=None):
            return "file:/local/warehouse" if key == "spark.sql.warehouse.dir" else default

    session = Stub()
    session.sparkContext = session.conf = session
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        snapshots.output_root(session)
    assert snapshots.output_root(session, "/shared") == "/shared"
