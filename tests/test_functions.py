"""Tariffs, labels and parsers on hand-built rows, including boundary and malformed cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parkflow.functions import labels, tariffs, vocab
from parkflow.functions.time import hours_rounded_2, round_half_even_div
from parkflow.sources.parsing import parse_iso_time

# Seconds of stay and the expected fees:
# pro rata car / motorcycle / truck, whole-rupiah car, tiered, incremental, booth motorcycle / car.
BOUNDARIES = [
    (0, "0.00", "0.00", "0.00", 0, 3000, 5000, 2500, 4000),
    (9, "12.50", "6.25", "25.00", 12, 3000, 5000, 2500, 4000),
    (27, "37.50", "18.75", "75.00", 38, 3000, 5000, 2500, 4000),
    (3600, "5000.00", "2500.00", "10000.00", 5000, 3000, 5000, 2500, 4000),
    (3601, "5001.39", "2500.69", "10002.78", 5001, 6000, 5000, 2500, 4000),
    (5400, "7500.00", "3750.00", "15000.00", 7500, 6000, 5000, 2500, 4000),
    (7199, "9998.61", "4999.31", "19997.22", 9999, 6000, 5000, 2500, 4000),
    (7200, "10000.00", "5000.00", "20000.00", 10000, 6000, 7000, 3500, 6000),
    (7201, "10001.39", "5000.69", "20002.78", 10001, 10000, 7000, 3500, 6000),
    (14400, "20000.00", "10000.00", "40000.00", 20000, 10000, 11000, 5500, 10000),
    (14401, "20001.39", "10000.69", "40002.78", 20001, 15000, 11000, 5500, 10000),
    (86400, "120000.00", "60000.00", "240000.00", 120000, 15000, 51000, 25500, 50000),
]


def test_tariff_boundaries(spark):
    df = spark.createDataFrame([(b[0] * 1_000_000,) for b in BOUNDARIES], "d long")
    d = F.col("d")
    rate = tariffs.hourly_rate
    rows = df.select(
        tariffs.prorata(d, rate(F.lit("CAR"))), tariffs.prorata(d, rate(F.lit("MOTORCYCLE"))),
        tariffs.prorata(d, rate(F.lit("TRUCK"))), tariffs.prorata_whole(d, rate(F.lit("CAR"))),
        tariffs.tiered(d), tariffs.incremental(d), tariffs.booth(d, F.lit("MOTORCYCLE")), tariffs.booth(d, F.lit("CAR")),
    ).collect()
    for b, r in zip(BOUNDARIES, rows):
        assert [str(v) for v in r[:3]] == list(b[1:4]), b
        assert [int(v) for v in r[3:]] == list(b[4:]), b


def test_unknown_and_null_types_pay_fallback_rates(spark):
    df = spark.createDataFrame([("BUS",), (None,), ("Truk",)], "t string")
    vt = vocab.vehicle_type("t")
    rows = df.select(tariffs.hourly_rate(vt), tariffs.booth(F.lit(7200 * 1_000_000), vt)).collect()
    assert [r[0] for r in rows] == [10000, 10000, 10000]
    assert [int(r[1]) for r in rows] == [3500, 3500, 3500]


def test_half_even_rounding_is_exact(spark):
    # 153 s at 5000/h is 212.5 rupiah: an exact tie, rounded to the even 212.
    df = spark.createDataFrame([(153_000_000,), (-153_000_000,), (5, ), (15,), (25,)], "n long")
    got = df.select(tariffs.prorata_whole(F.col("n"), F.lit(5000)), round_half_even_div(F.col("n"), 10)).collect()
    assert [int(r[0]) for r in got[:2]] == [212, -212]
    assert [r[1] for r in got[2:]] == [0, 2, 2]


def test_hours_rounded_two_places_ties_to_even(spark):
    df = spark.createDataFrame([(int(2.675 * 3600e6),), (int(1.125 * 3600e6),), (int(1.135 * 3600e6),)], "d long")
    assert [r[0] for r in df.select(hours_rounded_2(F.col("d"))).collect()] == [2.68, 1.12, 1.14]


def test_labels(spark):
    df = spark.createDataFrame([(int((1 * 3600 + 41 * 60 + 11) * 1e6), Decimal("15000.00")),
                                (int(59 * 60e6), Decimal("1234567.50")), (int(63 * 60e6), None)], "d long, fee decimal(10,2)")
    d, fee = F.col("d"), F.col("fee")
    rows = df.select(labels.jam_menit(d), labels.minutes_or_hours(d), labels.menit_or_jam(d),
                     labels.rupiah_grouped(fee), labels.rupiah_indonesian(fee), labels.rupiah_plain(fee)).collect()
    assert tuple(rows[0]) == ("1 jam 41 menit", "1 hours 41 minutes", "1.7 jam", "Rp 15,000.00", "Rp 15.000,00",
                              "Rp 15000.00")
    assert tuple(rows[1])[:3] == ("0 jam 59 menit", "59 minutes", "59 menit")
    assert rows[1][4] == "Rp 1.234.567,50"
    # 63 minutes is 1.05 h: a tie between 1.0 and 1.1, rounded to even.
    assert rows[2][2] == "1.0 jam" and rows[2][3] is None


def test_vocabulary(spark):
    df = spark.createDataFrame([(" motorcycle ", " masuk "), ("Mobil", "KELUAR"), ("Truk", "completed"), (None, "x")],
                               "t string, s string")
    rows = df.select(vocab.vehicle_type("t"), vocab.status("s")).collect()
    assert [tuple(r) for r in rows] == [("MOTORCYCLE", "ACTIVE"), ("CAR", "COMPLETED"), ("TRUCK", "COMPLETED"), (None, "X")]
    keys = spark.createDataFrame([("b 1234  cd",), ("",)], "p string").select(vocab.plate_key("p")).collect()
    assert [r[0] for r in keys] == ["B1234CD", ""]


@pytest.mark.parametrize("text,expected", [
    ("2025-01-14 08:15:32.123456", dt.datetime(2025, 1, 14, 8, 15, 32, 123456)),
    ("2025-01-14T08:15:32", dt.datetime(2025, 1, 14, 8, 15, 32)),
    ("2025-01-14T15:15:32+07:00", dt.datetime(2025, 1, 14, 8, 15, 32)),
    ("2025-01-14 01:15:32.5-02:00", dt.datetime(2025, 1, 14, 3, 15, 32, 500000)),
    ("14/01/2025 08:15", None),
    ("", None),
    ("2025-02-30 10:00:00", None),
])
def test_parse_iso_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_iso_time(F.col("s"))).first()[0]
    assert got == expected
