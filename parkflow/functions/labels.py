"""Duration and money labels in the styles of the receipt printer, the web pages and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import floor_div, round_half_even_div, whole_minutes


def jam_menit(micros: Column) -> Column:
    """Receipt style 'H jam M menit' with whole hours and remaining whole minutes, floored."""
    m = whole_minutes(micros)
    return F.format_string("%d jam %d menit", floor_div(m, 60), F.pmod(m, F.lit(60)))


def hours_minutes_comma(micros: Column) -> Column:
    """Shift list style 'H hours, M minutes', floored."""
    m = whole_minutes(micros)
    return F.format_string("%d hours, %d minutes", floor_div(m, 60), F.pmod(m, F.lit(60)))


def minutes_or_hours(micros: Column) -> Column:
    """Web style: 'm minutes' below an hour, else 'H hours M minutes'."""
    m = whole_minutes(micros)
    return (F.when(m < 60, F.format_string("%d minutes", m))
            .otherwise(F.format_string("%d hours %d minutes", floor_div(m, 60), F.pmod(m, F.lit(60)))))


def menit_or_jam(micros: Column) -> Column:
    """Report style: 'm menit' below an hour, else hours to one decimal (ties to even) + ' jam'."""
    m = whole_minutes(micros)
    tenths = round_half_even_div(m, 6)
    return (F.when(m < 60, F.format_string("%d menit", m))
            .otherwise(F.format_string("%d.%d jam", floor_div(tenths, 10), F.pmod(tenths, F.lit(10)))))


def rupiah_grouped(fee: Column) -> Column:
    """'Rp 15,000.00': comma thousands separators, two decimals."""
    return F.concat(F.lit("Rp "), F.format_number(fee, 2))


def rupiah_indonesian(fee: Column) -> Column:
    """'Rp 15.000,00': dot thousands separators and a decimal comma."""
    return F.concat(F.lit("Rp "), F.translate(F.format_number(fee, 2), ",.", ".,"))


def rupiah_plain(fee: Column) -> Column:
    """'Rp 15000.00': two decimals, no grouping."""
    return F.concat(F.lit("Rp "), fee.cast("decimal(20,2)").cast("string"))


def clock(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(ts, pattern)
