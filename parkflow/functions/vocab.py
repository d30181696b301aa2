"""Vocabulary normalisation for the messy text columns of the parking tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local-language vehicle type words and their canonical names.
VEHICLE_TYPE_ALIASES = {"MOBIL": "CAR", "MOTOR": "MOTORCYCLE", "TRUK": "TRUCK"}
# Ticket status words written by the entry and exit paths and their canonical names.
STATUS_ALIASES = {"MASUK": "ACTIVE", "KELUAR": "COMPLETED"}
# Types a vehicle or spot may be registered with.
VEHICLE_TYPES = ("CAR", "MOTORCYCLE", "TRUCK")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character Python's str.isspace() accepts: the white space str.strip() removes.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, as Python's str.strip does (no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def _alias(c: Column, aliases: dict[str, str]) -> Column:
    """c mapped through `aliases`, unchanged when it has no alias (c is evaluated once per lookup)."""
    lookup = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, c), c)


def vehicle_type(c: Column | str) -> Column:
    """Trimmed, upper-cased vehicle type with MOBIL, MOTOR and TRUK mapped to CAR, MOTORCYCLE and TRUCK."""
    return _alias(F.upper(strip(c)), VEHICLE_TYPE_ALIASES)


def status(c: Column | str) -> Column:
    """Trimmed, upper-cased ticket status with MASUK read as ACTIVE and KELUAR as COMPLETED."""
    return _alias(F.upper(strip(c)), STATUS_ALIASES)


def plate_key(c: Column | str) -> Column:
    """Plate text with every white space character removed, upper-cased: the key exits look plates up by."""
    return F.upper(F.translate(_col(c), WHITESPACE, ""))


def blank_to_null(c: Column | str) -> Column:
    """NULL for a value that is NULL or empty after trimming; the value as stored otherwise."""
    c = _col(c)
    return F.when(strip(c) == "", F.lit(None).cast("string")).otherwise(c)


def with_fallback(c: Column | str, default: str) -> Column:
    """The stored value unless it is NULL or blank, then the display default."""
    return F.coalesce(blank_to_null(c), F.lit(default))
