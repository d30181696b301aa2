"""Parsing of the text the gates and desks send: ISO times with optional offsets and JSON payloads.

Everything stays in Spark's built-in expressions (regular expressions, casts,
`from_json`), so parsing runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.vocab import strip

# date, then a space or T, then a time with optional fraction, then an optional +HH:MM / -HH:MM offset.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)([+-]\d{2}:\d{2})?$"


def parse_iso_time(text: Column, site_offset_minutes: int = 0) -> Column:
    """Site time (timestamp_ntz) from ISO text; an offset converts to site time; NULL when unreadable.

    `site_offset_minutes` is the site's own offset from UTC (0 for a UTC site).
    """
    t = strip(text)
    ok = t.rlike(ISO_TIME)
    local = F.concat_ws(" ", F.regexp_extract(t, ISO_TIME, 1), F.regexp_extract(t, ISO_TIME, 2)).try_cast("timestamp_ntz")
    off = F.regexp_extract(t, ISO_TIME, 3)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_min = sign * (F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 5, 2).cast("int"))
    shifted = F.timestamp_add("MINUTE", F.lit(site_offset_minutes) - off_min, local)
    return F.when(~ok, F.lit(None).cast("timestamp_ntz")).when(off == "", local).otherwise(shifted)


def is_json_object(payload: Column) -> Column:
    """True when the whole text is one well-formed JSON object.

    `json_object_keys` is NULL for anything that doesn't begin with an object, but ignores what follows it.
    So the text is also read as the first element of an array, whose second element must then be the next in line.
    """
    followed = F.get_json_object(F.concat(F.lit("["), payload, F.lit(',"the end"]')), "$[1]") == "the end"
    return F.coalesce(F.json_object_keys(payload).isNotNull() & followed, F.lit(False))


def has_key(payload: Column, key: str) -> Column:
    """True when the JSON object has `key` at its top level (with any value, null included)."""
    return F.coalesce(F.array_contains(F.json_object_keys(payload), F.lit(key)), F.lit(False))


def text_fields(payload: Column, fields: list[str], maps: tuple[str, ...] = ()) -> Column:
    """Parse a JSON object into a struct of string fields (numbers keep their text) and string maps."""
    ddl = ", ".join([f"`{f}` string" for f in fields] + [f"`{m}` map<string,string>" for m in maps])
    return F.from_json(payload, ddl, {"mode": "PERMISSIVE"})


def present(c: Column) -> Column:
    """NULL for a missing, null or blank field; otherwise the value as sent."""
    return F.when(strip(c) == "", F.lit(None).cast("string")).otherwise(c)


def whole_number(c: Column) -> Column:
    """A long from text of digits (surrounding blanks allowed), else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]{1,18}$"), t.cast("long"))


def integer_code(c: Column) -> Column:
    """An int from text of an optionally signed integer, else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^-?[0-9]{1,9}$"), t.cast("int"))


INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_type(variant: Column, key: str) -> Column:
    """JSON type of a top-level field of a parsed payload (`try_parse_json`): STRING, BIGINT, DECIMAL(p,s),
    BOOLEAN, OBJECT, ARRAY, VOID for a JSON null, and NULL when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{key}", "variant"))
