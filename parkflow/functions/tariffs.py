"""Parking tariffs as column expressions over exact microsecond durations.

The site has charged stays in five different ways over time; each is kept as
its own expression, with its rates as parameters:

* pro rata per hour by vehicle type, to the cent (desk session model) or to the
  whole rupiah (backup exit desk), ties to even;
* four tiers by duration (ticket exit API and open-ticket estimates);
* a base fee plus a step per whole hour after the first (web checkout);
* the same base-plus-step form with a per-type rate card (exit booth).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import MICROS_PER_HOUR, round_half_even_div, whole_hours

MONEY = "decimal(10,2)"

# Pro-rata hourly rates in rupiah, and the rate for any other type.
PRORATA_RATES = {"CAR": 5000, "MOTORCYCLE": 2500}
PRORATA_OTHER_RATE = 10000

# Tiered tariff: (upper bound in hours, inclusive, fee) and the fee above the last bound.
TIERS = ((1, 3000), (2, 6000), (4, 10000))
TIER_ABOVE = 15000

# Web checkout: base fee and step per whole hour after the first.
INCREMENTAL_BASE = 5000
INCREMENTAL_STEP = 2000

# Exit booth rate card: (base, step) per type; every other type pays the motorcycle rate.
BOOTH_RATE_CARD = {"CAR": (4000, 2000), "MOTORCYCLE": (2500, 1000)}
BOOTH_DEFAULT = (2500, 1000)


def hourly_rate(vtype: Column, rates: Mapping[str, int] = PRORATA_RATES, other: int = PRORATA_OTHER_RATE) -> Column:
    """The pro-rata rate for a vehicle type; unknown and NULL types pay the other rate."""
    out = None
    for name, rate in rates.items():
        out = F.when(vtype == name, F.lit(rate)) if out is None else out.when(vtype == name, F.lit(rate))
    return out.otherwise(F.lit(other)).cast("int")


def prorata_cents(micros: Column, rate: Column) -> Column:
    """micros * rate / 1 h in cents, rounded with ties to even, exactly (a long)."""
    return round_half_even_div(micros * rate.cast("long"), MICROS_PER_HOUR // 100)


def prorata(micros: Column, rate: Column) -> Column:
    """Pro-rata fee to the cent: hours * rate rounded to 2 places, ties to even. No minimum or cap."""
    return (prorata_cents(micros, rate).cast("decimal(20,0)") / 100).cast(MONEY)


def prorata_whole(micros: Column, rate: Column) -> Column:
    """Pro-rata fee rounded to a whole rupiah with ties to even."""
    return round_half_even_div(micros * rate.cast("long"), MICROS_PER_HOUR).cast(MONEY)


def tiered(micros: Column, tiers: Sequence[tuple[int, int]] = TIERS, above: int = TIER_ABOVE) -> Column:
    """Four-tier fee by duration with inclusive upper bounds; negative durations pay the first tier."""
    out = None
    for hours, fee in tiers:
        cond = micros <= F.lit(hours * MICROS_PER_HOUR)
        out = F.when(cond, F.lit(fee)) if out is None else out.when(cond, F.lit(fee))
    return out.otherwise(F.lit(above)).cast(MONEY)


def incremental(micros: Column, base: int | Column = INCREMENTAL_BASE, step: int | Column = INCREMENTAL_STEP) -> Column:
    """base + max(0, whole hours - 1) * step: the first step comes at 2 h."""
    base = F.lit(base) if isinstance(base, int) else base
    step = F.lit(step) if isinstance(step, int) else step
    extra = F.greatest(whole_hours(micros) - 1, F.lit(0))
    return (base + extra * step).cast(MONEY)


def booth_rate(vtype: Column, card: Mapping[str, tuple[int, int]] = BOOTH_RATE_CARD,
               default: tuple[int, int] = BOOTH_DEFAULT) -> tuple[Column, Column]:
    """(base, step) of the exit booth rate card for a normalised vehicle type."""
    base = step = None
    for name, (b, s) in card.items():
        cond = vtype == name
        base = F.when(cond, F.lit(b)) if base is None else base.when(cond, F.lit(b))
        step = F.when(cond, F.lit(s)) if step is None else step.when(cond, F.lit(s))
    return base.otherwise(F.lit(default[0])), step.otherwise(F.lit(default[1]))


def booth(micros: Column, vtype: Column) -> Column:
    """Exit booth fee: the base up to 1 h, then base + (whole hours - 1) * step."""
    base, step = booth_rate(vtype)
    extra = F.when(micros <= F.lit(MICROS_PER_HOUR), F.lit(0)).otherwise(whole_hours(micros) - 1)
    return (base + extra * step).cast(MONEY)


def live_estimate(stored_fee: Column, micros: Column) -> Column:
    """The open-ticket fee shown live: a stored fee that is neither NULL nor 0, else the tiered tariff."""
    return F.when(stored_fee.isNotNull() & (stored_fee != 0), stored_fee.cast(MONEY)).otherwise(tiered(micros))
