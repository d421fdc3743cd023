"""Conversions to the store's standard units: MW, MWh, tonnes per hour and euro."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions.numbers import round_half_even
from gridframe.horizon import HOURS_PER_YEAR

# (from, to): (multiplier, divisor)
CONVERSIONS = {
    ("GW", "MW"): (1e3, 1),
    ("GWh", "MWh"): (1e3, 1),
    ("TWh", "MWh"): (1e6, 1),
    ("GWh/day", "MW"): (1e3, 24),
    ("PJ", "MWh"): (277777.78, 1),
    ("GJ", "PJ"): (1, 1e6),
    ("MEUR", "EUR"): (1e6, 1),
    ("MEUR/(GWh/day)", "EUR/MW"): (24e3, 1),
    ("kt/year", "t/h"): (1e3, HOURS_PER_YEAR),
    ("1/year", "1/h"): (1, HOURS_PER_YEAR),
}


def convert_units(
    value: str, from_unit: str, to_unit: str, decimals: int | None = None
) -> Column:
    """Convert ``value`` between units, rounding half to even if ``decimals`` is given."""
    multiplier, divisor = (
        (1, 1) if from_unit == to_unit else CONVERSIONS[from_unit, to_unit]
    )
    converted = f"({value}) * {multiplier}D / {divisor}D"
    return (
        F.expr(converted) if decimals is None else round_half_even(converted, decimals)
    )


def annual_to_hourly(value: str, unit_name: str) -> Column:
    """Convert an annual output to a constant hourly rate; units containing ``kt`` are also converted to tonnes."""
    in_kilotonnes = F.expr(f"contains({unit_name}, 'kt')")
    return F.when(in_kilotonnes, convert_units(value, "kt/year", "t/h")).otherwise(
        convert_units(value, "1/year", "1/h")
    )
