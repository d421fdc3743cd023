"""Column expressions for missing-value handling, rounding and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.horizon import PLAN_YEARS

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_finite(value: str) -> Column:
    """Check whether a value is finite. Uses a range predicate for Parquet pushdown; NaN sorts above infinity."""
    return F.expr(f"({value}) > double('-inf') AND ({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def finite_or_zero(value: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, 0D)")


def nonzero_or_null(value: str) -> Column:
    """Replace non-finite values and 0 with null. Source registers use 0 as a sentinel for unknown values."""
    return F.expr(
        f"CASE WHEN abs({value}) < double('inf') AND ({value}) != 0 THEN {value} END"
    )


def round_half_even(value: str, decimals: int) -> Column:
    """Round half to even in binary arithmetic, as NumPy does. Adding 0 turns -0.0 into 0.0."""
    return F.expr(f"rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D")


def parse_decimal(text: str) -> Column:
    """Parse a decimal string with an optional exponent as a finite double; return null for anything else."""
    number = f"try_cast({text} AS double)"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < double('inf') THEN {number} END"
    )


def sum_over_periods(template: str) -> str:
    """Return SQL that sums ``template`` over the planning years, substituting ``{year}``. Null if any term is null."""
    return "(" + " + ".join(template.format(year=year) for year in PLAN_YEARS) + ")"


def mean_over_periods(template: str) -> str:
    """Return SQL that averages ``template`` over the planning years; see :func:`sum_over_periods`."""
    return f"({sum_over_periods(template)} / {len(PLAN_YEARS)})"
