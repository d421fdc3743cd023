"""Unpivot DataFrames from wide to long format."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.horizon import PLAN_YEARS, period

PeriodRow = tuple[str, str | None, Column]


def stack(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    output_cols: Sequence[str],
    rows: Sequence[Sequence[object]],
) -> DataFrame:
    """Unpivot each input row into the given ``rows``, dropping those whose last value is null.

    ``output_cols`` names the values in each row. A value is either a Column or a Python literal.
    """
    exprs = [
        value if isinstance(value, Column) else F.lit(value)
        for row in rows
        for value in row
    ]
    return df.select(
        *id_cols, F.stack(F.lit(len(rows)), *exprs).alias(*output_cols)
    ).filter(f"{output_cols[-1]} IS NOT NULL")


def build_period_rows(
    param: str, amount_fn: Callable[[int], Column]
) -> list[PeriodRow]:
    """Build one (param, period, amount) row for each planning year."""
    return [(param, period(year), amount_fn(year)) for year in PLAN_YEARS]


def unpivot_periods(
    df: DataFrame, id_cols: Sequence[Column | str], rows: Sequence[PeriodRow]
) -> DataFrame:
    """Unpivot to ``param``, ``period`` and ``amount`` columns using :func:`stack`."""
    return stack(df, id_cols, ("param", "period", "amount"), rows)


def collapse_constant_series(
    param: str, amount_fn: Callable[[int], Column]
) -> list[PeriodRow]:
    """Build the rows of a period series, collapsing it to a scalar when all periods have the same value.

    The series is dropped unless it has no nulls and its first value is positive.
    """
    series = F.array(*(amount_fn(year) for year in PLAN_YEARS))
    is_valid = (series[0] > 0) & (F.size(F.array_compact(series)) == len(PLAN_YEARS))
    is_constant = F.array_min(series) == F.array_max(series)
    is_varying = is_valid & ~is_constant
    return [
        (param, None, F.when(is_valid & is_constant, series[0])),
        *build_period_rows(param, lambda year: F.when(is_varying, amount_fn(year))),
    ]


def interpolate_period(
    df: DataFrame, id_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Build a period series from its endpoints; the middle period is their mean and is flagged ``interpolated``."""
    start, middle, end = map(period, PLAN_YEARS)
    rows = [
        (start, False, F.col(start_col)),
        (middle, True, F.expr(f"({start_col} + {end_col}) / 2")),
        (end, False, F.col(end_col)),
    ]
    series = stack(df, id_cols, ("period", "interpolated", "amount"), rows)
    return series.select(*id_cols, "period", "amount", "interpolated")
