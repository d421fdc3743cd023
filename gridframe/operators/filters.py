"""Lenient equality filters for interactive queries."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lenient_filter(
    df: DataFrame, requests: Mapping[str, Mapping[str, object]], strict: bool = False
) -> DataFrame:
    """Return the rows matching each named set of ``column = value`` filters, labelled with ``request_name``.

    Unless ``strict`` is set, a filter is ignored if its value never occurs in its column. One aggregation collects
    an existence flag per filter, so the remaining filters can be pushed down to the scan as literals.
    """
    active = list(
        dict.fromkeys(pair for filters in requests.values() for pair in filters.items())
    )
    if active and not strict:
        exists_flags = df.agg(
            *(F.bool_or(F.col(column) == value) for column, value in active)
        ).first()
        active = [pair for pair, exists in zip(active, exists_flags) if exists]
    predicates = {
        name: reduce(
            operator.and_,
            (F.col(c) == v for c, v in filters.items() if (c, v) in active),
            F.lit(True),
        )
        for name, filters in requests.items()
    }
    matched_request = F.explode(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    return (
        df.filter(reduce(operator.or_, predicates.values()))
        .select(matched_request.alias("request_name"), "*")
        .filter("request_name IS NOT NULL")
    )
