"""Column specifications for files with a header, and casting of their raw strings to typed values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import parse_decimal


class Field(NamedTuple):
    """A column ``name`` of SQL type ``kind``, located by ``heading``: a header name or a 1-based position.

    If ``heading`` is omitted, the column is matched by ``name``. Files missing a ``required`` column are skipped.
    """

    name: str
    kind: str = "double"
    heading: str | int | None = None
    required: bool = False

    @property
    def title(self) -> str:
        """The column's name in the source file."""
        return self.heading if isinstance(self.heading, str) else self.name

    def value(self) -> Column:
        """Cast the string column ``name`` to the field's type, returning null for empty or unparseable values."""
        if self.kind == "string":
            return F.expr(f"nullif({self.name}, '')")
        if self.kind == "double":
            return parse_decimal(self.name)
        return F.regexp_replace(self.name, r"\.0*\z", "").try_cast(self.kind)


def cast_fields(raw_records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast each field to its type, collecting the non-empty values that fail to parse in ``unreadable``."""
    cast_errors = (
        F.when(
            (F.col(field.name) != "") & field.value().isNull(),
            F.struct(F.lit(field.title), field.name),
        )
        for field in fields
    )
    unreadable = F.array_compact(
        F.array(
            *(
                error.cast("struct<heading: string, text: string>")
                for error in cast_errors
            )
        )
    )
    return raw_records.withColumns(
        {"unreadable": unreadable, **{field.name: field.value() for field in fields}}
    )


def unreadable_values(records: DataFrame) -> DataFrame:
    """Return the values that :func:`cast_fields` could not parse, with their file path and line number."""
    return records.selectExpr("file_path", "line_no", "inline(unreadable)")
