"""SQL expressions for parsing CSV records in a column. The ``has_semicolons`` column selects ``;`` or ``,`` as delimiter.

A field is quoted only if it starts with a quote, and escapes embedded quotes by doubling them. Other quotes are literal.
"""

from __future__ import annotations

from collections.abc import Callable

DELIMITERS = (";", ",")

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'


def _branch_on_delimiter(build_sql: Callable[[str], str]) -> str:
    return f"IF(has_semicolons, {', '.join(map(build_sql, DELIMITERS))})"


def _valid_field_pattern(delimiter: str) -> str:
    return rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^{delimiter}]*+)'


def split_fields(record: str) -> str:
    """Return SQL that splits a record into unquoted fields. Regex extraction is only used for records with quotes."""

    def build_split_sql(delimiter: str) -> str:
        field_pattern = rf'({_OPEN_QUOTED_FIELD_PATTERN}"|[^{delimiter}]*+){delimiter}'
        unquote_sql = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
        extract_sql = f"transform(regexp_extract_all(concat({record}, '{delimiter}'), r'{field_pattern}', 1), field -> {unquote_sql})"
        return f"""IF(contains({record}, '"'), {extract_sql}, split({record}, '{delimiter}'))"""

    return _branch_on_delimiter(build_split_sql)


def is_well_quoted(record: str) -> str:
    """Return SQL that checks every quoted field ends with its closing quote, ignoring a trailing carriage return."""

    def build_check_sql(delimiter: str) -> str:
        record_pattern = rf"^(?:{_valid_field_pattern(delimiter)}{delimiter})*+{_valid_field_pattern(delimiter)}\r?\z"
        return (
            f"""(NOT contains({record}, '"') OR {record} RLIKE r'{record_pattern}')"""
        )

    return _branch_on_delimiter(build_check_sql)


def ends_in_quotes(line: str, delimiter: str | None = None) -> str:
    """Return SQL that checks whether the first line of a record is valid so far but ends inside a quoted field."""
    if delimiter is None:
        return _branch_on_delimiter(lambda sep: ends_in_quotes(line, sep))
    return rf"""(contains({line}, '"') AND {line} RLIKE r'^(?:{_valid_field_pattern(delimiter)}{delimiter})*+{_OPEN_QUOTED_FIELD_PATTERN}\z')"""
