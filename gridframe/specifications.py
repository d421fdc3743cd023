"""Reference specifications for the jobs, written as DuckDB SQL over the input tables.

The statements live in the ``sql`` directories next to the jobs. Tests validate job output against them; the jobs
never run them. A statement can reference another as a subquery by putting its name in double braces.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def available() -> dict[str, Path]:
    """Return a mapping of statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining the statements it references."""
    sql = available()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )
