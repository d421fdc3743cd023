"""Unzips one workbook inside a task. Imports nothing from the package, so it can be sent to executors by value."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa

Cell = tuple[int, str, int, int, str, float | None, str | None]

ROWS_PER_BATCH = 50_000
SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "tab_no": pa.int32(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "kind": pa.string(),
        "amount": pa.float64(),
        "text_value": pa.string(),
    }
)


def _iter_elements(book: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """The elements of one kind in a part of the workbook, each released after use."""
    with book.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(string: Element) -> str:
    """The text of all runs. A workbook writes the characters that XML cannot hold as ``_x000D_``."""
    escaped = "".join(
        run.text or ""
        for run in (*string.findall("{*}t"), *string.findall("{*}r/{*}t"))
    )
    return re.sub(
        "_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_",
        lambda code: chr(int(code[1], 16)),
        escaped,
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell: Element, shared: list[str]
) -> tuple[str, float | None, str | None] | None:
    """A cell's kind, number and text; nothing for empty cells and errors."""
    kind = cell.get("t", "n")
    value = cell.findtext("{*}v")
    inline = cell.find("{*}is")
    if inline is not None:
        return "text", None, _extract_text(inline)
    if not value or kind == "e":
        return None
    if kind == "n":
        return "number", float(value), None
    if kind == "b":
        return "boolean", None, "true" if value.strip() in ("1", "true") else "false"
    return "text", None, shared[int(value)] if kind == "s" else value


def iter_cells(payload: bytes) -> Iterator[Cell]:
    """Tab number, sheet name, row, column, kind, number and text of every cell that stores a value."""
    with ZipFile(io.BytesIO(payload)) as book:
        links = list(fromstring(book.read("xl/_rels/workbook.xml.rels")))
        parts = {
            link.get("Id"): posixpath.normpath(
                posixpath.join("/xl", link.get("Target"))
            )[1:]
            for link in links
        }
        string_parts = [
            parts[link.get("Id")]
            for link in links
            if link.get("Type").endswith("/sharedStrings")
        ]
        shared = [
            _extract_text(string)
            for part in string_parts
            for string in _iter_elements(book, part, "si")
        ]
        for tab_no, tab in enumerate(
            fromstring(book.read("xl/workbook.xml")).iterfind("{*}sheets/{*}sheet"), 1
        ):
            part = next(
                parts[value] for name, value in tab.items() if name.endswith("}id")
            )
            row_no = 0
            for row in _iter_elements(book, part, "row"):
                row_no, col_no = int(row.get("r", row_no + 1)), 0
                for cell in row.iterfind("{*}c"):
                    col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
                    if value := _parse_cell_value(cell, shared):
                        yield tab_no, tab.get("name"), row_no, col_no, *value


def _to_record_batches(rows: Iterable[tuple]) -> list[pa.RecordBatch]:
    """Rows in Arrow form, of which only a batch at a time is held as Python objects."""
    rows = iter(rows)
    chunks = iter(lambda: list(islice(rows, ROWS_PER_BATCH)), [])
    return [
        pa.record_batch([list(column) for column in zip(*chunk)], schema=SCHEMA)
        for chunk in chunks
    ]


def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells for batches of files. A file that fails, however late, gives only one row, of kind ``unreadable``."""
    for batch in batches:
        for path, payload in zip(batch["file_path"].to_pylist(), batch["payload"]):
            try:
                cells = _to_record_batches(
                    (path, *cell) for cell in iter_cells(payload.as_py())
                )
            except MemoryError:
                raise
            except Exception as error:
                cells = _to_record_batches(
                    [
                        (
                            path,
                            *[None] * 4,
                            "unreadable",
                            None,
                            f"{type(error).__name__}: {error}",
                        )
                    ]
                )
            yield from cells
