"""Helpers for building minimal XLSX workbooks in tests."""

from __future__ import annotations

import io
from zipfile import ZipFile


def build_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_tags = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    rels = [
        f'<Relationship Id="r{n}" Type="{rels_ns}/worksheet" Target="/xl/{n}.xml"/>'
        for n in range(len(sheets))
    ]
    rels.append(
        f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="strings.xml"/>'
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="{rels_ns}"><sheets>{sheet_tags}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(rels)}</Relationships>",
        )
        archive.writestr("xl/strings.xml", f"<sst {xmlns}>{shared_strings}</sst>")
        for n, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/{n}.xml",
                f"<worksheet {xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def build_sheet_xml(rows: dict[int, list]) -> str:
    """Build sheet XML without cell references, so each cell's column is inferred from its position."""

    def build_cell_xml(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        if isinstance(value, bool):
            return f'<c t="b"><v>{int(value)}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(
        f'<row r="{row_no}">{"".join(map(build_cell_xml, values))}</row>'
        for row_no, values in rows.items()
    )
