"""Test the file readers against Python's standard parsers, using sample files and synthetic edge cases."""

from __future__ import annotations

import csv
import json
import math
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridframe.biomass.harmonise import build_regional_facts
from gridframe.sources import delimited, loading, polygons, workbooks
from gridframe.sources.snapshots import require_latest_snapshot
from gridframe.sources.tables import read_table
from gridframe.store import packed
from gridframe.streaming.files import loaded, stream_matrix_files
from tests.books import build_sheet_xml, build_workbook
from tests.tables import (
    INF,
    at,
    to_multiset,
    cells,
    point,
    collect_multiset,
    make_square,
)

EDGE_CASE_FILES = {
    "matrix/quoted.csv": '\ufefft;"A;1";"B ""x"""\r\n"2009-01-01 00:00:00+01:00";"1,5";" 2.5 "\r\n\r\ntotal;1;\r\nx;1',
    "matrix/empty.csv": "",
    "matrix/header_only.csv": ",A,B\n",
    "matrix/one_column.csv": "time\n2009-01-01 00:00:00\n",
    "matrix/latin.csv": b",K\xf6ln\n2009-02-30 00:00:00,1e999\n2009-02-28T00:00:00,1,2\n",
    "matrix/old/nested.csv": ",A\n2009-01-01 00:00:00,1\n",
    "transport/A_car_2030_weekly.csv": "week,H2,diesel\n1,1\n1,2,\n1,3,3\n0,4,4\n54,5,5\n2.0,6,6\n53,n/a,7\n",
    "transport/A_big_car_2030_weekly.csv": "week,H2\n1,1\n",
    "transport/A_car_30_weekly.csv": "week,H2\n1,1\n",
    "exports/mixed.json": json.dumps(
        {
            "parameter_values": [
                [
                    "c",
                    ["a", "b"],
                    "p",
                    {"type": "map", "data": {"z": "5", "a": 5, "m": None, "é": 1e-7}},
                    "Base",
                ],
                ["c", '["a"]', "p", '{"type": "map"}', None],
                [
                    "c",
                    "a",
                    "p",
                    {"type": "array", "data": [1.5, 'say "2"', None]},
                    "Base",
                ],
                [
                    "c",
                    "a",
                    "p",
                    {"type": "time_series", "data": [["t1", -0.1], ["t0", "x"]]},
                    "Base",
                ],
                ["c", "a", "p", {"type": "map", "data": {}}, "Base"],
                ["c", "a", "p", None, "Base"],
            ]
        }
    ),
    "exports/trailing.json": '{"parameter_values": [["c", "a", "p", 1, "Base"]]} and more',
    "exports/empty.json": "",
    "shapes/mixed.geojson": json.dumps(
        {
            "type": "FeatureCollection",
            "features": [
                {"properties": None, "geometry": None},
                {
                    "properties": {"id": "Z", "level": "Zone"},
                    "geometry": {"type": "Polygon", "coordinates": [[]]},
                },
                {
                    "properties": {"id": "H", "level": "zone"},
                    "geometry": {
                        "coordinates": [make_square(-1, -2, 4), make_square(0, 0, 1)],
                        "type": "Polygon",
                    },
                },
            ],
        }
    ),
    "shapes/cut.geojson": '{"type": "FeatureCollection", "features": [{"properties": {"id": "A", "level": "zone"}},',
}


@pytest.fixture
def files(folder, medium_dir):
    """Add the sample and edge-case files to the source table in ``folder`` and return their bytes by path."""
    samples = pq.read_table(f"{medium_dir}/source_files.parquet").to_pylist()
    payloads = {row["file_path"]: row["payload"] for row in samples} | EDGE_CASE_FILES
    folder.add_files(payloads)
    return {
        path: payload.encode() if isinstance(payload, str) else payload
        for path, payload in payloads.items()
    }


def match_files(files, pattern):
    return [
        (match, payload)
        for path, payload in files.items()
        if (match := re.fullmatch(pattern, path))
    ]


def parse_csv_lines(payload):
    header, *lines = re.split(r"\r?\n", payload.decode("utf-8-sig", "replace"))
    delimiter = ";" if ";" in header else ","
    columns = next(csv.reader([header], delimiter=delimiter))
    numbered_lines = (
        (line_no, line) for line_no, line in enumerate(lines, 2) if line.strip()
    )
    return columns, [
        (line_no, next(csv.reader([line], delimiter=delimiter)))
        for line_no, line in numbered_lines
    ]


def number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_time_label(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d([+-]\d\d:\d\d)?", text):
        try:
            ts = datetime.fromisoformat(text)
        except ValueError:
            return None
        return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts
    return None


def documents(files, pattern):
    parsed = {}
    for match, payload in match_files(files, pattern):
        try:
            parsed[match[0]] = json.loads(payload)
        except ValueError:
            parsed[match[0]] = None
    return {path: doc for path, doc in parsed.items() if doc}, to_multiset(
        (path,) for path, doc in parsed.items() if not doc
    )


def test_matrix_scan_parses_cells_and_quarantines_malformed_lines(
    spark, folder, files, output_dir
):
    expected, malformed = [], []
    for match, payload in match_files(files, r"matrix/[^/]*\.csv"):
        header, lines = parse_csv_lines(payload)
        for line_no, fields in lines:
            ts = parse_time_label(fields[0])
            if len(fields) == len(header):
                expected += [
                    (match[0], line_no, name, ts, number(cell))
                    for name, cell in zip(header[1:], fields[1:])
                ]
            if len(fields) != len(header) or ts is None:
                malformed.append((match[0], line_no))
    assert collect_multiset(
        delimited.scan_csv_matrices(spark, folder.path, output_dir)
    ) == to_multiset(expected)
    quarantined_df = require_latest_snapshot(spark, output_dir, "matrix_scan").read(
        "malformed_lines"
    )
    assert collect_multiset(quarantined_df, "file_path", "line_no") == to_multiset(
        malformed
    )


def test_matrix_stream_reports_each_file_exactly_once(spark, folder, files, output_dir):
    stream_matrix_files(spark, folder.path, output_dir)
    late_files = {"matrix/late.csv": b",A\n2009-01-01 00:00:00,\n"}
    folder.add_files(late_files)
    expected, cell_count = [], 0
    for match, payload in match_files(files | late_files, r"matrix/[^/]*\.csv"):
        header, lines = parse_csv_lines(payload)
        valid_rows = [
            fields
            for _, fields in lines
            if len(fields) == len(header) and parse_time_label(fields[0])
        ]
        amounts = [number(cell) for fields in valid_rows for cell in fields[1:]]
        timestamps = [parse_time_label(fields[0]) for fields in valid_rows]
        time_range = (min(timestamps, default=None), max(timestamps, default=None))
        expected.append(
            (
                match[0],
                len(valid_rows),
                len(lines) - len(valid_rows),
                amounts.count(None),
                *time_range,
            )
        )
        cell_count += len(amounts)
    assert collect_multiset(
        stream_matrix_files(spark, folder.path, output_dir)
    ) == to_multiset(expected)
    assert loaded(spark, output_dir, "cells").count() == cell_count
    assert loaded(spark, output_dir, "quarantine").count() == sum(
        row[2] for row in expected
    )


def test_weekly_scan_parses_valid_rows_and_reports_skipped_input(
    spark, folder, files, output_dir
):
    expected, skipped_count = {}, 0
    for match, payload in match_files(
        files, r"transport/([^_]+)_([^_]+)_(\d{4})_weekly\.csv"
    ):
        header, lines = parse_csv_lines(payload)
        rows_by_week = {}
        for _, fields in lines:
            if (
                len(fields) == len(header)
                and fields[0].isdigit()
                and 1 <= int(fields[0]) <= 53
            ):
                rows_by_week.setdefault(int(fields[0]), fields)
        skipped_count += len(lines) - len(rows_by_week)
        for week, fields in rows_by_week.items():
            for fuel, cell in zip(header[1:], fields[1:]):
                expected[match[1], match[2], int(match[3]), week, fuel] = number(cell)
    result = delimited.scan_file_set(spark, folder.path, output_dir)
    assert collect_multiset(result) == to_multiset(
        (*key, amount) for key, amount in expected.items()
    )
    snapshot = require_latest_snapshot(spark, output_dir, "weekly_scan")
    assert snapshot.read("skipped_lines").count() == skipped_count
    assert ("transport/A_car_30_weekly.csv",) in collect_multiset(
        snapshot.read("ignored_files")
    )


def test_readers_return_no_rows_without_input_files(spark, folder):
    readers = (
        delimited.scan_file_set,
        delimited.scan_csv_matrices,
        polygons.scan_polygons,
        workbooks.workbook_tables,
    )
    assert all(
        reader(spark, folder.path).isEmpty()
        for reader in (*readers, packed.unpack_values, stream_matrix_files)
    )


def test_matrix_scan_reads_raw_file_directory(spark, tmp_path):
    root = tmp_path / "raw files"
    (root / "matrix").mkdir(parents=True)
    (root / "matrix" / "load 1.csv").write_text(",A\n2009-01-01 00:00:00,1.5\n")
    result = delimited.scan_csv_matrices(spark, str(root))
    assert collect_multiset(result) == to_multiset(
        [("matrix/load 1.csv", 2, "A", at("2009-01-01"), 1.5)]
    )


def test_split_matrix_reads_match_whole_file_reads(
    spark, folder, files, tmp_path, session_settings
):
    for path, payload in files.items():
        (tmp_path / "raw" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / path).write_bytes(payload)
    select_exprs = (
        "file_path",
        "line_no",
        "line",
        "to_json(header)",
        "is_complete",
        "ts",
    )
    expected = collect_multiset(
        delimited.read_matrix_lines(spark, folder.path).selectExpr(*select_exprs)
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "20000"})
    assert (
        collect_multiset(
            delimited.read_matrix_lines(spark, str(tmp_path / "raw")).selectExpr(
                *select_exprs
            )
        )
        == expected
    )


def test_polygon_scan_summarises_zones_and_reports_unparseable_files(
    spark, folder, files, output_dir
):
    collections, unparseable = documents(files, r"shapes/.*\.geojson")
    expected = []
    for path, collection in collections.items():
        for feature_no, feature in enumerate(collection["features"], 1):
            properties = feature["properties"] or {}
            geometry = feature["geometry"] or {}
            if properties.get("level") == "zone" and "Polygon" in geometry.get(
                "type", ""
            ):
                parts = (
                    [geometry["coordinates"]]
                    if geometry["type"] == "Polygon"
                    else geometry["coordinates"]
                )
                lons, lats = zip(
                    *(vertex for rings in parts for ring in rings for vertex in ring)
                )
                counts = (len(parts), sum(len(rings) - 1 for rings in parts), len(lons))
                expected.append(
                    (
                        path,
                        feature_no,
                        properties["id"],
                        *counts,
                        min(lons),
                        min(lats),
                        max(lons),
                        max(lats),
                    )
                )
    assert collect_multiset(
        polygons.scan_polygons(spark, folder.path, output_dir)
    ) == to_multiset(expected)
    assert (
        collect_multiset(
            require_latest_snapshot(spark, output_dir, "polygons").read(
                "unparseable_files"
            )
        )
        == unparseable
    )


def extract_series_points(value):
    if not isinstance(value, dict):
        return "scalar", [(None, value)]
    data = value["data"]
    if value["type"] == "array":
        return "array", [(None, element) for element in data]
    return value["type"], list(data.items()) if isinstance(data, dict) else data


def test_unpack_flattens_values_and_reports_unparseable_files(
    spark, folder, files, output_dir
):
    exports, unparseable = documents(files, r"exports/.*\.json")
    expected = []
    for path, export in exports.items():
        for entry_no, (entity_class, names, param, value, alternative) in enumerate(
            export["parameter_values"], 1
        ):
            value_type, points = extract_series_points(value)
            metadata = (
                entity_class,
                names if isinstance(names, str) else "|".join(names),
                param,
                alternative,
                value_type,
            )
            for point_no, (index, point_value) in enumerate(points, 1):
                value_fields = (
                    (None, point_value)
                    if isinstance(point_value, str)
                    else (point_value, None)
                )
                expected.append(
                    (path, entry_no, point_no, *metadata, index, *value_fields)
                )
    assert collect_multiset(
        packed.unpack_values(spark, folder.path, output_dir)
    ) == to_multiset(expected)
    assert (
        collect_multiset(
            require_latest_snapshot(spark, output_dir, "unpacked_values").read(
                "unparseable_files"
            )
        )
        == unparseable
    )


def test_unpack_preserves_duplicate_indexes_and_other_value_types(spark, folder):
    duplicate_index_entry = (
        '["c", ["a", "b"], "p", {"type": "map", "data": {"t": 1, "t": 2}}, "Base"]'
    )
    duration_entry = '["c", "a", "step", {"type": "duration", "data": "1h"}, "Base"]'
    folder.add_files(
        {
            "exports/odd.json": f'{{"parameter_values": [{duplicate_index_entry}, {duration_entry}]}}'
        }
    )
    points_df = packed.unpack_values(spark, folder.path)
    assert collect_multiset(
        points_df, "entity", "value_type", "point_no", "amount", "text_value"
    ) == to_multiset(
        [
            ("a|b", "map", 1, 1, None),
            ("a|b", "map", 2, 2, None),
            ("a", "duration", 1, None, "1h"),
        ]
    )


def test_unpack_preserves_numeric_index_literals_and_parses_large_numbers_as_doubles(
    spark, folder
):
    pairs = r'[[2030.0, 1e400], [1e3, "1e400"], [-0, 12345678901234567890123], ["say \"7\"", "Infinity"]]'
    entry = f'["c", ["a", 5], "p", {{"type": "map", "data": {pairs}}}, "Base"]'
    malformed_files = {
        "exports/key.json": '{"parameter_values": [], 1: 2}',
        "exports/zero.json": '{"parameter_values": [01]}',
    }
    folder.add_files(
        {"exports/odd.json": f'{{"parameter_values": [{entry}]}}'} | malformed_files
    )
    points_df, unparseable_df = packed.unpack(folder["source_files"])
    assert collect_multiset(
        points_df.filter("entity = 'a|5'"), "point_index", "amount", "text_value"
    ) == to_multiset(
        [
            ("2030.0", INF, None),
            ("1e3", None, "1e400"),
            ("-0", 1.2345678901234568e22, None),
        ]
        + [('say "7"', None, "Infinity")]
    )
    assert collect_multiset(unparseable_df) == to_multiset(zip(malformed_files))


def test_packed_values_round_trip(spark, folder, medium_dir, output_dir):
    store_rows = pq.read_table(f"{medium_dir}/sector_store.parquet").to_pylist() + [
        point("odd", "c", "e", "text", '[a "quoted"\\ line\n]'),
        point("odd", "c", "e", "endless", INF),
        point("odd", "c", "e", "mixed", 1),
        point("odd", "c", "e", "mixed", 0.1 + 0.2, plan_period='y"2'),
        *[point("odd", "c", "e", "mixed", 5e-324, ts=at("2008-03-30 03:00"))] * 2,
    ]
    folder.add("sector_store", store_rows)
    values_by_key = {}
    for row in (row for row in store_rows if row["param"]):
        index = row.get("plan_period") or (row.get("ts") and row["ts"].isoformat())
        amount = row.get("amount")
        key = (
            row["dataset"],
            row["entity_class"],
            row["elements"],
            row["param"],
            row["alternative"],
        )
        is_finite = amount is not None and math.isfinite(amount)
        values_by_key.setdefault(key, {})[index] = (
            amount if is_finite else row.get("text_value")
        )

    result = packed.pack_values(spark, folder.path, output_dir).collect()
    assert len(result) == len(values_by_key)
    for row in result:
        indexed_points = sorted(
            (index, value) for index, value in values_by_key[row[:5]].items() if index
        )
        expected = (
            ("map", indexed_points)
            if indexed_points
            else ("scalar", list(values_by_key[row[:5]].items()))
        )
        assert extract_series_points(json.loads(row.packed)) == expected
        assert (row.value_type, row.point_count) == (expected[0], len(expected[1]))
        assert row.point_indexes == (
            ",".join(index for index, _ in indexed_points) or None
        )

    export_dir = Path(
        require_latest_snapshot(spark, output_dir, "packed_values").folder("json")
    )
    lines = [
        line
        for part_file in export_dir.glob("dataset=odd/part-*")
        for line in part_file.read_text().splitlines()
    ]
    folder.add_files({f"exports/{i}.json": line for i, line in enumerate(lines)})
    round_trip_df = packed.unpack_values(spark, folder.path).select(
        "param", "point_index", "amount", "text_value"
    )
    assert set(map(tuple, round_trip_df.collect())) == {
        ("text", None, None, '[a "quoted"\\ line\n]'),
        ("endless", None, None, None),
        ("mixed", 'y"2', 0.1 + 0.2, None),
        ("mixed", "2008-03-30T03:00:00", 5e-324, None),
    }


def test_workbook_scan_parses_cells_and_reports_unreadable_files(
    spark, folder, output_dir
):
    shared_strings = '<si><r><t>Kü</t></r><r><t xml:space="preserve">che &amp; </t></r><rPh><t>hint</t></rPh></si>'
    row_xml = (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="e"><v>#N/A</v></c><c r="C3"/><c r="D3" t="b"><v>0</v></c>'
        '<c r="E3" t="str"><f>A3</f><v>x</v></c><c r="F3"><f>1/0</f></c><c r="AB3"><f>1+1</f><v>3</v></c></row>'
    )
    valid_workbook = build_workbook({"Notes": row_xml}, shared_strings)
    corrupt_workbook = build_workbook(
        {"Fine": build_sheet_xml({1: [1]}), "Broken": "<row><c>"}
    )
    folder.add_files(
        {
            "books/a.xlsx": valid_workbook,
            "books/cut.xlsx": valid_workbook[:200],
            "books/late.xlsx": corrupt_workbook,
        }
    )
    assert collect_multiset(
        workbooks.scan_workbooks(spark, folder.path, output_dir)
    ) == to_multiset(
        ("books/a.xlsx", "Notes", 3, *cell)
        for cell in [
            (1, None, "Küche & "),
            (4, None, "false"),
            (5, None, "x"),
            (28, 3, None),
        ]
    )
    unreadable_df = require_latest_snapshot(spark, output_dir, "workbook_scan").read(
        "unreadable_files"
    )
    assert collect_multiset(unreadable_df, "file_path") == to_multiset(
        [("books/cut.xlsx",), ("books/late.xlsx",)]
    )


def test_workbook_tables_are_unpivoted_by_region_and_heading(spark, folder):
    mass_rows = {
        1: ["id", 1131, "empty", None, "flag"],
        2: ["A", 1.5, None, 9, True],
        3: [7, 2, 2],
        4: [True, 3],
        99: ["B"],
    }
    energy_rows = {
        1: ["title", "x"],
        6: [None, "wood"],
        7: ["C", 4],
        32: ["D", "n.a."],
        33: ["total", 4],
    }
    folder.add_files(
        {
            "books/b.xlsx": build_workbook(
                {
                    "dm_GJ": build_sheet_xml(mass_rows),
                    "a_GJ": build_sheet_xml(energy_rows),
                    "other": build_sheet_xml(mass_rows),
                }
            )
        }
    )
    assert collect_multiset(
        workbooks.workbook_tables(spark, folder.path),
        "region_code",
        "heading",
        "amount",
    ) == to_multiset(
        [
            ("A", "1131", 1.5),
            ("A", "flag", None),
            ("B", "1131", None),
            ("B", "flag", None),
        ]
        + [("C", "wood", 4), ("D", "wood", None)]
    )


def test_loads_full_quantity_and_cost_sheets_and_reports_skipped_content(
    spark, folder, output_dir
):
    def make_sheet(header_row, amount):
        region_rows = {
            header_row + 1 + i: [f"DE0000{i:02d}", amount] for i in range(40)
        }
        return build_sheet_xml(
            {
                1: ["Title"],
                header_row: ["id", 1131],
                **region_rows,
                50: ["Sum", 40 * amount],
            }
        )

    sheets = {
        "dm_BASE_2020_kton": make_sheet(1, 200),
        "rs_cost_2020_euro": make_sheet(1, 60),
        "Wood_GJ": make_sheet(6, 1),
    }
    folder.add_files(
        {
            "books/a.xlsx": build_workbook(
                sheets | {"Read me": build_sheet_xml({1: ["a"], 2: ["b"]})}
            )
        }
    )
    regional_cells_df = loading.load_regional_cells(spark, folder.path, output_dir)
    assert collect_multiset(regional_cells_df, "sheet") == dict.fromkeys(
        zip(sheets), 40
    )
    calorific_values_df = folder.add(
        "catalogue_cells", cells("biomass_types", {"typical": 20}, item="1131")
    )
    assert collect_multiset(
        build_regional_facts(regional_cells_df, calorific_values_df), "quantity", "cost"
    ) == {(4, 3): 40}
    skipped_df = (
        require_latest_snapshot(spark, output_dir, "loaded/regional_cells")
        .read("left_out")
        .drop("file_path")
    )
    footers = [(name, 50, "Sum") for name in sheets]
    assert collect_multiset(skipped_df) == to_multiset(
        [*footers, ("Wood_GJ", 1, "Title"), ("Read me", None, None)]
    )
