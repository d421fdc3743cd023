"""Tests for the plant register, network line, EV profile and sector sheet loaders. All input files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from gridframe.sources.fields import Field
from gridframe.sources.lookups import load_lookup_tables
from gridframe.sources.records import scan_records
from gridframe.sources.registers import (
    PROFILE_FIELDS,
    load_ev_profiles,
    load_network_lines,
    load_plant_register,
)
from gridframe.sources.sector_sheets import REGIONAL, SHEETS, Sheet, load_sector_sheets
from gridframe.sources.snapshots import require_latest_snapshot
from gridframe.sources.tables import read_table
from tests.books import build_sheet_xml, build_workbook
from tests.stopping import stopped_before_writing
from tests.tables import to_multiset, collect_multiset

NOTE_FIELDS = (
    Field("id", "int", required=True),
    Field("a", "string"),
    Field("b", "string"),
)


@pytest.fixture
def raw(tmp_path):
    """Return a function that writes raw input files and returns their root directory."""

    def write_files(files: dict[str, str | bytes]) -> str:
        for name, content in files.items():
            path = tmp_path / "raw" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / "raw")

    return write_files


@pytest.fixture
def splits(session_settings):
    """Return a function that sets the maximum size of an input split, in bytes."""
    return lambda max_bytes: session_settings(
        {"spark.sql.files.maxPartitionBytes": str(max_bytes)}
    )


@pytest.fixture
def report(spark, output_dir):
    """Return a function that collects the source file name and the given columns from a loader's report table."""

    def read_report(loader, table, *columns):
        report_df = require_latest_snapshot(spark, output_dir, f"loaded/{loader}").read(
            table
        )
        return collect_multiset(
            report_df.selectExpr("substring_index(file_path, '/', -1)", *columns)
        )

    return read_report


def to_csv(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def test_multiline_records_spanning_splits_match_csv_module(spark, raw, splits):
    rng = random.Random(4)
    tokens = [
        '"',
        '""',
        ",",
        ";",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        "é😀",
        "x",
        "1,2,3",
        "\\",
    ]
    rows = [
        [n, *("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in "ab")]
        for n in range(150)
    ]
    rows[70][1] = "1,looks,like a record\n" * 60
    files = {
        "a 100%+.csv": "\ufeff" + to_csv([["id", "a", "b"], *rows]),
        "more/é.csv": to_csv(
            [["b", "two\nlines", "a", "id"], *([b, "", a, n] for n, a, b in rows)],
            delimiter=";",
        ),
    }
    splits(400)
    scan = scan_records(spark, [raw(files)], NOTE_FIELDS)
    expected = []
    for name, line_no in (("a 100%+.csv", 2), ("é.csv", 3)):
        for n, a, b in rows:
            expected.append((name, line_no, n, a or None, b or None))
            line_no += 1 + (a + b).count("\n")
    result_df = scan.records.selectExpr(
        "substring_index(file_path, '/', -1)", "line_no", "id", "a", "b"
    )
    assert collect_multiset(result_df) == to_multiset(expected)
    assert (
        scan.malformed.isEmpty() and scan.records.select("block").distinct().count() > 8
    )


def test_malformed_quoting_rejects_only_the_affected_line(spark, raw, splits):
    lines = [
        "id,a,b",
        '1,12" pipe,x',
        '2,"never closed,x',
        "3,plain,x",
        '4,"two',
        'lines",x',
        '5,"closed"late,x',
    ]
    lines += [
        "6,short",
        "",
        '7,"too far,x',
        f"8,{'y' * 90},x",
        '9,apart",x',
        '10,x,"open at the end',
        "11,last,x",
    ]
    splits(40)
    scan = scan_records(
        spark, [raw({"notes.csv": "\n".join(lines)})], NOTE_FIELDS, max_record_lines=2
    )
    assert collect_multiset(scan.records, "id", "a") == to_multiset(
        [
            (1, '12" pipe'),
            (3, "plain"),
            (4, "two\nlines"),
            (8, "y" * 90),
            (9, 'apart"'),
            (11, "last"),
        ]
    )
    quoting_errors = [
        (line_no, lines[line_no - 1], "broken quoting") for line_no in (3, 7, 10, 13)
    ]
    assert collect_multiset(scan.malformed, "line_no", "line", "reason") == to_multiset(
        [*quoting_errors, (8, "6,short", "wrong field count")]
    )


def test_plant_register_preserves_row_order_across_splits(
    spark, raw, splits, output_dir, report
):
    ids = random.Random(1).choices(range(500), k=900)
    large_csv = to_csv(
        [
            ["lat", "Name", "owner", "id", "Capacity"],
            *([1e-7, f' "{n}", é', "x", n, 0] for n in ids),
        ]
    )
    small_csv = (
        "id;Name;Capacity\n7.0;unknown;n/a\nseven;Lost;1\n8;;inf\n9;too;many;fields\n"
    )
    input_dir = raw(
        {
            "plants/b.csv": large_csv,
            "plants/a.csv": small_csv,
            "plants/c.csv": "Name\nx\n",
            "plants/read.me": "id\n1",
        }
    )
    splits(3000)
    result_df = load_plant_register(spark, input_dir, output_dir)
    expected = [
        (7, "unknown", None, None),
        (8, None, None, None),
        *((n, f' "{n}", é', 0, 1e-7) for n in ids),
    ]
    assert collect_multiset(
        result_df, "record_no", "plant_id", "plant_name", "capacity_mw", "lat"
    ) == to_multiset((record_no, *row) for record_no, row in enumerate(expected, 1))
    part_files = sorted(
        Path(
            require_latest_snapshot(spark, output_dir, "loaded/plants").folder(
                "plants.parquet"
            )
        ).glob("*.parquet")
    )
    assert [
        n
        for part_file in part_files
        for n in pq.read_table(part_file)["plant_id"].to_pylist()
    ] == [7, 8, *ids]
    assert report("plants", "quarantine", "line_no", "reason") == to_multiset(
        [("a.csv", 3, "unreadable plant_id"), ("a.csv", 5, "wrong field count")]
    )
    assert report("plants", "unreadable_values", "line_no", "text") == to_multiset(
        [("a.csv", 2, "n/a"), ("a.csv", 4, "inf")]
    )
    assert ("c.csv", "id", True) in report(
        "plants", "absent_columns", "heading", "required"
    )


def test_interrupted_load_preserves_table_and_completed_load_overwrites_it(
    spark, raw, output_dir
):
    input_dir = raw({"old.csv": "id\n1\n2\n", "new.csv": "id\n"})
    load_plant_register(spark, input_dir, output_dir, "old.csv")
    with stopped_before_writing("quarantine"):
        load_plant_register(spark, input_dir, output_dir, "new.csv")
    assert read_table(spark, output_dir, "plants").count() == 2
    assert load_plant_register(
        spark, output_dir, output_dir, f"{input_dir}/new.csv"
    ).isEmpty()
    assert read_table(spark, output_dir, "plants").isEmpty()
    with pytest.raises(FileNotFoundError):
        load_plant_register(spark, input_dir, output_dir)


def test_network_lines_with_different_layouts_load_into_one_table(
    spark, raw, output_dir, report
):
    methane_rows = {
        2: ["capacity", "from_code", "to_code", "op_cost"],
        3: [24, "A", "A"],
        4: [],
        5: [None, " B", None, 0],
    }
    hydrogen_rows = {1: ["from_code", "to_code", "add_2040"], 2: ["B", 17, "many"]}
    files = {
        "lines/power/2.csv": "From_node,To_node,CAPEX (M€/MW/Km)\nB,C,0.5\n,,\nB,C\n",
        "lines/power/1.csv": "To_node;From_node;Capacity (MW)\nB;A;0\n",
        "lines/power/3.csv": "from,To_node\nA,B\n",
        "lines/gas/gas.xlsx": build_workbook(
            {
                "H2_Network": build_sheet_xml(hydrogen_rows),
                "CH4_Network": build_sheet_xml(methane_rows),
                "notes": "",
            }
        ),
        "lines/gas/cut.xlsx": b"PK",
    }
    result_df = load_network_lines(spark, raw(files), output_dir)
    assert collect_multiset(
        result_df,
        "line_id",
        "network",
        "from_code",
        "to_code",
        "capacity",
        "unit_capex",
        "op_cost",
    ) == to_multiset(
        [(1, "power", "A", "B", 0, None, None), (2, "power", "B", "C", None, 0.5, None)]
        + [(3, "CH4", "A", "A", 24, None, None), (4, "CH4", " B", None, None, None, 0)]
        + [(5, "H2", "B", "17", None, None, None)]
    )
    assert set(report("network_lines", "unreadable_files")) == {
        ("3.csv",),
        ("cut.xlsx",),
        ("cargo",),
    }
    assert report("network_lines", "malformed_lines", "line_no") == to_multiset(
        [("2.csv", 4)]
    )
    assert report(
        "network_lines", "unreadable_values", "heading", "text"
    ) == to_multiset([("gas.xlsx", "add_2040", "many")])


def test_ev_profiles_map_columns_by_header_and_flag_incomplete_years(
    spark, raw, output_dir, report
):
    headers = [field.heading for field in PROFILE_FIELDS[1:]]
    incomplete_rows = [
        ["hour", *headers[::-1]],
        [0, *range(7)],
        [0, *range(1, 8)],
        [5, *[""] * 7],
        ["noon", *range(7)],
        [6],
    ]
    files = {
        "transport/Aa_car_2030_profile.csv": to_csv(
            [["", *headers], *([hour, *range(7)] for hour in range(8760))]
        ),
        "transport/Aa_van_2030_profile.csv": to_csv(
            [["", *headers], *([hour, *range(7)] for hour in range(1, 8761))]
        ),
        "transport/Aa_car_2040_profile.csv": to_csv(incomplete_rows),
        "transport/Aa_big_car_2040_profile.csv": to_csv(incomplete_rows),
        "transport/Aa_car_2040_weekly.csv": "week,H2\n1,1\n",
    }
    result_df = load_ev_profiles(spark, raw(files), output_dir)
    assert collect_multiset(
        result_df,
        "region_code",
        "vehicle",
        "plan_year",
        "fixed_charge",
        "connected",
        "complete",
    ) == to_multiset(
        [("Aa", "car", 2030, 0, 6, True), ("Aa", "van", 2030, 0, 6, False)] * 8760
        + [("Aa", "car", 2040, 6, 0, False), ("Aa", "car", 2040, None, None, False)]
    )
    assert report("ev_profiles", "misnamed_files") == to_multiset(
        [("Aa_big_car_2040_profile.csv",)]
    )
    assert {
        line_no for _, line_no in report("ev_profiles", "malformed_lines", "line_no")
    } == {5, 6}
    snapshot = require_latest_snapshot(spark, output_dir, "loaded/ev_profiles")
    assert collect_multiset(snapshot.read("incomplete_years")) == to_multiset(
        [("Aa", "van", 2030, 1), ("Aa", "car", 2040, 8758)]
    )
    assert collect_multiset(snapshot.read("disputed_hours")) == to_multiset(
        [("Aa", "car", 2040, 0)]
    )


def test_sector_sheets_handle_multiple_labels_text_values_and_duplicates(
    spark, raw, output_dir, report
):
    fleet_rows = {
        1: ["total", "data_year", "Zone", "item", "scenario", "item"],
        2: [5, 2030, "A", "car", "low", 9],
        3: [6, "2030", "A", "car", "low", None, "stray"],
        4: [7, "soon", "A", "", "low"],
    }
    rows_without_scenario = {
        1: ["Zone", "item", "data_year", "total"],
        2: ["A", "car", 2030, 4],
    }
    biomass_type_rows = {
        1: ["item", "main_category", "typical _x000D_\n(GJ)"],
        2: [2141, " förest", "12"],
    }
    files = {
        "sheets/b.xlsx": build_workbook(
            {
                "fleet": build_sheet_xml(fleet_rows),
                "biomass_types": build_sheet_xml(biomass_type_rows),
                "notes": build_sheet_xml({1: ["x"]}),
            }
        ),
        "sheets/a.xlsx": build_workbook(
            {"fleet": build_sheet_xml(rows_without_scenario)}
        ),
        "sheets/cut.xlsx": b"PK",
        "sheets/costs_2030.csv": "item,heading,value\nCCGT,FOM,1e1\nCCGT,FOM,n/a\nCCGT,FOM,\n,FOM,inf\n",
        "sheets/costs.csv": "item,heading,value\nCCGT,FOM,1\n",
    }
    labels = {
        "region_code": "Zone",
        "item": "item",
        "scenario": "scenario",
        "data_year": "data_year",
    }
    result_df = load_sector_sheets(
        spark,
        raw(files),
        output_dir,
        sheets=SHEETS | {"fleet": Sheet(REGIONAL, labels)},
    )
    columns = (
        "sheet",
        "item",
        "scenario",
        "data_year",
        "heading",
        "repeat_no",
        "amount",
        "text_value",
    )
    assert collect_multiset(result_df, *columns) == to_multiset(
        [
            ("fleet", "car", None, 2030, "total", 1, 4, None),
            ("fleet", "car", "low", 2030, "total", 1, 5, None),
            ("fleet", "car", "low", 2030, "item", 1, 9, None),
            ("fleet", "car", "low", 2030, "total", 2, 6, None),
            ("fleet", None, "low", None, "total", 1, 7, None),
            ("biomass_types", "2141", None, None, "main_category", 1, None, " förest"),
            ("biomass_types", "2141", None, None, "typical \r\n(GJ)", 1, None, "12"),
            ("cost_catalogue", "CCGT", None, 2030, "FOM", 1, 10, None),
            ("cost_catalogue", "CCGT", None, 2030, "FOM", 2, None, "n/a"),
            ("cost_catalogue", "CCGT", None, 2030, "FOM", 3, None, None),
            ("cost_catalogue", None, None, 2030, "FOM", 1, None, "inf"),
        ]
    )
    assert set(report("sector_sheets", "unreadable_files")) == {
        ("cut.xlsx",),
        ("costs.csv",),
    }
    assert report("sector_sheets", "unknown_sheets", "sheet") == to_multiset(
        [("b.xlsx", "notes")]
    )
    assert report("sector_sheets", "absent_columns", "heading") == to_multiset(
        [("a.xlsx", "scenario")]
    )
    assert report("sector_sheets", "stray_cells", "text_value") == to_multiset(
        [("b.xlsx", "stray")]
    )
    assert report("sector_sheets", "unreadable_values", "text") == to_multiset(
        [("b.xlsx", "soon")]
    )


def test_lookup_table_row_ids_follow_input_order(spark, raw, output_dir, report):
    crosswalk_csv = "source_level,target_level,source_code,target_code,area\nzone,market,A,M,0.5\nzone,market,,M,1\n"
    files = {
        "lookups/crosswalk.csv/b.csv": crosswalk_csv,
        "lookups/crosswalk.csv/a.csv": "target_code;source_code;target_level;source_level\nM;A;market;zone\n",
        "lookups/model_config.csv": 'kind,item,enabled,positions\nentity,r,yes,"[[1],[2]]"\nentity,r,no,\n',
    }
    result_df = load_lookup_tables(spark, raw(files), output_dir)
    assert collect_multiset(
        result_df, "target", "row_id", "source_code", "area", "enabled", "positions"
    ) == to_multiset(
        [
            ("crosswalk", 1, "A", None, None, None),
            ("crosswalk", 2, "A", 0.5, None, None),
        ]
        + [("model_config", None, None, None, True, "[[1],[2]]")]
    )
    assert report("crosswalk", "quarantine", "line_no", "reason") == to_multiset(
        [("b.csv", 3, "unreadable source_code")]
    )
    assert read_table(spark, output_dir, "zone_sizes").isEmpty()
