from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from gridframe.biomass import harmonise
from gridframe.sources.snapshots import require_latest_snapshot
from tests.tables import to_multiset, cells, region, collect_multiset, make_square


def read_csv_rows(directory):
    return [
        row
        for part_file in Path(directory).glob("*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_merges_three_sources_exports_csv_and_logs_missing_costs(
    spark, folder, output_dir, caplog
):
    slurry = {"item": "slurry", "key_a": "GAS", "scenario": "High", "data_year": 2020}
    folder.add(
        "catalogue_cells",
        cells("biomass_types", {"maximum": 20, "main_category": "forest"}, item="1131")
        + cells("biomass_types", {"maximum": 10, "main_category": "waste"}, item="6131")
        + cells("biomass_commodities", {"code": 61}, item="slurry", key_a="GAS")
        + cells("canton_types", {"type_code": 1131, "cost": -0.8661}, item="Stem wood"),
    )
    folder.add(
        "regional_cells",
        cells("dm_HIGH_2020_kton", {"1131": 200, "6131": 1}, region_code="DE000011")
        + cells("rs_cost_2020_euro", {"1131": 40}, region_code="DE000011")
        + cells(
            "TheoreticalPotential_GJ",
            {"Stem wood": 5e5, "Total": 9},
            region_code="CH000011",
        )
        + cells("bio_potential", {"PJ": 3}, region_code="NO", **slurry)
        + cells("bio_potential", {"PJ": 6}, region_code="ME", **slurry)
        + cells("bio_potential", {"PJ": 9}, region_code="CH00001", **slurry)
        + cells("bio_cost", {"cost": 0}, region_code="NO00001", **slurry)
        + cells("bio_country_cost", {"cost": 5}, region_code="NO", **slurry),
    )
    folder.add(
        "geo_regions",
        [
            region("DE000011", "nuts3", bidding_zone=zone)
            for zone in ("DE-0000", "DE-0001")
        ],
    )
    facts = harmonise.biomass_harmonise(spark, folder.path, output_dir)
    assert collect_multiset(
        facts,
        "nuts2",
        "bidding_zone",
        "type_code",
        "main_category",
        "quantity",
        "ncv",
        "cost",
    ) == to_multiset(
        [
            ("DE00001", "DE-0000", 1131, "forest", 4, 20, 2),
            ("CH00001", None, 1131, "forest", 0.5, 20, -1),
            ("-", "NO", 6100, "waste", 3, 10, 5),
            ("ME11", None, 6100, "waste", 6, 10, None),
        ]
    )
    snapshot = require_latest_snapshot(spark, output_dir, "biomass_facts")
    assert len(read_csv_rows(snapshot.folder("energy_csv"))) == 4
    assert [
        row["mass_kton"] for row in read_csv_rows(snapshot.folder("dry_mass_csv"))
    ] == ["200.0"]
    assert "facts_without_cost: 1 rows" in caplog.text
