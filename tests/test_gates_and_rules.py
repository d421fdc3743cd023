"""Test config filters, mapping rules and data quality checks on synthetic input with hand-computed results."""

from __future__ import annotations

import pytest
from gridframe.quality import catalogue, datasets, geography, totals
from gridframe.sources.snapshots import require_latest_snapshot
from tests.tables import (
    NAN,
    to_multiset,
    cells,
    choice,
    link,
    point,
    region,
    collect_multiset,
    rule,
)

LINE = "region__commodity__region"
OUTPUT = "technology__to_commodity"


@pytest.fixture
def markets(folder):
    """Map half of zone AA1 to market AA-1 and all of zone AA2 to market AA-2. Country BB is not enabled."""
    folder.add(
        "geo_regions", [region(code, "market") for code in ("AA-1", "AA-2", "BB-1")]
    )
    shares = [("AA1", "AA-1", 0.5), ("AA1", "AA-1", 9), ("AA2", "AA-2", 1)]
    folder.add(
        "crosswalk",
        [
            link(zone, market, area=share, population=share)
            for zone, market, share in shares
        ],
    )
    folder.add(
        "model_config",
        [choice("country", "AA"), choice("commodity", "elec", node_type="balance")],
    )
    return folder


def test_totals_check_reports_losses_from_crosswalk_and_filters(spark, markets):
    inflow_rule = rule(
        "regional",
        "hydro",
        "storage__region.inflow",
        "node.flow",
        "[[1]]",
        weight="area",
    )
    markets.add("model_config", [inflow_rule])
    rows = [
        point("hydro", "storage__region", f"lake|{zone}", "inflow", 10)
        for zone in ("AA1", "AA2", "AA9", "BB1")
    ]
    rows += [
        point("hydro", "storage", "lake"),
        point("hydro", "storage__region", "lake|AA1", "storage_capacity", 1),
    ]
    markets.add("sector_store", rows)
    result = totals.check_model_totals(spark, markets.path)
    assert collect_multiset(
        result, "country", "stored", "regridded", "in_model"
    ) == to_multiset([("AA", 30, 15, 5), ("BB", 10, 0, 0)])


def test_integrity_check_reports_each_violation_type(spark, markets):
    declarations = [("a", "technology", "life"), ("b", "technology__region", None)]
    config = [
        choice(
            "declared",
            name,
            dataset="power",
            source_class=entity_class,
            source_param=param,
        )
        for name, entity_class, param in declarations
    ]
    markets.add("model_config", config)
    rows = [point("power", "technology", "pv", "life", 1)] * 2 + [
        point("power", "technology", "pv", "colour", "red")
    ]
    rows += [
        point("power", "technology__region", elements)
        for elements in ("pv|AA-1", "PV|ZZ")
    ]
    markets.add(
        "sector_store",
        [*rows, point("power", "gadget", "g"), point("draft", "gadget", "g")],
    )
    assert collect_multiset(
        datasets.check_integrity(spark, markets.path), "entity", "problem", "detail"
    ) == to_multiset(
        [
            ("pv", "duplicate_key", "life"),
            ("pv", "undeclared_param", "colour"),
            ("g", "undeclared_class", None),
        ]
        + [("PV|ZZ", "unknown_element", "PV"), ("PV|ZZ", "unknown_element", "ZZ")]
    )


def test_reports_missing_values_and_unmapped_params(spark, folder):
    costs = [("y2050", None), ("y2050", None), ("y2040", 0), ("y2030", NAN)]
    rows = [
        point("power", "technology", "pv", "cost", cost, plan_period=period)
        for period, cost in costs
    ]
    folder.add(
        "sector_store",
        [
            *rows,
            *(
                point("power", "technology", name, "note", "")
                for name in ("pv", "wind")
            ),
        ],
    )
    cost_rule, note_rule = (
        rule("fixed", "power", f"technology.{param}", "unit.x", "[[1]]")
        for param in ("cost", "note")
    )
    folder.add("model_config", [cost_rule, note_rule | {"enabled": False}])
    missing_df = datasets.check_missing_values(spark, folder.path)
    assert collect_multiset(missing_df) == to_multiset(
        [("power", "technology", "pv", "cost", 2, 3, "y2030,y2050")]
    )
    assert collect_multiset(
        datasets.check_unmapped_params(spark, folder.path)
    ) == to_multiset([("power", "technology", "note", 2)])


def test_reports_catalogue_and_crosswalk_coverage_gaps(spark, markets):
    item_years = [
        ("pv", 2020),
        ("pv", 2030),
        ("pv", 2040),
        ("PV", 2040),
        ("PV", 2020),
        (None, 2050),
    ]
    markets.add(
        "catalogue_cells",
        (
            cells("cost_catalogue", {"x": None}, item=item, data_year=year)[0]
            for item, year in item_years
        ),
    )
    assert collect_multiset(
        catalogue.check_catalogue_coverage(spark, markets.path)
    ) == to_multiset([("PV", 2030, "2020,2040")])
    markets.add("geo_regions", map(region, ("AA1", "AA2", "AA3")))
    result = geography.check_crosswalk_shares(spark, markets.path)
    assert collect_multiset(result, "source_code", "targets", "area") == to_multiset(
        [("AA1", 1, 0.5), ("AA3", 0, 0)]
    )
