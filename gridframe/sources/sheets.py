"""Helpers for spreadsheet data stored as one row per cell (``regional_cells`` and ``catalogue_cells``).

The same rules apply to every sheet: a cell is valid if its value and all of the sheet's label columns are
non-null, and cells with the same labels and heading are deduplicated by keeping the lowest ``cell_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import is_finite
from gridframe.horizon import PLAN_YEARS

_REGION_LABELS = ("region_code",)
_REGION_ITEM_LABELS = ("region_code", "item")
_ITEM_LABELS = ("item",)
_FLOW_LABELS = ("item", "key_a", "key_b")

# Label columns that form the row key of each sheet.
SHEET_LABELS = {
    "vre_existing": _REGION_ITEM_LABELS,
    "vre_potential": _REGION_ITEM_LABELS,
    "reservoirs": _REGION_LABELS,
    "pumped_storage": _REGION_LABELS,
    "ch4_supply": _REGION_ITEM_LABELS,
    "h2_supply": _REGION_ITEM_LABELS,
    "ch4_storage": _REGION_ITEM_LABELS,
    "h2_storage": _REGION_ITEM_LABELS,
    "heat_stock": _REGION_ITEM_LABELS,
    "heat_scenarios": (*_REGION_ITEM_LABELS, "scenario", "data_year"),
    "fleet": (*_REGION_ITEM_LABELS, "scenario", "data_year"),
    "fuel_weekly": (*_REGION_ITEM_LABELS, "data_year", "week_no"),
    "nonroad_weekly": (*_REGION_LABELS, "data_year", "week_no"),
    "industry_capacity": (*_REGION_ITEM_LABELS, "key_a", "unit_name"),
    "industry_demand": (*_REGION_LABELS, "key_a", "unit_name"),
    "TheoreticalPotential_GJ": _REGION_LABELS,
    "SustainablePotential_GJ": _REGION_LABELS,
    "bio_potential": (*_REGION_ITEM_LABELS, "key_a", "scenario", "data_year"),
    "bio_cost": (*_REGION_ITEM_LABELS, "key_a", "scenario", "data_year"),
    "bio_country_cost": (*_REGION_LABELS, "key_a", "scenario", "data_year"),
    "inflation": ("data_year",),
    "cost_catalogue": (*_ITEM_LABELS, "data_year"),
    "catalogue_names": _ITEM_LABELS,
    "assumptions": _ITEM_LABELS,
    "power_new": _ITEM_LABELS,
    "vre_costs": _ITEM_LABELS,
    "gas_costs": _ITEM_LABELS,
    "commodities": _ITEM_LABELS,
    "tariffs": _ITEM_LABELS,
    "gas_conversion": _FLOW_LABELS,
    "gas_storage_costs": (*_ITEM_LABELS, "data_year"),
    "heat_technologies": (*_FLOW_LABELS, "data_year"),
    "heat_storage": (*_ITEM_LABELS, "key_b", "data_year"),
    "industry_inputs": _FLOW_LABELS,
    "industry_costs": _ITEM_LABELS,
    "industry_products": _ITEM_LABELS,
    "biomass_types": _ITEM_LABELS,
    "biomass_commodities": (*_ITEM_LABELS, "key_a"),
    "canton_types": _ITEM_LABELS,
}


def is_labelled(*sheets: str) -> Column:
    """Return a predicate matching cells of the given sheets whose label columns are all non-null."""
    conditions = (
        " AND ".join(
            [
                f"sheet = '{sheet}'",
                *(f"{label} IS NOT NULL" for label in SHEET_LABELS[sheet]),
            ]
        )
        for sheet in sheets
    )
    return F.expr(" OR ".join(conditions))


def filter_numeric_cells(cells_df: DataFrame, *sheets: str) -> DataFrame:
    """Return the labelled cells of the given sheets that have a finite ``amount``, including duplicates."""
    return cells_df.filter(is_labelled(*sheets)).filter(is_finite("amount"))


def get_sheet_cells(cells_df: DataFrame, sheet: str) -> DataFrame:
    """Return a sheet's deduplicated numeric cells with their labels, ``heading``, ``amount`` and ``cell_id``."""
    return (
        filter_numeric_cells(cells_df, sheet)
        .groupBy(*SHEET_LABELS[sheet], "heading")
        .agg(
            F.expr("min_by(amount, cell_id) AS amount"),
            F.expr("min(cell_id) AS cell_id"),
        )
    )


def first_cell_value(condition: str, alias: str, value_sql: str = "amount") -> Column:
    """Return an aggregate expression for the value of the first cell (by ``cell_id``) matching ``condition``."""
    return F.expr(f"min_by({value_sql}, IF({condition}, cell_id, NULL)) AS `{alias}`")


def pivot_sheet(cells_df: DataFrame, sheet: str, headings: Sequence[str]) -> DataFrame:
    """Pivot a sheet in a single aggregation: one row per key with any numeric cell, one column per heading."""
    agg_exprs = (
        first_cell_value(f"heading = '{heading}'", heading) for heading in headings
    )
    return (
        filter_numeric_cells(cells_df, sheet)
        .groupBy(*SHEET_LABELS[sheet])
        .agg(*agg_exprs)
    )


def pivot_planning_sheet(
    cells_df: DataFrame, sheet: str, headings: Sequence[str]
) -> DataFrame:
    """Pivot a sheet keyed by year into one ``<heading>_<year>`` column per heading and planning year."""
    group_keys = [label for label in SHEET_LABELS[sheet] if label != "data_year"]
    agg_exprs = (
        first_cell_value(
            f"data_year = {year} AND heading = '{heading}'", f"{heading}_{year}"
        )
        for heading in headings
        for year in PLAN_YEARS
    )
    return (
        filter_numeric_cells(cells_df, sheet)
        .filter(F.col("data_year").isin(*PLAN_YEARS))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def pivot_text_sheet(
    cells_df: DataFrame, sheet: str, headings: Sequence[str]
) -> DataFrame:
    """Pivot text cells like :func:`pivot_sheet`, with one row per key that has text under any of ``headings``."""
    text_df = (
        cells_df.filter(is_labelled(sheet))
        .filter("text_value IS NOT NULL")
        .filter(F.col("heading").isin(*headings))
    )
    agg_exprs = (
        first_cell_value(f"heading = '{heading}'", heading, "text_value")
        for heading in headings
    )
    return text_df.groupBy(*SHEET_LABELS[sheet]).agg(*agg_exprs)


def yearly_headings(*measures: str) -> list[str]:
    """Return a ``<measure>_<year>`` heading for each measure and planning year."""
    return [f"{measure}_{year}" for measure in measures for year in PLAN_YEARS]
