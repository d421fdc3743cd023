"""Derive the entities referenced in the raw sheets, before any sector-specific filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from gridframe.functions.names import make_entity_struct, recode
from gridframe.operators.entities import CONVERSION_CLASS, derive_implied_entities
from gridframe.sources.sheets import is_labelled
from gridframe.sources.tables import read_tables

# Sheet name -> target dataset.
CONVERSION_SHEETS = {
    "gas_conversion": "gas",
    "heat_technologies": "heat",
    "industry_inputs": "industry",
}
CAPACITY_SHEETS = {
    "ch4_supply": "gas",
    "h2_supply": "gas",
    "heat_stock": "heat",
    "industry_capacity": "industry",
}


def derive_sheet_entities(
    catalogue_cells: DataFrame, regional_cells: DataFrame
) -> DataFrame:
    """Return the distinct objects and relationships implied by conversion and capacity rows, regardless of amount."""

    def select_entities(
        cells: DataFrame, sheets: dict[str, str], entity: Column
    ) -> DataFrame:
        labelled = cells.filter(is_labelled(*sheets)).select(
            recode("sheet", sheets).alias("dataset"), entity.alias("line")
        )
        return labelled.select("dataset", "line.*")

    conversions = select_entities(
        catalogue_cells,
        CONVERSION_SHEETS,
        make_entity_struct(CONVERSION_CLASS, "key_a", "item", "key_b"),
    )
    capacities = select_entities(
        regional_cells,
        CAPACITY_SHEETS,
        make_entity_struct("technology__region", "item", "region_code"),
    )
    return derive_implied_entities(conversions.unionByName(capacities))


def emit_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`derive_sheet_entities` on the tables in ``input_dir``."""
    return derive_sheet_entities(
        *read_tables(spark, input_dir, "catalogue_cells", "regional_cells")
    )
