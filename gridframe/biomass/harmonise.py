"""Merge three biomass sources into one fact table, with quantities in PJ and costs in euro per GJ.

The regional source provides dry mass for most of the continent, a cantonal inventory covers Switzerland,
and a coarser third source (the gap-fill source) supplies the data missing from the other two.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.names import country_of, parent_region, recode
from gridframe.functions.numbers import is_finite
from gridframe.functions.units import convert_units
from gridframe.horizon import BASE_YEAR
from gridframe.operators.joins import hierarchical_fallback, nearest_key_join
from gridframe.operators.reshape import stack
from gridframe.operators.sets import first_per_key, union_sources
from gridframe.session import run_concurrently, scratch_scope, stage
from gridframe.sources.sheets import (
    first_cell_value,
    is_labelled,
    filter_numeric_cells,
    get_sheet_cells,
    pivot_sheet,
    pivot_text_sheet,
)
from gridframe.sources.snapshots import publishing
from gridframe.sources.tables import read_tables


class Scenario(NamedTuple):
    """Source-specific labels for one scenario of the fact table."""

    calorific_value: str
    forestry_code: str
    other_code: str
    cantonal_sheet: str
    cost_scenario: str


SCENARIOS = {
    "high": Scenario("maximum", "HIGH", "TECH", "TheoreticalPotential_GJ", "High"),
    "medium": Scenario("typical", "BASE", "BASE", "SustainablePotential_GJ", "Med"),
    "low": Scenario("minimum", "UD06", "UD01", "SustainablePotential_GJ", "Low"),
}
YEARLY_FACTS = "biomass_yearly_facts"
COST_SHEET = "rs_cost_2020_euro"
CANTONAL_YEAR = 2018
LOCAL_COST_PER_EURO = 0.8661
MANURE_AND_SLUDGE_CODE = "61"
# Countries that the gap-fill source reports only at national level, mapped to the suffix that forms their NUTS2 code.
SINGLE_REGION_SUFFIX = {
    "ME": "11",
    "RS": "11",
    "UA": "11",
    "AL": "11",
    "BA": "11",
    "MK": "00",
    "XK": "00",
}

_INPUT_TABLES = ("regional_cells", "catalogue_cells")
_FACT_COLUMNS = ("data_year", "scenario", "type_code", "quantity", "ncv", "cost")
_MASS_SHEET_PATTERN = r"^dm_(.*)_(\d{4})_kton\z"


class FallbackCosts(NamedTuple):
    """Gap-fill source costs per NUTS2 region and per country, also used for the cantonal source."""

    regional: DataFrame
    national: DataFrame


def _matches_year(year: int | None) -> Column:
    return (
        F.col("data_year").isNotNull() if year is None else F.col("data_year") == year
    )


def _select_biomass_cells(regional_cells: DataFrame) -> DataFrame:
    """Return the cells with a finite amount from all sheets used by the three sources."""
    sheet = F.col("sheet")
    is_listed_sheet = sheet.isin(
        COST_SHEET, *(labels.cantonal_sheet for labels in SCENARIOS.values())
    )
    return regional_cells.filter(
        (is_listed_sheet | sheet.startswith("dm_") | sheet.startswith("bio_"))
        & is_finite("amount")
    )


def _select_third_source_cells(regional_cells: DataFrame, sheet: str) -> DataFrame:
    scenario = recode(
        "scenario", {labels.cost_scenario: name for name, labels in SCENARIOS.items()}
    )
    return (
        get_sheet_cells(regional_cells, sheet)
        .withColumn("scenario", scenario)
        .filter("scenario IS NOT NULL")
        .withColumnsRenamed({"item": "bio_name", "key_a": "energy_code"})
    )


def build_fallback_costs(regional_cells: DataFrame) -> FallbackCosts:
    """Build the regional and national cost tables for all years."""

    def select_costs(sheet: str, *keys: str) -> DataFrame:
        cells = _select_third_source_cells(regional_cells, sheet).filter(
            "heading = 'cost'"
        )
        return cells.selectExpr(
            *keys, "energy_code", "scenario", "data_year", "amount AS cost"
        )

    return FallbackCosts(
        regional=select_costs(
            "bio_cost", "region_code AS nuts2", "bio_name", "cell_id"
        ),
        national=select_costs("bio_country_cost", "region_code AS nuts0"),
    )


def _get_calorific_values(catalogue_cells: DataFrame) -> DataFrame:
    """Return the net calorific value (``ncv``, in GJ per tonne) for each ``type_name`` and scenario."""
    scenario = recode(
        "heading", {labels.calorific_value: name for name, labels in SCENARIOS.items()}
    )
    cells = get_sheet_cells(catalogue_cells, "biomass_types").withColumn(
        "scenario", scenario
    )
    return cells.filter("scenario IS NOT NULL").selectExpr(
        "item AS type_name", "scenario", "amount AS ncv", "cell_id"
    )


def build_regional_facts(
    regional_cells: DataFrame, catalogue_cells: DataFrame, year: int | None = BASE_YEAR
) -> DataFrame:
    """Map dry mass and cost per tonne by NUTS3 region and type to scenarios, and convert them to energy units.

    Forestry types (codes starting with 1) read their high and low scenarios from different sheets than other types.
    Pass ``year=None`` to include all years. The same cost sheet applies to every year.
    """
    cells = regional_cells.filter(is_finite("amount")).filter("region_code IS NOT NULL")
    cells = cells.withColumnRenamed("heading", "type_name")
    keys = ["region_code", "type_name"]
    scenario_code, sheet_year = (
        F.regexp_extract("sheet", _MASS_SHEET_PATTERN, group) for group in (1, 2)
    )
    mass_aggs = (
        first_cell_value(
            f"code = IF(startswith(type_name, '1'), '{labels.forestry_code}', '{labels.other_code}')",
            name,
        )
        for name, labels in SCENARIOS.items()
    )
    costs = (
        cells.filter(F.col("sheet") == COST_SHEET)
        .groupBy(keys)
        .agg(first_cell_value("true", "cost_per_tonne"))
    )
    wide_df = (
        cells.filter(F.col("sheet").startswith("dm_"))
        .withColumns({"code": scenario_code, "data_year": sheet_year.try_cast("int")})
        .filter(_matches_year(year))
        .groupBy(*keys, "data_year")
        .agg(*mass_aggs)
        .join(costs, keys, "left")
    )
    scenario_rows = [(name, F.col(name)) for name in SCENARIOS]
    return (
        stack(
            wide_df,
            [*keys, "data_year", "cost_per_tonne"],
            ("scenario", "mass_kton"),
            scenario_rows,
        )
        .join(
            _get_calorific_values(catalogue_cells).filter("ncv > 0"),
            ["type_name", "scenario"],
        )
        .selectExpr(
            "region_code",
            "data_year",
            "try_cast(type_name AS int) AS type_code",
            "scenario",
            "mass_kton",
            "mass_kton * ncv / 1000 AS quantity",
            "ncv",
            "cost_per_tonne / ncv AS cost",
        )
    )


def build_cantonal_facts(
    regional_cells: DataFrame, catalogue_cells: DataFrame, costs: FallbackCosts
) -> DataFrame:
    """Map the cantonal inventory to the common type codes.

    Types mapped to the gap-fill source use its base-year regional cost, falling back to the national cost.
    Other types keep their local cost, converted to euro.
    """
    sheets = dict.fromkeys(labels.cantonal_sheet for labels in SCENARIOS.values())
    wide_df = (
        filter_numeric_cells(regional_cells, *sheets)
        .groupBy("region_code", F.expr("heading AS local_name"))
        .agg(*(first_cell_value(f"sheet = '{sheet}'", sheet) for sheet in sheets))
    )
    scenario_rows = [
        (name, convert_units(labels.cantonal_sheet, "GJ", "PJ"))
        for name, labels in SCENARIOS.items()
    ]
    type_lookup = (
        pivot_sheet(catalogue_cells, "canton_types", ["type_code", "cost"])
        .filter("type_code IS NOT NULL")
        .join(
            pivot_text_sheet(
                catalogue_cells, "canton_types", ["energy_code", "bio_name"]
            ),
            "item",
            "left",
        )
        .selectExpr(
            "item AS local_name",
            "try_cast(type_code AS int) AS type_code",
            "cost AS local_cost",
            "energy_code",
            "bio_name",
        )
    )
    enriched_df = (
        stack(
            wide_df,
            ["region_code", "local_name"],
            ("scenario", "quantity"),
            scenario_rows,
        )
        .join(
            type_lookup.withColumn("type_name", F.expr("string(type_code)")),
            "local_name",
        )
        .join(_get_calorific_values(catalogue_cells), ["type_name", "scenario"], "left")
        .withColumns(
            {"nuts2": parent_region("region_code"), "nuts0": country_of("region_code")}
        )
        .withColumn("data_year", F.lit(BASE_YEAR))
    )
    return (
        hierarchical_fallback(
            enriched_df, "cost", [[costs.regional.drop("cell_id")], [costs.national]]
        )
        .withColumn(
            "cost",
            F.expr(
                f"IF(energy_code IS NULL, local_cost / {LOCAL_COST_PER_EURO}D, cost)"
            ),
        )
        .withColumn("data_year", F.lit(CANTONAL_YEAR))
        .select("region_code", "local_name", *_FACT_COLUMNS)
    )


def build_gap_fill_facts(
    regional_cells: DataFrame,
    catalogue_cells: DataFrame,
    costs: FallbackCosts,
    year: int | None = BASE_YEAR,
) -> DataFrame:
    """Build the facts missing from the other sources: all of Norway, and manure and sludge outside Switzerland.

    A source code may refer to a whole category, so calorific values come from the nearest type code in the catalogue.
    A region without a cost falls back to the first regional cost in its country, then to the national cost.
    """
    code_sql = "string(try_cast(code AS int))"
    commodities = (
        pivot_sheet(catalogue_cells, "biomass_commodities", ["code"])
        .filter("code IS NOT NULL")
        .selectExpr(
            "item AS bio_name",
            "key_a AS energy_code",
            f"try_cast(rpad({code_sql}, greatest(length({code_sql}), 4), '0') AS int) AS type_code",
            f"explode(array{tuple(SCENARIOS)}) AS scenario",
        )
    )
    ncv_lookup = _get_calorific_values(catalogue_cells).withColumn(
        "type_code", F.expr("try_cast(type_name AS int)")
    )
    commodity_ncv = nearest_key_join(
        commodities, ncv_lookup.dropna(), ["scenario"], "type_code", "cell_id", "ncv"
    )
    potentials = (
        _select_third_source_cells(regional_cells, "bio_potential")
        .filter(_matches_year(year))
        .withColumns(
            {"nuts2": F.col("region_code"), "nuts0": country_of("region_code")}
        )
        .join(commodity_ncv, ["bio_name", "energy_code", "scenario"])
        .filter(
            f"nuts0 = 'NO' OR nuts0 != 'CH' AND startswith(string(type_code), '{MANURE_AND_SLUDGE_CODE}')"
        )
    )
    costs_with_country = costs.regional.withColumn("nuts0", country_of("nuts2"))
    country_keys = ["nuts0", "bio_name", "energy_code", "scenario", "data_year"]
    first_country_costs = first_per_key(
        costs_with_country, country_keys, "cell_id", ["cost"]
    )
    return (
        hierarchical_fallback(
            potentials,
            "cost",
            [[costs.regional.drop("cell_id"), first_country_costs], [costs.national]],
        )
        .withColumn(
            "region_code",
            F.concat_ws("", "region_code", recode("region_code", SINGLE_REGION_SUFFIX)),
        )
        .withColumnsRenamed(
            {"bio_name": "item", "energy_code": "key_a", "amount": "quantity"}
        )
        .select("region_code", "item", "key_a", *_FACT_COLUMNS)
    )


def _with_regions(facts: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Add ``nuts1``, ``nuts0`` and the bidding zone of the first matching region."""
    features = geo_regions.filter("geo_level = 'nuts3'")
    zone_lookup = stack(
        features,
        ["feature_id", "bidding_zone"],
        ("is_nuts3", "region_code"),
        [(True, F.col("region_code")), (False, parent_region("region_code"))],
    )
    join_keys = ["is_nuts3", "region_code"]
    return (
        facts.join(
            first_per_key(zone_lookup, join_keys, "feature_id", ["bidding_zone"]),
            join_keys,
            "left",
        )
        .withColumns(
            {"nuts1": parent_region("nuts2"), "nuts0": country_of("region_code")}
        )
        .withColumn("bidding_zone", F.expr("IF(nuts2 = '-', nuts0, bidding_zone)"))
    )


def _with_categories(facts: DataFrame, catalogue_cells: DataFrame) -> DataFrame:
    """Add the category hierarchy; types missing from the catalogue inherit the main category of their category."""
    main_categories = (
        catalogue_cells.filter(is_labelled("biomass_types"))
        .filter("heading = 'main_category' AND text_value IS NOT NULL")
        .selectExpr(
            "item AS type_name",
            "try_cast(left(item, 2) AS int) AS category",
            "cell_id",
            "text_value",
        )
    )
    type_lookup, category_lookup = (
        main_categories.groupBy(key).agg(
            F.expr(f"min_by(text_value, cell_id) AS of_{key}")
        )
        for key in ("type_name", "category")
    )
    return (
        facts.withColumn("type_name", F.expr("string(type_code)"))
        .selectExpr("*", "try_cast(left(type_name, 2) AS int) AS category")
        .selectExpr("*", "try_cast(left(type_name, 3) AS int) AS subcategory")
        .join(type_lookup, "type_name", "left")
        .join(category_lookup, "category", "left")
        .withColumn("main_category", F.coalesce("of_type_name", "of_category"))
    )


def merge_sources(
    regional: DataFrame,
    cantonal: DataFrame,
    gap_fill: DataFrame,
    catalogue_cells: DataFrame,
    geo_regions: DataFrame,
) -> DataFrame:
    """Union the three sources and add region levels and categories. ``-`` marks a level missing from a source."""

    def tag_source(df: DataFrame, stage_name: str, is_nuts3: bool) -> DataFrame:
        return df.selectExpr(
            f"'{stage_name}' AS stage",
            f"{is_nuts3} AS is_nuts3",
            "region_code",
            *_FACT_COLUMNS,
        )

    facts = union_sources(
        tag_source(regional, "biomass_regional", True),
        tag_source(cantonal, "biomass_cantonal", True),
        tag_source(gap_fill, "biomass_gap_fill", False),
    )
    gap_fill_nuts2 = F.expr("IF(length(region_code) = 2, '-', region_code)")
    levels = {
        "nuts3": F.expr("IF(is_nuts3, region_code, '-')"),
        "nuts2": F.when(F.col("is_nuts3"), parent_region("region_code")).otherwise(
            gap_fill_nuts2
        ),
    }
    return _with_categories(
        _with_regions(facts.withColumns(levels), geo_regions), catalogue_cells
    ).select(
        *(
            "stage",
            "data_year",
            "type_code",
            "nuts3",
            "nuts2",
            "nuts1",
            "nuts0",
            "quantity",
            "category",
        ),
        *("subcategory", "scenario", "ncv", "bidding_zone", "main_category", "cost"),
    )


def biomass_regional(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`build_regional_facts` on the tables in ``input_dir``."""
    return build_regional_facts(*read_tables(spark, input_dir, *_INPUT_TABLES)).drop(
        "data_year"
    )


def biomass_cantonal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`build_cantonal_facts` on the tables in ``input_dir``."""
    regional_cells, catalogue_cells = read_tables(spark, input_dir, *_INPUT_TABLES)
    return build_cantonal_facts(
        regional_cells, catalogue_cells, build_fallback_costs(regional_cells)
    ).drop("data_year")


def biomass_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`build_gap_fill_facts` on the tables in ``input_dir``."""
    regional_cells, catalogue_cells = read_tables(spark, input_dir, *_INPUT_TABLES)
    return build_gap_fill_facts(
        regional_cells, catalogue_cells, build_fallback_costs(regional_cells)
    ).drop("data_year")


@scratch_scope()
def _publish_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    name: str,
    year: int | None,
) -> DataFrame:
    """Publish the fact table with its two cost tables and CSV exports of energy and dry mass; return the facts."""
    regional_cells, catalogue_cells, geo_regions = read_tables(
        spark, input_dir, *_INPUT_TABLES, "geo_regions"
    )
    regional_cells = stage(_select_biomass_cells(regional_cells), "biomass")
    with publishing(spark, output_dir, name, year=year) as snapshot:
        computed_costs = build_fallback_costs(regional_cells)
        regional, *staged_costs = snapshot.write_together(
            dry_mass=build_regional_facts(regional_cells, catalogue_cells, year),
            regional_costs=computed_costs.regional,
            national_costs=computed_costs.national,
        )
        costs = FallbackCosts(*staged_costs)
        cantonal = build_cantonal_facts(regional_cells, catalogue_cells, costs)
        gap_fill = build_gap_fill_facts(regional_cells, catalogue_cells, costs, year)
        facts = snapshot.write(
            "facts",
            merge_sources(regional, cantonal, gap_fill, catalogue_cells, geo_regions),
        )
        dry_mass = regional.withColumn("cost_per_tonne", F.expr("cost * ncv")).drop(
            "quantity", "ncv", "cost"
        )
        run_concurrently(
            spark,
            partial(
                snapshot.report, "facts_without_cost", facts.filter("cost IS NULL")
            ),
            partial(snapshot.export_csv, "energy_csv", facts),
            partial(snapshot.export_csv, "dry_mass_csv", dry_mass),
        )
    return facts


def biomass_harmonise(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Publish and return the facts for one year, together with the cantonal inventory facts."""
    return _publish_facts(spark, input_dir, output_dir, "biomass_facts", year).drop(
        "data_year"
    )


def biomass_yearly_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the facts for every year present in any source. Missing years are not filled."""
    return _publish_facts(spark, input_dir, output_dir, YEARLY_FACTS, None)
