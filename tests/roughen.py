"""Copy an input folder and inject extra dirty data: nulls, NaN, infinities, zeros, shifted timestamps, duplicates."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Non-nullable columns of each table.
NON_NULL_COLUMNS = {
    "hourly_series": "reading_id dataset series region_code file_year line_no received_at",
    "ev_profiles": "region_code vehicle plan_year hour_no",
    "plants": "plant_id",
    "geo_regions": "feature_id geo_level region_code country",
    "crosswalk": "row_id source_level target_level source_code target_code",
    "network_lines": "line_id network",
    "regional_cells": "cell_id sheet heading",
    "catalogue_cells": "cell_id sheet heading",
    "biomass_release": "type_code nuts3 nuts2 nuts1 nuts0 category subcategory scenario unit_name main_category",
    "sector_store": "dataset entity_class elements",
    "model_config": "kind item enabled",
    "sea_landings": "row_id basin_code zone_code",
    "zone_sizes": "row_id zone_code country",
    "power_fuels": "row_id technology plant_set",
}
# Rows that share these key columns must be exact duplicates.
DUPLICATE_KEYS = {
    "ev_profiles": "region_code vehicle plan_year hour_no",
    "plants": "plant_id",
    "sector_store": "dataset entity_class elements param alternative plan_period ts",
}


def _corrupt_column(
    column: pa.ChunkedArray, rng: np.random.Generator, fraction: float
) -> pa.ChunkedArray:
    def replace_randomly(replacement):
        return pc.if_else(rng.random(len(column)) < fraction, replacement, column)

    if pa.types.is_floating(column.type):
        column = replace_randomly(
            pc.multiply(
                column, rng.choice([np.nan, np.inf, -np.inf, 0, -1], len(column))
            )
        )
    elif pa.types.is_timestamp(column.type):
        column = replace_randomly(
            pc.add(
                column,
                pa.array(rng.choice([3600, -86400], len(column)), pa.duration("s")),
            )
        )
    return replace_randomly(pa.scalar(None, column.type))


def write_dirty_copy(
    input_dir: str, target_dir: Path, seed: int, fraction: float = 0.02
) -> str:
    """Write a dirty copy to ``target_dir`` and return its path. The first year of each series is not corrupted."""
    rng = np.random.default_rng(seed)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        clean = pq.read_table(f"{input_dir}/{name}.parquet")
        corrupted = {
            c: _corrupt_column(clean[c], rng, fraction)
            for c in clean.column_names
            if c not in non_null_columns.split()
        }
        table = pa.table(
            {
                column: corrupted.get(column, clean[column])
                for column in clean.column_names
            }
        )
        if name == "hourly_series":
            is_first_year = pc.field("file_year") == 1995
            table = pa.concat_tables(
                [clean.filter(is_first_year), table.filter(~is_first_year)]
            )
        if name in DUPLICATE_KEYS:
            table = table.filter(
                ~table.select(DUPLICATE_KEYS[name].split())
                .to_pandas()
                .duplicated()
                .to_numpy()
            )
        if name != "model_config":
            source = table if name in DUPLICATE_KEYS else clean
            table = pa.concat_tables(
                [table, source.filter(rng.random(len(source)) < 5 * fraction)]
            )
        if name not in DUPLICATE_KEYS and table.column_names[0].endswith("_id"):
            table = table.set_column(
                0, table.field(0), pa.array(7 * rng.permutation(len(table)) - 500)
            )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)
