"""Consistency checks for the yearly cost catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.sources.sheets import is_labelled
from gridframe.sources.tables import read_table


def find_catalogue_gaps(catalogue_cells: DataFrame) -> DataFrame:
    """Find technologies missing from one year's catalogue but present in others, which often indicates a rename."""
    cells = catalogue_cells.filter(is_labelled("cost_catalogue"))
    distinct_years = F.expr("sort_array(collect_set(data_year))")
    return (
        cells.groupBy("item")
        .agg(distinct_years.alias("present"))
        .withColumn("published", cells.agg(distinct_years).scalar())
        .selectExpr(
            "item",
            "explode(array_except(published, present)) AS data_year",
            "array_join(CAST(present AS array<string>), ',') AS present_years",
        )
    )


def check_catalogue_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`find_catalogue_gaps` on the tables in ``input_dir``."""
    return find_catalogue_gaps(read_table(spark, input_dir, "catalogue_cells"))
