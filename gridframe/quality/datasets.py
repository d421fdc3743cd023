"""Data quality checks for stored sector datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.model.settings import SECTORS
from gridframe.operators.entities import ENTITY_KEY, explode_elements
from gridframe.operators.reshape import stack
from gridframe.session import stage
from gridframe.sources.tables import read_table, read_tables
from gridframe.store.rows import POINT_KEY, read_store

DRAFT_DATASETS = ("draft", "power_edits")


def find_missing_values(store: DataFrame) -> DataFrame:
    """Report each entity's params that have points with no numeric or text value, and the affected periods."""
    is_missing_sql = "nanvl(amount, NULL) IS NULL AND text_value IS NULL"
    keys = [*ENTITY_KEY, "param"]
    # Missing values are rare. Finding their keys first keeps complete series out of the deduplication shuffle.
    incomplete_keys = stage(
        store.filter(f"param IS NOT NULL AND {is_missing_sql}")
        .select(*keys)
        .distinct(),
        "gaps",
    )
    return (
        store.join(incomplete_keys, keys, "left_semi")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.expr(f"count_if({is_missing_sql}) AS missing_points"),
            F.expr("count(*) AS total_points"),
            F.expr(
                f"sort_array(collect_set(IF({is_missing_sql}, period, NULL))) AS periods"
            ),
        )
        .withColumn(
            "missing_periods",
            F.expr("IF(size(periods) > 0, array_join(periods, ','), NULL)"),
        )
        .drop("periods")
    )


def _find_unknown_elements(df: DataFrame, geo_regions: DataFrame) -> DataFrame:
    entities = df.select(*ENTITY_KEY).distinct()
    elements = explode_elements(entities.filter("contains(entity, '|')"))
    objects = entities.filter("NOT contains(entity, '|')").toDF(
        "dataset", "dimension", "item"
    )
    regions = geo_regions.selectExpr("region_code AS item")
    unknown_regions = elements.filter("dimension = 'region'").join(
        regions, "item", "left_anti"
    )
    unknown_objects = elements.filter("dimension IS DISTINCT FROM 'region'").join(
        objects, objects.columns, "left_anti"
    )
    return unknown_regions.unionByName(unknown_objects).selectExpr(
        *ENTITY_KEY, "'unknown_element' AS problem", "item AS detail"
    )


def find_integrity_problems(
    store: DataFrame, model_config: DataFrame, geo_regions: DataFrame
) -> DataFrame:
    """Find duplicate keys, classes and params not declared in the config, and references to unknown elements."""
    declared = model_config.filter("kind = 'declared'").selectExpr(
        "dataset", "source_class AS entity_class", "source_param AS param"
    )
    known_classes = declared.selectExpr(
        "dataset", "entity_class", "true AS known_class"
    ).distinct()
    known_params = declared.selectExpr("*", "true AS known_param").distinct()
    point_counts = store.groupBy("dataset", *POINT_KEY).agg(
        F.expr("count(*) AS copies")
    )
    summary = stage(
        point_counts.groupBy(*ENTITY_KEY, "param").agg(F.expr("max(copies) AS copies")),
        "params",
    )
    flagged = summary.join(known_classes, ["dataset", "entity_class"], "left").join(
        known_params, declared.columns, "left"
    )
    param = F.col("param")
    checks = [
        (param, F.expr("IF(copies > 1, 'duplicate_key', NULL)")),
        (None, F.expr("IF(known_class IS NULL, 'undeclared_class', NULL)")),
        (
            param,
            F.expr(
                "IF(known_class AND param IS NOT NULL AND known_param IS NULL, 'undeclared_param', NULL)"
            ),
        ),
    ]
    declaration_problems = stack(flagged, ENTITY_KEY, ("detail", "problem"), checks)
    return (
        _find_unknown_elements(summary, geo_regions)
        .unionByName(declaration_problems)
        .distinct()
    )


def find_unmapped_params(store: DataFrame, model_config: DataFrame) -> DataFrame:
    """Find sector params that no enabled rule reads, and that therefore never reach the model."""
    keys = ["dataset", "entity_class", "param"]
    enabled_rules = model_config.filter(
        "enabled AND kind IN ('entity', 'default', 'fixed', 'regional')"
    )
    return (
        store.filter(F.col("dataset").isin(*SECTORS))
        .filter("param IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr("count(DISTINCT entity) AS entity_count"))
        .join(
            enabled_rules.select("dataset", "source_class", "source_param").toDF(*keys),
            keys,
            "left_anti",
        )
    )


def check_unmapped_params(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`find_unmapped_params` on the tables in ``input_dir``."""
    return find_unmapped_params(
        read_store(spark, input_dir), read_table(spark, input_dir, "model_config")
    )


def check_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`find_missing_values` on the tables in ``input_dir``."""
    return find_missing_values(read_store(spark, input_dir))


def check_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`find_integrity_problems` on the non-draft datasets in ``input_dir``."""
    non_draft = read_store(spark, input_dir).filter(
        ~F.col("dataset").isin(*DRAFT_DATASETS)
    )
    return find_integrity_problems(
        non_draft, *read_tables(spark, input_dir, "model_config", "geo_regions")
    )
