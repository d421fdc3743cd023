"""Transformations on entities: objects and the relationships between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.names import (
    dimensions,
    elements,
    make_entity_struct,
    drop_last_element,
)

INPUT_CLASS = "commodity__to_technology"
OUTPUT_CLASS = "technology__to_commodity"
CONVERSION_CLASS = "commodity__to_technology__to_commodity"
LINE_CLASS = "region__commodity__region"

ENTITY_KEY = ("dataset", "entity_class", "entity")


def explode_elements(
    entities: DataFrame, class_col: str = "entity_class", entity_col: str = "entity"
) -> DataFrame:
    """Explode to one row per entity element, adding its zero-based ``position``, ``dimension`` and ``item``."""
    exploded = entities.select(
        "*", F.posexplode(elements(entity_col)).alias("position", "item")
    )
    return exploded.withColumn("dimension", F.get(dimensions(class_col), "position"))


def derive_implied_entities(df: DataFrame) -> DataFrame:
    """Return the distinct entities referenced in ``df``, plus the entities they imply.

    Each element implies an object of its dimension. A regional entity implies its non-regional
    counterpart, and a conversion implies its input and output flows.
    """
    entity_class = F.col("entity_class")
    entity_prefix = drop_last_element()
    is_regional = entity_class.endswith("__region") & ~entity_class.startswith(
        "region__"
    )
    is_conversion = entity_class == CONVERSION_CLASS
    related = F.array(
        make_entity_struct(entity_class, "entity"),
        F.when(
            is_regional,
            make_entity_struct(
                F.regexp_replace(entity_class, "__region$", ""), entity_prefix
            ),
        ),
        F.when(is_conversion, make_entity_struct(INPUT_CLASS, entity_prefix)),
        F.when(
            is_conversion,
            make_entity_struct(OUTPUT_CLASS, F.substring_index("entity", "|", -2)),
        ),
    )
    # A relationship between relationships has more elements than dimensions and implies no objects directly.
    implies_objects = F.size(dimensions()) == F.size(elements())
    objects = F.zip_with(
        dimensions(),
        elements(),
        lambda dimension, name: make_entity_struct(dimension, name),
    )
    implied = F.when(implies_objects, F.concat(related, objects)).otherwise(related)
    return (
        df.select(*ENTITY_KEY)
        .distinct()
        .select("dataset", F.inline(F.array_compact(implied)))
        .distinct()
    )


def references_objects(dimension: str, names: Sequence[str]) -> Column:
    """Return a predicate matching the named objects of ``dimension`` and any relationship or value referencing them."""
    matches = F.zip_with(
        dimensions(),
        elements(),
        lambda dim, name: (dim == dimension) & name.isin(*names),
    )
    return F.coalesce(F.array_contains(matches, True), F.lit(False))


def remove_objects(df: DataFrame, dimension: str, names: Sequence[str]) -> DataFrame:
    """Drop the named objects of ``dimension`` and every relationship and value that references them."""
    return df.filter(~references_objects(dimension, names))
