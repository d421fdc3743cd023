"""Column expressions for parsing entity and class names and normalising codes.

An entity name consists of element names joined by ``|``. Its class name has one dimension per element, joined by
``__``, where a ``to_`` prefix only indicates the direction of a flow.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that source registers use for a missing category.
PLACEHOLDERS = ("", " ", "unknown", "Unknown", "not found", "Not Found")


def elements(entity: str = "entity") -> Column:
    """Split an entity into its element names, in order."""
    return F.split(entity, r"\|")


def first_element(entity: str = "entity") -> Column:
    """Return the first element name of an entity."""
    return F.substring_index(entity, "|", 1)


def last_element(entity: str = "entity") -> Column:
    """Return the last element name of an entity."""
    return F.substring_index(entity, "|", -1)


def drop_last_element(entity: str = "entity") -> Column:
    """Remove the last element of an entity; for a regional entity, this strips the region."""
    return F.expr(
        f"left({entity}, length({entity}) - length(substring_index({entity}, '|', -1)) - 1)"
    )


def dimensions(entity_class: str = "entity_class") -> Column:
    """Split a class name into its dimensions, in order, stripping any ``to_`` prefix."""
    return F.expr(
        f"transform(split({entity_class}, '__'), part -> IF(startswith(part, 'to_'), substr(part, 4), part))"
    )


def has_dimension(dimension: str, entity_class: str = "entity_class") -> Column:
    """Check whether the class has ``dimension``, using plain substring predicates that can be pushed down to Parquet."""
    predicates = (
        f"endswith({entity_class}, '__{part}') OR startswith({entity_class}, '{part}__')"
        f" OR contains({entity_class}, '__{part}__') OR {entity_class} = '{part}'"
        for part in (dimension, f"to_{dimension}")
    )
    return F.expr(" OR ".join(predicates))


def make_entity_struct(
    entity_class: Column | str, *element_cols: Column | str
) -> Column:
    """Build a struct of ``entity_class`` and the ``entity`` formed by joining ``element_cols`` with ``|``."""
    return F.named_struct(
        F.lit("entity_class"),
        F.lit(entity_class),
        F.lit("entity"),
        F.concat_ws("|", *element_cols),
    )


def node_commodity(node: Column | str) -> Column:
    """Return the commodity of a model node: its name up to the first ``_``, or the full name for a global node."""
    return F.substring_index(node, "_", 1)


def country_of(region: str) -> Column:
    """Return the two-letter country prefix of a region code."""
    return F.expr(f"left({region}, 2)")


def parent_region(region: str) -> Column:
    """Return the parent statistical region. The missing-level marker ``-`` is returned unchanged."""
    return F.expr(f"IF({region} = '-', '-', left({region}, length({region}) - 1))")


def iso_country(code: str) -> Column:
    """Convert a statistical country code to its ISO code, mapping Greece from ``EL`` to ``GR``."""
    return F.expr(f"IF({code} = 'EL', 'GR', {code})")


def nullify_placeholder(col_name: str) -> Column:
    """Replace missing-value placeholders (see ``PLACEHOLDERS``) with null."""
    value = F.col(col_name)
    return F.when(~value.isin(*PLACEHOLDERS), value)


def recode(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def classify_by_name(
    name: str, classes: Mapping[str, str], fallback: str | None = None
) -> Column:
    """Return the label of the first key in ``classes`` that is a substring of the name, or ``fallback`` if none is."""
    matches = [
        F.when(F.contains(name, F.lit(substring)), label)
        for substring, label in classes.items()
    ]
    return F.coalesce(*matches, F.lit(fallback))
