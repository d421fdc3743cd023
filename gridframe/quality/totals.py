"""Reconcile stored totals with the totals that reach the model."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.names import country_of, last_element
from gridframe.functions.numbers import is_finite
from gridframe.model.gates import GATES, shut_out
from gridframe.model.inputs import ModelInputs
from gridframe.model.mapping import (
    entity_templates,
    regional_templates,
    regrid_templates,
)
from gridframe.operators.sets import union_sources
from gridframe.session import run_concurrently, stage

# Only amounts that are disaggregated by these weights can be summed across regions.
_IS_ADDITIVE_SQL = "weight IN ('population', 'area')"


def reconcile_model_totals(inputs: ModelInputs) -> DataFrame:
    """Compute each additive rule's total per country: ``stored``, ``regridded`` and ``in_model`` (after gate filters).

    The difference between ``stored`` and ``regridded`` is the amount lost or double-counted by the crosswalk and the
    configured choices. The difference between ``regridded`` and ``in_model`` is the amount excluded by the gates.
    """
    inputs = replace(
        inputs,
        config=inputs.config.filter(
            f"kind != 'regional' OR enabled AND {_IS_ADDITIVE_SQL}"
        ),
    ).staged()
    templates, *exclusions = run_concurrently(
        inputs.store.sparkSession,
        lambda: regional_templates(inputs, entity_templates(inputs)),
        *(partial(stage, shut_out(gate, inputs), "gate") for gate in GATES),
    )
    join_keys = ["dataset", "entity_class", "param"]
    rules = inputs.choices("regional").select(
        "item", "dataset", "source_class", "source_param"
    )
    stored = (
        inputs.store.filter(is_finite("amount"))
        .join(rules.toDF("rule_name", *join_keys), join_keys)
        .distinct()
        .withColumns({"region_code": last_element(), "stored": F.col("amount")})
    )
    excluded = union_sources(*exclusions).distinct()
    regridded = (
        regrid_templates(inputs.store, templates, inputs.regions, inputs.counted_links)
        .join(excluded.withColumn("gated", F.lit(True)), excluded.columns, "left")
        .withColumns({"param": F.col("source_param"), "regridded": F.col("amount")})
    )
    sum_exprs = {
        "stored": "stored",
        "regridded": "regridded",
        "in_model": "IF(gated, NULL, regridded)",
    }
    return (
        union_sources(stored, regridded)
        .groupBy(
            "rule_name",
            "dataset",
            "param",
            country_of("region_code").alias("country"),
            "alternative",
            "period",
        )
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0D) AS {name}")
                for name, expr in sum_exprs.items()
            )
        )
    )


def check_model_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`reconcile_model_totals` on the tables in ``input_dir``."""
    return reconcile_model_totals(ModelInputs.read(spark, input_dir))
