"""Imputation of missing efficiencies in the plant register.

Efficiency is modelled as an intercept per plant kind plus shared linear trends in commissioning year and log capacity.
Fitting needs only per-kind sufficient statistics, so it takes a few aggregations regardless of the register's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics.holdout import publish_estimates
from gridframe.functions.names import nullify_placeholder
from gridframe.functions.numbers import finite_or_null, round_half_even
from gridframe.sectors.plant_register import PLANT_KIND
from gridframe.session import stage, stage_concurrently
from gridframe.sources.tables import read_table

HOLDOUT_MODULUS = 5
EARLIEST_YEAR, LATEST_YEAR = 1850, 2100
# Fallback used only when the register has no labelled training rows.
DEFAULT_EFFICIENCY = 0.4
# Ordered coarse to fine. Each level's mean is shrunk towards the previous level, which counts as PRIOR_WEIGHT plants.
GROUPING_LEVELS = (
    ("technology", "plant_set"),
    ("fuel",),
    ("fuel", "technology"),
    PLANT_KIND,
)
PRIOR_WEIGHT = 0.2

_TREND_FEATURES = ("vintage", "size")


def _prepare_examples(plants: DataFrame) -> DataFrame:
    """Return deduplicated plants with cleaned features, the label (``actual``) and the data split (``usage``)."""
    kind_cols = (
        F.coalesce(F.lower(F.trim(nullify_placeholder(name))), F.lit("")).alias(name)
        for name in PLANT_KIND
    )
    split_sql = f"IF(pmod(plant_id, {HOLDOUT_MODULUS}) = 0, 'test', 'train')"
    return (
        plants.select(
            "plant_id",
            F.expr("fuel AS raw_fuel"),
            *kind_cols,
            F.expr(
                f"IF(year_in BETWEEN {EARLIEST_YEAR} AND {LATEST_YEAR}, year_in, NULL) AS vintage"
            ),
            F.ln(finite_or_null("capacity_mw")).alias("size"),
            F.expr(
                "IF(efficiency > 0 AND efficiency <= 1, efficiency, NULL) AS actual"
            ),
        )
        .distinct()
        .withColumn("usage", F.expr(f"IF(actual IS NULL, 'imputed', {split_sql})"))
    )


def _fit_trend(train_df: DataFrame) -> tuple[float, Column]:
    """Fit a within-kind ridge regression; return the mean efficiency and each plant's offset from its kind's intercept."""
    variables = (*_TREND_FEATURES, "actual")
    moment_pairs = [(row, column) for row in _TREND_FEATURES for column in variables]
    kind_stats = train_df.groupBy(*PLANT_KIND).agg(
        *(
            F.expr(f"regr_sxy({row}, {column}) AS {row}_{column}")
            for row, column in moment_pairs
        ),
        *(
            F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
            for name in variables
            for agg_func in ("sum", "count")
        ),
    )
    stats = kind_stats.selectExpr(
        *(
            f"coalesce(sum({row}_{column}), 0D) AS {row}_{column}"
            for row, column in moment_pairs
        ),
        *(
            f"try_divide(sum(sum_{name}), sum(count_{name})) AS {name}"
            for name in variables
        ),
    ).first()
    normal_eqs = np.array(
        [[stats[f"{row}_{column}"] for column in variables] for row in _TREND_FEATURES]
    )
    slopes = np.linalg.lstsq(
        normal_eqs[:, :-1] + np.eye(len(_TREND_FEATURES)), normal_eqs[:, -1], rcond=None
    )[0]
    terms = (
        f"coalesce({slope}D * ({name} - {stats[name] or 0.0}D), 0D)"
        for name, slope in zip(_TREND_FEATURES, slopes)
    )
    return stats["actual"] or DEFAULT_EFFICIENCY, F.expr(" + ".join(terms))


def _estimate_group_means(examples: DataFrame, global_mean: float) -> DataFrame:
    """Estimate the smoothed, detrended mean (``level``) of every plant kind, including kinds with no training rows."""
    residual_sql = "IF(usage = 'train', actual - trend, NULL)"
    aggregates = (
        F.expr(f"sum({residual_sql}) AS total"),
        F.expr(f"count({residual_sql}) AS plants"),
    )
    kind_stats = stage(examples.groupBy(*PLANT_KIND).agg(*aggregates), "kinds")
    smoothed_mean = F.expr(
        f"coalesce((total + {PRIOR_WEIGHT}D * level) / (plants + {PRIOR_WEIGHT}D), level)"
    )
    group_means = kind_stats.select(*PLANT_KIND, F.lit(global_mean).alias("level"))
    for keys in GROUPING_LEVELS:
        group_stats = kind_stats.groupBy(*keys).agg(
            F.expr("sum(total) AS total"), F.expr("sum(plants) AS plants")
        )
        group_means = group_means.join(group_stats, list(keys)).select(
            *PLANT_KIND, smoothed_mean.alias("level")
        )
    return group_means


def estimate_efficiencies(plants: DataFrame) -> DataFrame:
    """Return a ``predicted`` efficiency for every plant, fitted on the ``train`` split only.

    Missing or unseen feature values contribute nothing, so the estimate falls back to the coarser grouping levels.
    ``baseline`` is the mean efficiency for the plant's fuel.
    """
    examples = stage(_prepare_examples(plants), "plants")
    train_df = examples.filter("usage = 'train'")
    global_mean, trend = _fit_trend(train_df)
    with_trend = examples.withColumn("trend", trend)
    group_means, fuel_means = stage_concurrently(
        levels=_estimate_group_means(with_trend, global_mean),
        fuels=train_df.groupBy("raw_fuel").agg(F.expr("avg(actual) AS fuel_mean")),
    )
    return (
        with_trend.join(group_means, list(PLANT_KIND), "left")
        .join(fuel_means, "raw_fuel", "left")
        .withColumn(
            "predicted",
            round_half_even("least(greatest(level + trend, 0.01D), 0.99D)", 6),
        )
        .select(
            "plant_id",
            "usage",
            "predicted",
            "actual",
            F.coalesce("fuel_mean", F.lit(global_mean)).alias("baseline"),
        )
    )


def plant_efficiency_impute(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`estimate_efficiencies`, publish the estimates and holdout error, and return the estimates."""
    estimates = estimate_efficiencies(read_table(spark, input_dir, "plants"))
    return publish_estimates(estimates, output_dir, "plant_efficiencies")
