"""Helpers for publishing estimates together with their holdout error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridframe.sources.snapshots import publishing


def compute_holdout_mae(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ``predicted`` and ``baseline`` against ``actual`` on the test rows."""
    return estimates.filter("usage = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted - actual)) AS model_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )


def publish_estimates(
    estimates: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Publish the ``estimates`` and ``accuracy`` tables; return the estimates without the evaluation columns."""
    with publishing(estimates.sparkSession, output_dir, name) as snapshot:
        published_df = snapshot.write("estimates", estimates)
        snapshot.write("accuracy", compute_holdout_mae(published_df))
    return published_df.drop("actual", "baseline")
