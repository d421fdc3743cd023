"""Store schema and key definitions, and the reader for the store's input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridframe.sources.tables import read_table

VALUE_KEY = ("entity_class", "entity", "param", "alternative")
POINT_KEY = (*VALUE_KEY, "period", "ts")
POINT_COLUMNS = (*POINT_KEY, "amount", "text_value")
POINT_TYPES = dict.fromkeys(POINT_COLUMNS, "string") | {
    "ts": "timestamp_ntz",
    "amount": "double",
}

IS_BASE_SCALAR = "alternative = 'Base' AND period IS NULL AND ts IS NULL"


def read_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``sector_store`` using the store's column names. Rows with the same point key are exact duplicates."""
    df = read_table(spark, input_dir, "sector_store")
    return df.withColumnsRenamed({"elements": "entity", "plan_period": "period"})


def select_dataset(store: DataFrame, dataset: str) -> DataFrame:
    """Filter the store to one dataset and drop the ``dataset`` column."""
    return store.filter(store["dataset"] == dataset).drop("dataset")
