"""Shared logic for sector imports: converting values to the store schema and publishing datasets."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.entities import ENTITY_KEY, derive_implied_entities
from gridframe.operators.sets import create_literal_df, union_sources
from gridframe.session import run_concurrently, scratch_scope
from gridframe.sources.portions import portion_labels, read_portions
from gridframe.sources.snapshots import Partition, Snapshot, publishing
from gridframe.sources.tables import get_table_fingerprints
from gridframe.store.rows import POINT_TYPES

# Partitioning values by these columns lets readers prune the params they do not need.
VALUE_PARTITION_COLUMNS = ("dataset", "param")


def to_store_rows(
    df: DataFrame,
    dataset: Column | str,
    entity_struct: Column,
    stage: str | None = None,
) -> DataFrame:
    """Add the dataset and entity columns (see ``make_entity_struct``), defaulting ``alternative`` to ``Base``.

    Existing columns are retained, and ``stage`` records the step that computed the rows, so that the
    lineage of every stored value can be traced.
    """
    new_columns = {
        "dataset": F.lit(dataset),
        "entity_class": entity_struct["entity_class"],
        "entity": entity_struct["entity"],
    }
    if "alternative" not in df.columns:
        new_columns["alternative"] = F.lit("Base")
    if stage:
        new_columns["stage"] = F.lit(stage)
    return df.withColumns(new_columns)


def partition_by_hourly_param(
    values: DataFrame, dataset: str, *params: str
) -> list[DataFrame | Partition]:
    """Split a dataset's values into one partition per hourly param in ``params``, plus a DataFrame of the rest.

    Hourly rows are expanded from far fewer input rows. Writing each param to its own partition directory
    lets a task stream them, regardless of volume.
    """
    partitions = (
        Partition(
            values.filter(F.col("param") == name), {"dataset": dataset, "param": name}
        )
        for name in params
    )
    return [
        *partitions,
        values.filter(F.isnull("param") | ~F.col("param").isin(*params)),
    ]


def declared(
    spark: SparkSession, dataset: str, entities: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame of a dataset's static (input-independent) entities from (class, name) pairs."""
    rows = (
        {"dataset": dataset, "entity_class": entity_class, "entity": entity}
        for entity_class, entity in entities
    )
    return create_literal_df(
        spark, "dataset string, entity_class string, entity string", rows
    )


def make_stage_view(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that selects ``stage``, ``columns`` and ``amount`` from stored values that have a ``stage``."""
    return lambda values: values.filter("stage IS NOT NULL").select(
        "stage", *columns, "amount"
    )


@dataclass(frozen=True)
class SectorData:
    """The output of an import: values from each step, declared entities (which may have no values) and reports.

    Set ``fully_declared`` when ``declarations`` lists every entity, to avoid rescanning the values for entities.
    """

    values: Sequence[DataFrame | Partition]
    declarations: Sequence[DataFrame] = ()
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    fully_declared: bool = False


@dataclass(frozen=True)
class SectorImport:
    """An import job definition: its input tables, its build function and a view over its stored values.

    Tables shared between sectors are filtered to ``portions``: the job's sheets, networks and kinds of hourly series.
    """

    name: str
    tables: tuple[str, ...]
    build: Callable[..., SectorData]
    view: Callable[[DataFrame], DataFrame]
    hourly: bool = False
    portions: tuple[str, ...] = ()

    def stamp(
        self,
        spark: SparkSession,
        input_dir: str,
        version: str,
        weather_years: Sequence[int],
    ) -> dict:
        """Return the metadata used to check whether a published dataset matches the requested run."""
        return {
            "data_version": f"v_{version}",
            "weather_years": sorted(weather_years) if self.hourly else [],
            "inputs": get_table_fingerprints(spark, input_dir, *self.tables),
        }

    def own_content(self, content: Mapping[str, str]) -> dict[str, str]:
        """Filter fingerprints from :func:`portions.portion_fingerprints` to those this import depends on."""
        return {
            label: content[label]
            for label in sorted(
                portion_labels(self.tables, self.portions) & set(content)
            )
        }

    @scratch_scope()
    def publish(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        version: str,
        weather_years: Sequence[int] = (),
        content: Mapping[str, str] | None = None,
        **options: object,
    ) -> Snapshot:
        """Replace the dataset with new ``values``, ``entities`` and ``alternatives`` tables and the job's reports.

        Pass the input's fingerprints as ``content`` so a later refresh can detect identical data in different files.
        """
        if self.hourly:
            options["weather_years"] = weather_years
        metadata = self.stamp(spark, input_dir, version, weather_years)
        if content is not None:
            metadata["content"] = self.own_content(content)
        data = self.build(
            *(
                read_portions(spark, input_dir, table, self.portions)
                for table in self.tables
            ),
            **options,
        )
        with publishing(spark, output_dir, self.name, **metadata) as snapshot:
            report_writers = (
                partial(snapshot.report, name, findings)
                for name, findings in data.reports.items()
            )
            run_concurrently(
                spark, partial(self._write_dataset, snapshot, data), *report_writers
            )
        return snapshot

    def _write_dataset(self, snapshot: Snapshot, data: SectorData) -> None:
        values = snapshot.write_parts(
            "values", data.values, POINT_TYPES, VALUE_PARTITION_COLUMNS
        )
        entity_sources = (
            data.declarations if data.fully_declared else (values, *data.declarations)
        )
        entity_keys = union_sources(*(df.select(*ENTITY_KEY) for df in entity_sources))
        # Nearly all rows are in Base. Filtering for the others lets Parquet predicate pushdown skip those rows.
        alternatives = values.select("alternative")
        used_alternatives = alternatives.filter("alternative != 'Base'").union(
            alternatives.filter("alternative = 'Base'").limit(1)
        )
        snapshot.write_together(
            entities=derive_implied_entities(entity_keys),
            alternatives=used_alternatives.distinct(),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the job's result from a published snapshot."""
        return self.view(snapshot.read("values"))

    def run(self, *args: object, **kwargs: object) -> DataFrame:
        """:meth:`publish` the dataset and read the result back."""
        return self.read(self.publish(*args, **kwargs))


def read_published_rows(
    snapshots: Collection[Snapshot], partition_filter: Column
) -> DataFrame:
    """Read the entities of published imports, and their values that match ``partition_filter``.

    The filter is a predicate on ``VALUE_PARTITION_COLUMNS``, so other partitions are pruned. A single scan
    of all snapshots keeps downstream query plans much smaller than a union would.
    """
    spark = next(iter(snapshots)).spark
    column_types = {"dataset": "string", **POINT_TYPES}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())

    def scan_table(table: str) -> DataFrame:
        # This option allows partitioned tables under different root paths to be read in one scan.
        reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(
            *(snapshot.folder(table) for snapshot in snapshots)
        ).select(*column_types)

    return scan_table("values").filter(partition_filter).union(scan_table("entities"))
