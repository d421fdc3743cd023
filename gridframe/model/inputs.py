"""Model input tables and the regions derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe import __version__
from gridframe.functions.names import has_dimension
from gridframe.model.geography import Geography
from gridframe.model.settings import NETWORKS, SECTORS, Resolution
from gridframe.operators.fingerprints import fingerprints, hash_rows
from gridframe.operators.joins import prepare_skew_join_lookup
from gridframe.operators.regrid import source_counts
from gridframe.operators.sets import first_per_key
from gridframe.session import stage_concurrently
from gridframe.sources.tables import read_table
from gridframe.store.rows import read_store

CHOICE_KINDS = ("country", "commodity", "network", "technology", "storage", "vehicle")
DATASETS = (*SECTORS, *NETWORKS, "commodities")


def _filter_enabled_countries(regions: DataFrame, config: DataFrame) -> DataFrame:
    enabled_countries = config.filter("kind = 'country' AND enabled").selectExpr(
        "item AS country"
    )
    return regions.join(enabled_countries, "country", "left_semi")


def select_onshore_regions(
    geo_regions: DataFrame, config: DataFrame, level: str
) -> DataFrame:
    """Return the distinct ``region_code`` values at ``level`` in the enabled countries."""
    return (
        _filter_enabled_countries(
            geo_regions.filter(F.col("geo_level") == level), config
        )
        .select("region_code")
        .distinct()
    )


@dataclass
class ModelInputs:
    """The sector datasets, user configuration (choices and rules) and geography at one resolution.

    ``catalogue`` is only required to split industry. ``fingerprints`` holds content hashes of these DataFrames, which
    builds use for change detection; see :meth:`fingerprinted`.
    """

    store: DataFrame
    config: DataFrame
    geography: Geography
    resolution: Resolution = Resolution()
    catalogue: DataFrame | None = None
    fingerprints: Mapping[str, str] | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, input_dir: str, store: DataFrame | None = None
    ) -> ModelInputs:
        """Read the inputs from ``input_dir``, using ``store`` for the sector datasets if provided."""
        store = read_store(spark, input_dir) if store is None else store
        return cls(
            store,
            read_table(spark, input_dir, "model_config"),
            Geography.read(spark, input_dir),
        )

    def fingerprinted(self, *sources: DataFrame) -> ModelInputs:
        """Return a copy with fingerprints for each dataset (including its rules) and for their shared dependencies.

        ``sources`` are the store's upstream DataFrames, each with a ``dataset`` column. Defaults to the store itself.
        """
        dataset = F.col("dataset")
        config_part = F.when(
            dataset.isin(*DATASETS) & ~F.col("kind").isin(*CHOICE_KINDS), dataset
        ).otherwise("choices")
        hashed_dfs = [
            *(
                hash_rows(df.filter(dataset.isin(*DATASETS)), dataset)
                for df in sources or [self.store]
            ),
            *(hash_rows(table, "geography") for table in self.geography.content()),
            hash_rows(self.config, config_part),
        ]
        if self.catalogue is not None:
            hashed_dfs.append(
                hash_rows(
                    self.catalogue.filter("sheet = 'industry_products'"), "catalogue"
                )
            )
        return replace(self, fingerprints=fingerprints(*hashed_dfs))

    def stamp(self, *parts: str, **settings: object) -> dict[str, object]:
        """Return build metadata: the version, ``settings`` and fingerprints of choices, geography and ``parts``."""
        if self.fingerprints is None:
            raise ValueError(
                "Fingerprint the inputs first, or results of other inputs would pass for theirs."
            )
        content = {
            part: self.fingerprints.get(part)
            for part in ("choices", "geography", *parts)
        }
        return {"built_by": __version__, "content": content, **settings}

    def choices(self, kind: str) -> DataFrame:
        """Return the config rows of one ``kind``, within which ``item`` is unique."""
        return self.config.filter(f"kind = '{kind}'")

    def _features(self, *levels: str) -> DataFrame:
        return self.geography.regions.filter(F.col("geo_level").isin(*levels))

    @cached_property
    def region_free(self) -> DataFrame:
        """The small set of sector rows without a region dimension: technologies, their flows and their costs."""
        return self.store.filter(
            F.col("dataset").isin(*SECTORS) & ~has_dimension("region")
        )

    @cached_property
    def onshore(self) -> DataFrame:
        """The ``region_code`` of each onshore model region."""
        return select_onshore_regions(
            self.geography.regions, self.config, self.resolution.target
        )

    @cached_property
    def regions(self) -> DataFrame:
        """The onshore and offshore model regions, each with the ``onshore_region`` that receives its power.

        An offshore region maps to the first onshore region listed for it, and is dropped if there is none.
        """
        land = self.resolution.target
        sea = self.resolution.sea_target
        features = first_per_key(
            self._features(land, sea),
            ["region_code"],
            "feature_id",
            ["geo_level", "country"],
        )
        landings = self.geography.first_targets(sea, land).withColumnRenamed(
            "source_code", "region_code"
        )
        return (
            _filter_enabled_countries(features, self.config)
            .withColumn(
                "shore", F.when(F.col("geo_level") == land, "on").otherwise("off")
            )
            .join(landings, "region_code", "left")
            .withColumn(
                "onshore_region", F.expr("IF(shore = 'on', region_code, target_code)")
            )
            .filter("onshore_region IS NOT NULL")
            .select("region_code", "shore", "country", "onshore_region")
        )

    @cached_property
    def links(self) -> DataFrame:
        """The source-to-target weights for both onshore and offshore regions."""
        return self.geography.links(*self.resolution[:2]).unionByName(
            self.geography.links(*self.resolution[2:])
        )

    @cached_property
    def counted_links(self) -> DataFrame:
        """The :attr:`links` with a ``sources`` column counting each target's source regions."""
        return self.links.join(
            prepare_skew_join_lookup(source_counts(self.links)), "target_code"
        )

    def regions_left_out(self) -> DataFrame:
        """Return the enabled countries' source regions with no model region and sea regions with no landing."""
        model_codes = self.regions.select("region_code")
        mapped = self.links.join(
            model_codes.toDF("target_code"), "target_code", "left_semi"
        ).select("source_code")
        levels = (
            self.resolution.source,
            self.resolution.sea_source,
            self.resolution.sea_target,
        )
        expected = _filter_enabled_countries(
            self._features(*levels), self.config
        ).select("region_code", "geo_level")
        return expected.join(
            model_codes.union(mapped), "region_code", "left_anti"
        ).distinct()

    def at(self, resolution: Resolution) -> ModelInputs:
        """Return a copy with the given resolution."""
        return replace(self, resolution=resolution)

    def staged(self) -> ModelInputs:
        """Return a copy with the small derived tables materialised, for builds that reuse them."""
        inputs = replace(self)
        inputs.region_free, inputs.onshore, inputs.regions, inputs.links = (
            stage_concurrently(
                general=self.region_free.distinct(),
                onshore=self.onshore,
                regions=self.regions,
                links=self.counted_links,
            )
        )
        inputs.counted_links = inputs.links
        return inputs


def model_select_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return :attr:`ModelInputs.regions` for the tables in ``input_dir``."""
    return ModelInputs.read(spark, input_dir).regions
