"""Mappings between geographic levels, either directly from the crosswalk or through intermediate levels."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.numbers import finite_or_null
from gridframe.operators.joins import prepare_skew_join_lookup
from gridframe.operators.regrid import WEIGHTS, filter_level_pairs, crosswalk_links
from gridframe.operators.sets import first_per_key
from gridframe.sources.tables import read_tables

TABLES = ("geo_regions", "crosswalk", "zone_sizes", "sea_landings")
MAX_LEVEL_PAIRS = 1000

LevelPair = tuple[str, str]
_BASIN_TO_ZONE: LevelPair = ("sea_basin", "zone")
_ZONE_TO_COUNTRY: LevelPair = ("zone", "country")


@dataclass(frozen=True)
class Geography:
    """The geographic tables. Only level pairs listed in ``steps`` can be chained; see :meth:`with_steps`."""

    regions: DataFrame
    crosswalk: DataFrame
    zone_sizes: DataFrame
    sea_landings: DataFrame
    steps: tuple[LevelPair, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> Geography:
        """Read the geographic tables from ``input_dir``."""
        return cls(*read_tables(spark, input_dir, *TABLES))

    def content(self) -> list[DataFrame]:
        """Return the data that a model depends on, which excludes region names and geometries."""
        regions = self.regions.select(
            "feature_id", "geo_level", "region_code", "country"
        )
        return [regions, self.crosswalk, self.zone_sizes, self.sea_landings]

    def with_steps(self) -> Geography:
        """Return a copy with ``steps`` set to the crosswalk's level pairs plus the basin-to-zone pair."""
        pairs = (
            self.crosswalk.select("source_level", "target_level")
            .distinct()
            .limit(MAX_LEVEL_PAIRS + 1)
            .collect()
        )
        if len(pairs) > MAX_LEVEL_PAIRS:
            raise ValueError(
                f"The crosswalk has more than {MAX_LEVEL_PAIRS} pairs of levels."
            )
        return replace(self, steps=(*sorted(map(tuple, pairs)), _BASIN_TO_ZONE))

    def route(self, source: str, target: str) -> list[LevelPair] | None:
        """Return the shortest path between two levels, or None if there is none. Ties go to earlier steps."""
        routes = {source: []}
        while target not in routes:
            frontier = {
                b: [*routes[a], (a, b)]
                for a, b in reversed(self.steps)
                if a in routes and b not in routes
            }
            if not frontier:
                return None
            routes |= frontier
        return routes[target]

    def codes(self, *levels: str) -> DataFrame:
        """Return the distinct ``region_code`` values at the given levels."""
        return (
            self.regions.filter(F.col("geo_level").isin(*levels))
            .select("region_code")
            .distinct()
        )

    def links(self, source: str, target: str) -> DataFrame:
        """Return the weights from each ``source_code`` to each ``target_code``, multiplied along chained levels.

        If both levels are the same, each region maps to itself with weight 1.
        """
        if source == target:
            code_exprs = "region_code AS source_code", "region_code AS target_code"
            return self.codes(source).selectExpr(
                *code_exprs, *(f"1D AS {weight}" for weight in WEIGHTS)
            )
        return reduce(
            _compose_crosswalks,
            map(self._step_links, self.route(source, target) or [(source, target)]),
        )

    def first_targets(self, source: str, target: str) -> DataFrame:
        """Map each ``source_code`` to one ``target_code``, following the lowest ``row_id`` at each step."""

        def get_first_mapping(step: LevelPair) -> DataFrame:
            landings = self.sea_landings.toDF("row_id", "source_code", "target_code")
            step_df = (
                landings
                if step == _BASIN_TO_ZONE
                else filter_level_pairs(self.crosswalk, step)
            )
            return first_per_key(step_df, ["source_code"], "row_id", ["target_code"])

        def compose_mappings(near: DataFrame, far: DataFrame) -> DataFrame:
            return (
                near.toDF("source_code", "via")
                .join(far.toDF("via", "target_code"), "via")
                .drop("via")
            )

        return reduce(
            compose_mappings,
            map(get_first_mapping, self.route(source, target) or [(source, target)]),
        )

    def sizes(self) -> DataFrame:
        """Return ``country`` and size metrics from each zone's first row, with non-finite or non-positive ones null."""
        metrics = ("area", "potential", "capacity")
        deduplicated = first_per_key(
            self.zone_sizes, ["zone_code"], "row_id", ["country", *metrics]
        )
        return deduplicated.withColumns(
            {name: F.when(F.col(name) > 0, finite_or_null(name)) for name in metrics}
        )

    def _step_links(self, step: LevelPair) -> DataFrame:
        """Return one step's crosswalk weights. Zone-to-country potential and capacity come from zone sizes instead."""
        links = crosswalk_links(self.crosswalk, step)
        if step != _ZONE_TO_COUNTRY:
            return links
        sizes = self.sizes().selectExpr(
            "zone_code AS source_code", "potential", "capacity"
        )
        with_sizes = links.drop("potential", "capacity").join(
            sizes, "source_code", "left"
        )
        return normalise_to_shares(
            with_sizes, "target_code", "potential", "capacity"
        ).select(*links.columns)


def normalise_to_shares(df: DataFrame, group_col: str, *value_cols: str) -> DataFrame:
    """Divide each of ``value_cols`` by its sum per ``group_col``."""
    totals = df.groupBy(group_col).agg(
        *(F.sum(name).alias(f"all_{name}") for name in value_cols)
    )
    shares = {name: F.col(name) / F.col(f"all_{name}") for name in value_cols}
    return (
        df.join(prepare_skew_join_lookup(totals), group_col)
        .withColumns(shares)
        .select(*df.columns)
    )


def _compose_crosswalks(near: DataFrame, far: DataFrame) -> DataFrame:
    return (
        near.alias("near")
        .join(far.alias("far"), F.expr("near.target_code = far.source_code"))
        .groupBy("near.source_code", "far.target_code")
        .agg(
            *(
                F.sum(finite_or_null(f"near.{name} * far.{name}")).alias(name)
                for name in WEIGHTS
            )
        )
    )
