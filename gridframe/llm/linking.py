"""Link similar sets that share a key, without materializing a row per candidate pair.

The input has one row per distinct set:

- ``item``: its bigint ID, and ``copies``: the number of source records it represents;
- ``size`` and the sorted ``tokens``;
- ``keys``: one or more join keys; only sets that share a key are compared;
- ``family``: a MinHash, usually equal for similar sets, and ``unshared``: how much of the set is unique to it.

Each family is partitioned into blocks of bounded load, and each set is assigned a *home* block. Sets are compared
within their family, and a join on the keys determines which higher-load families each set must also probe. Every
candidate pair is therefore compared in exactly one *tile*: a block plus a bounded subset of its probes. Families
affect only how the work is partitioned, never the result.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.frames import Kernel, lowest_reachable, map_groups
from gridframe.llm.tiles import compare_tiles
from gridframe.session import stage, stage_and_count, staging

BLOCK_LOAD = 300_000
# Fixed overhead added to each set's token count, which bounds the number of small sets in a block.
SET_LOAD = 200


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to an integer ratio, so that pairs exactly at the threshold match."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


@staging
def link_counts(
    sets: DataFrame, threshold: Fraction, keys_are_prefix: bool = False
) -> DataFrame:
    """Return ``component`` and ``links`` (total ``copies`` of its matches) for each linked ``item`` of the staged sets.

    Counting requires comparing every candidate pair. :func:`link_components` is cheaper if only components are needed.
    """
    homes, _ = _assign_blocks(_select_routing_metadata(sets))
    kernel = partial(
        compare_tiles, threshold=threshold, keys_are_prefix=keys_are_prefix
    )
    matches = _compare(sets, homes, _route_probes(homes, threshold), kernel)
    return _resolve_components(matches).join(
        matches.groupBy("item").agg(F.sum("links").alias("links")), "item"
    )


def link_components(
    sets: DataFrame, threshold: Fraction, keys_are_prefix: bool = False
) -> DataFrame:
    """Label each linked ``item`` of the staged sets with the minimum item of its connected ``component``.

    A multi-block family is first compared block by block, with its most representative member probing every block.
    Sets connected to that representative form a ``settled`` family and need no further comparison with each other.
    This makes the cost of a large near-duplicate cluster linear rather than quadratic, with the same components.
    """
    homes, num_multi_block_sets = _assign_blocks(_select_routing_metadata(sets))
    kernel = partial(
        compare_tiles, threshold=threshold, keys_are_prefix=keys_are_prefix
    )
    if not num_multi_block_sets:
        return _resolve_components(
            _compare(sets, homes, _route_probes(homes, threshold), kernel)
        )

    multi_block_homes = homes.filter("blocks > 1")
    representatives = multi_block_homes.groupBy("family", "blocks").agg(
        F.expr("min(struct(unshared, item, load)) AS envoy")
    )
    representative_probes = representatives.selectExpr(
        "envoy.item",
        "envoy.load",
        "family",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    initial_matches = _compare(sets, multi_block_homes, representative_probes, kernel)
    representative_roots = (
        initial_matches.join(representative_probes, "item", "left_semi")
        .selectExpr("root", "item AS envoy")
        .distinct()
    )
    settled_edges = stage(
        initial_matches.join(representative_roots, "root")
        .select("item", "envoy")
        .distinct(),
        "settled",
    )
    regrouped = _select_routing_metadata(sets).join(settled_edges, "item", "left")
    regrouped = regrouped.withColumns(
        {
            "settled": F.expr("envoy IS NOT NULL"),
            "family": F.xxhash64("family", "envoy"),
        }
    )
    homes, _ = _assign_blocks(regrouped.drop("envoy"))
    matches = _compare(sets, homes, _route_probes(homes, threshold), kernel)
    return _resolve_components(matches.select("item", "root").union(settled_edges))


def _select_routing_metadata(sets: DataFrame) -> DataFrame:
    """Select only the columns needed to route the sets, which are much smaller than the token arrays."""
    load_expr = f"size(tokens) + {SET_LOAD} AS load"
    return sets.selectExpr(
        "item", "family", "size", "keys", "unshared", load_expr, "false AS settled"
    )


def _assign_blocks(set_metadata: DataFrame) -> tuple[DataFrame, int]:
    """Assign each set a home ``block`` within its family, and count the sets in multi-block families."""
    families = set_metadata.groupBy("family").agg(
        F.expr("sum(load) AS weight"),
        F.expr(f"least(count(*), ceil(sum(load) / {BLOCK_LOAD})) AS blocks"),
    )
    homes = set_metadata.join(stage(families, "families"), "family")
    return stage_and_count(
        homes.withColumn("block", F.expr("pmod(xxhash64(item), blocks)")),
        "homes",
        "blocks > 1",
    )


def _route_probes(homes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the blocks each set probes: later blocks of its family, and those of higher-load families sharing a key."""
    postings = homes.withColumn("key", F.explode("keys"))
    target_families = postings.groupBy(
        "key", F.expr("family AS host"), F.expr("weight AS host_weight"), "blocks"
    ).agg(F.expr("min(size) AS smallest"), F.expr("max(size) AS largest"))
    numerator = threshold.numerator
    denominator = threshold.denominator
    cross_family_probes = (
        postings.drop("blocks")
        .join(stage(target_families, "hosts"), "key")
        .filter("weight < host_weight OR weight = host_weight AND family < host")
        .filter(
            f"size * {denominator} >= smallest * {numerator} AND largest * {denominator} >= size * {numerator}"
        )
        .selectExpr("item", "load", "host AS family", "0L AS first_block", "blocks")
        .distinct()
    )
    same_family_probes = homes.filter("block + 1 < blocks AND NOT settled").withColumn(
        "first_block", F.expr("block + 1")
    )
    return cross_family_probes.unionByName(
        same_family_probes.select(*cross_family_probes.columns)
    ).selectExpr(
        "item", "load", "family", "explode(sequence(first_block, blocks - 1)) AS block"
    )


@staging
def _compare(
    sets: DataFrame, homes: DataFrame, visits: DataFrame, kernel: Kernel
) -> DataFrame:
    """Assign block members (``homes``) and probes (``visits``) to tiles and compare them.

    To limit skew, a block with many probes is replicated and its probes are salted across the replicas (``lanes``).
    """
    visits = stage(visits, "visits")
    replica_counts = stage(
        visits.groupBy("family", "block").agg(
            F.expr(f"ceil(sum(load) / {BLOCK_LOAD}) AS lanes")
        ),
        "lanes",
    )
    probe_side = (
        visits.join(replica_counts, ["family", "block"])
        .withColumn("lane", F.expr("pmod(xxhash64(item, family), lanes)"))
        .selectExpr(
            "item",
            "load",
            "xxhash64(family, block, lane) AS tile",
            "false AS resident",
            "true AS probes",
        )
    )
    build_side = (
        homes.join(replica_counts, ["family", "block"], "left")
        .filter("lanes IS NOT NULL OR weight > load AND NOT settled")
        .withColumn("lane", F.expr("explode(sequence(0L, coalesce(lanes, 1) - 1))"))
        .selectExpr(
            "item",
            "load",
            "xxhash64(family, block, lane)",
            "true",
            "lane = 0 AND NOT settled",
        )
    )
    tile_assignments = stage(probe_side.union(build_side), "seats")
    # Most tiles contain only two or three sets, so batch many tiles into each kernel call.
    num_batches = (
        tile_assignments.agg(F.sum("load")).first()[0] or 0
    ) // BLOCK_LOAD + 1
    tiled_sets = tile_assignments.join(sets.drop("family"), "item").withColumn(
        "batch", F.pmod("tile", F.lit(num_batches))
    )
    return map_groups(
        tiled_sets, "batch", kernel, "item bigint, root bigint, links bigint"
    )


def _resolve_components(matches: DataFrame) -> DataFrame:
    return lowest_reachable(
        matches.selectExpr("item AS src", "root AS dst")
    ).withColumnRenamed("vertex", "item")
