"""Connectivity, shortest-path and reachability analysis for raw networks and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.names import first_element, last_element, node_commodity
from gridframe.operators.graph import (
    add_reverse_edges,
    connected_components,
    shortest_path_costs,
)
from gridframe.operators.joins import prepare_skew_join_lookup
from gridframe.sectors.cargo import cargo_routes
from gridframe.sectors.lines import closed_lines
from gridframe.session import stage
from gridframe.sources.sheets import is_labelled
from gridframe.sources.tables import read_table, read_tables
from gridframe.store.rows import select_dataset, read_store

CARGO_HUB = "DE0000"


def islands(network_lines: DataFrame) -> DataFrame:
    """Return each zone's island (connected component) per network, labelled by its smallest zone code, and its size.

    Cargo routes always count as edges; other lines count only if they have existing capacity.
    """
    edges = closed_lines(network_lines).selectExpr(
        "network AS graph",
        "from_code AS src",
        "to_code AS dst",
        "network = 'cargo' OR capacity > 0 AS connects",
    )
    vertices = add_reverse_edges(edges).selectExpr("graph", "src AS vertex").distinct()
    labelled = vertices.join(
        connected_components(edges.filter("connects").drop("connects")),
        ["graph", "vertex"],
        "left",
    )
    membership = stage(
        labelled.withColumn("component", F.coalesce("component", "vertex")), "islands"
    )
    component_keys = ["graph", "component"]
    island_stats = membership.groupBy(*component_keys).agg(
        F.expr("min(vertex) AS island"), F.expr("count(*) AS island_size")
    )
    return membership.join(
        prepare_skew_join_lookup(island_stats), component_keys
    ).selectExpr("graph AS network", "vertex AS region_code", "island", "island_size")


def compute_min_delivery_costs(
    network_lines: DataFrame, catalogue_cells: DataFrame, origin: str
) -> DataFrame:
    """Compute each commodity's shortest-path cost from ``origin`` to every reachable zone, with no hop limit."""
    routes = cargo_routes(network_lines, catalogue_cells).filter("cost >= 0")
    edges = add_reverse_edges(
        routes.selectExpr(
            "commodity AS graph", "from_code AS src", "to_code AS dst", "cost"
        )
    )
    origins = (
        catalogue_cells.filter(is_labelled("tariffs"))
        .select("item", F.lit(origin))
        .toDF("graph", "vertex")
    )
    return shortest_path_costs(edges, origins).toDF(
        "commodity", "region_code", "delivery_cost"
    )


def compute_supply_reachability(model: DataFrame, model_config: DataFrame) -> DataFrame:
    """Compute the minimum hop count from any source to each model node. Unreachable nodes can never be supplied.

    Sources are units with no inputs and nodes of purchasable commodities.
    """
    # A node and a unit may share a name, so prefix vertex ids with 'n' or 'u' to avoid collisions.
    edges = model.filter(
        "entity_class IN ('node__to_unit', 'unit__to_node', 'node__link__node')"
    ).select(
        F.concat(
            F.expr("IF(entity_class = 'unit__to_node', 'u', 'n')"), first_element()
        ).alias("src"),
        F.concat(
            F.expr("IF(entity_class = 'node__to_unit', 'u', 'n')"), last_element()
        ).alias("dst"),
    )
    nodes = model.filter("entity_class = 'node'").selectExpr(
        "entity AS node", "concat('n', entity) AS vertex"
    )
    purchasable = model_config.filter("kind = 'commodity' AND node_type = 'commodity'")
    sources = (
        edges.selectExpr("stack(2, src, false, dst, true) AS (vertex, is_fed)")
        .unionByName(nodes.selectExpr("vertex", "false AS is_fed"))
        .groupBy("vertex")
        .agg(F.expr("bool_or(is_fed) AS is_fed"))
        .withColumn("stem", node_commodity("vertex"))
        .join(
            purchasable.selectExpr("concat('n', item) AS stem", "true AS is_bought"),
            "stem",
            "left",
        )
        .filter("is_bought OR startswith(vertex, 'u') AND NOT is_fed")
    )
    hop_counts = shortest_path_costs(
        edges.selectExpr("0 AS graph", "*", "1 AS cost"),
        sources.selectExpr("0 AS graph", "vertex"),
    )
    node_hops = nodes.distinct().join(hop_counts, "vertex", "left")
    return node_hops.selectExpr(
        "node", "int(total) AS hops", "total IS NOT NULL AS supplied"
    )


def network_islands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`islands` on the tables in ``input_dir``."""
    return islands(read_table(spark, input_dir, "network_lines"))


def cargo_cheapest_delivery(
    spark: SparkSession, input_dir: str, origin: str = CARGO_HUB
) -> DataFrame:
    """Run :func:`compute_min_delivery_costs` on the tables in ``input_dir``."""
    return compute_min_delivery_costs(
        *read_tables(spark, input_dir, "network_lines", "catalogue_cells"), origin
    )


def model_supply_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`compute_supply_reachability` on the draft model in ``input_dir``."""
    draft_model = select_dataset(read_store(spark, input_dir), "draft")
    return compute_supply_reachability(
        draft_model, read_table(spark, input_dir, "model_config")
    )
