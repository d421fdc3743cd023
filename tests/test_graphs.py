from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from gridframe import specifications
from gridframe.analytics import networks
from gridframe.operators import graph
from gridframe.operators.graph import shortest_path_costs
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.execution import shuffle_row_counts
from tests.tables import NAN, to_multiset, cells, choice, point, collect_multiset


def dijkstra(edges, sources):
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    distances = {}
    queue = [(0.0, source) for source in sorted(sources)]
    while queue:
        distance, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = distance
            for dst, cost in adjacency[vertex]:
                heapq.heappush(queue, (distance + cost, dst))
    return distances


def line(network, from_code, to_code, **others):
    return {"network": network, "from_code": from_code, "to_code": to_code, **others}


def test_connected_components_of_chain_and_star_graphs(folder):
    chain_lines = [
        line("power", f"C{n:04d}", f"C{n + 1:04d}", capacity=1) for n in range(1500)
    ]
    star_lines = [line("cargo", f"S{n:04d}", "hub") for n in range(700)]
    no_capacity_lines = [
        line("power", "X", "Y", capacity=0),
        line("power", "Y", "C0001", capacity=NAN),
    ]
    degenerate_lines = [
        line("H2", "L", "L", capacity=5),
        line("H2", "open", None, capacity=5),
    ]
    result = networks.islands(
        folder.add(
            "network_lines",
            chain_lines + star_lines + no_capacity_lines + degenerate_lines,
        )
    )
    assert collect_multiset(result, "network", "island", "island_size") == {
        ("power", "C0000", 1501): 1501,
        ("cargo", "S0000", 701): 701,
        ("power", "X", 1): 1,
        ("power", "Y", 1): 1,
        ("H2", "L", 1): 1,
    }


def test_shortest_paths_match_dijkstra_on_chains_cycles_and_meshes(spark):
    rng = random.Random(4)
    cycle = [(f"r{n}", f"r{(n + 1) % 700}") for n in range(700)]
    mesh = [(f"m{rng.randrange(30)}", f"m{rng.randrange(30)}") for _ in range(90)]
    edges = [
        (src, dst, float(rng.randrange(9)))
        for src, dst in [*cycle, *mesh, ("r350", "m0"), ("far", "away")]
    ]
    edges += [(dst, src, cost) for src, dst, cost in edges] + [
        (f"t{n}" if n else "m7", f"t{n + 1}", 1.0) for n in range(300)
    ]
    edges_df = spark.createDataFrame(
        edges, "src string, dst string, cost double"
    ).selectExpr("1 AS graph", "*")
    result = shortest_path_costs(
        edges_df, spark.sql("SELECT 1 AS graph, 'r0' AS vertex")
    )
    assert collect_multiset(result, "vertex", "total") == to_multiset(
        dijkstra(edges, ["r0"]).items()
    )


def test_shuffled_rows_per_iteration_are_bounded_by_frontier_size(spark, monkeypatch):
    grid_size = 8
    shuffle_counts = []
    original_next_offers = graph._next_offers
    edges = [
        (f"{x},{y}", f"{x + 1},{y}", 1.0)
        for x in range(grid_size - 1)
        for y in range(grid_size)
    ]
    edges += [(src[::-1], dst[::-1], cost) for src, dst, cost in edges]
    edges += [(dst, src, cost) for src, dst, cost in edges]

    def spy_next_offers(*dfs):
        candidates_df = original_next_offers(*dfs)
        candidates_df.toArrow()
        shuffle_counts.append(
            sum(shuffle_row_counts(candidates_df._jdf.queryExecution().executedPlan()))
        )
        return candidates_df

    monkeypatch.setattr(graph, "_next_offers", spy_next_offers)
    edges_df = spark.createDataFrame(
        edges, "src string, dst string, cost double"
    ).selectExpr("1 AS graph", "*")
    result = shortest_path_costs(
        edges_df, spark.sql("SELECT 1 AS graph, '0,0' AS vertex")
    )
    assert collect_multiset(result, "vertex", "total") == to_multiset(
        dijkstra(edges, ["0,0"]).items()
    )
    assert 0 < max(shuffle_counts) <= 2 * grid_size and shuffle_counts[-1] <= 2


def test_splitting_high_degree_vertices_preserves_path_costs(spark, monkeypatch):
    monkeypatch.setattr("gridframe.operators.graph.MAX_DEGREE", 10)
    edges = [("hub", f"s{n}", float(n)) for n in range(60)] + [
        ("s1", "s50", 1.0),
        ("start", "hub", 2.0),
    ]
    edges_df = spark.createDataFrame(
        edges, "src string, dst string, cost double"
    ).selectExpr("1 AS graph", "*")
    result = shortest_path_costs(
        edges_df, spark.sql("SELECT 1 AS graph, 'start' AS vertex")
    )
    assert collect_multiset(result, "vertex", "total") == to_multiset(
        dijkstra(edges, ["start"]).items()
    )


def test_cheapest_delivery_matches_dijkstra(spark, medium_dir):
    edges_by_commodity = defaultdict(list)
    for leg in run_duckdb_query(
        specifications.load_statement("cargo_legs"), medium_dir
    ).to_pylist():
        if leg["cost"] >= 0:
            endpoints = (leg["from_code"], leg["to_code"])
            edges_by_commodity[leg["commodity"]] += [
                (*endpoints, leg["cost"]),
                (*reversed(endpoints), leg["cost"]),
            ]
    expected = [
        {"commodity": commodity, "region_code": zone, "delivery_cost": cost}
        for commodity, edges in edges_by_commodity.items()
        for zone, cost in dijkstra(edges, [networks.CARGO_HUB]).items()
    ]
    assert_same_rows(
        networks.cargo_cheapest_delivery(spark, medium_dir),
        pa.Table.from_pylist(expected),
    )


def test_delivery_costs_exclude_unpriced_and_negative_cost_edges(folder):
    routes = [
        line("cargo", "B", "A", length_km=10),
        line("cargo", "B", "C", length_km=-1),
    ]
    routes += [
        line("cargo", "A", "D", length_km=5, by_road=False),
        line("cargo", "B", "A", length_km=1),
    ]
    tariffs = cells("tariffs", {"road": 2}, item="bio") + cells(
        "tariffs", {"road": NAN}, item="oil"
    )
    result = networks.compute_min_delivery_costs(
        folder.add("network_lines", routes), folder.add("catalogue_cells", tariffs), "A"
    )
    assert collect_multiset(result) == to_multiset(
        [("bio", "A", 0), ("bio", "B", 20), ("oil", "A", 0)]
    )


def test_supply_reachability_matches_dijkstra(spark, medium_dir):
    draft_rows = pq.read_table(
        f"{medium_dir}/sector_store.parquet", filters=[("dataset", "=", "draft")]
    ).to_pylist()
    config = pq.read_table(f"{medium_dir}/model_config.parquet").to_pylist()
    purchased_commodities = {
        row["item"]
        for row in config
        if (row["kind"], row["node_type"]) == ("commodity", "commodity")
    }
    nodes = {row["elements"] for row in draft_rows if row["entity_class"] == "node"}
    edges = []
    for row in draft_rows:
        vertices = list(
            zip(
                row["entity_class"].replace("to_", "").split("__"),
                row["elements"].split("|"),
            )
        )
        if len(vertices) > 1:
            edges.append((vertices[0], vertices[-1], 1))
    source_units = {src for src, _, _ in edges if src[0] == "unit"} - {
        dst for _, dst, _ in edges
    }
    hops = dijkstra(
        edges,
        source_units
        | {
            ("node", node)
            for node in nodes
            if node.split("_")[0] in purchased_commodities
        },
    )
    expected = (
        (node, hops.get(("node", node)), ("node", node) in hops) for node in nodes
    )
    assert collect_multiset(
        networks.model_supply_reach(spark, medium_dir)
    ) == to_multiset(expected)


def test_unit_and_node_with_same_name_are_distinct_vertices(spark, folder):
    edges = [
        ("node__to_unit", "ore_A|coal"),
        ("unit__to_node", "coal|steel_A"),
        ("unit__to_node", "ore_A|elec_A"),
    ]
    nodes = [("node", name) for name in ("coal", "ore_A", "steel_A", "elec_A")]
    folder.add("sector_store", [point("draft", *entity) for entity in edges + nodes])
    folder.add(
        "model_config", [choice("commodity", "coal", False, node_type="commodity")]
    )
    assert collect_multiset(
        networks.model_supply_reach(spark, folder.path), "node", "hops"
    ) == to_multiset([("coal", 0), ("elec_A", 1), ("ore_A", None), ("steel_A", None)])
