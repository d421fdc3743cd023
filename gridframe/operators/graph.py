"""Connected components and shortest paths over edge tables.

Edges have the columns ``graph``, ``src`` and ``dst``. Rows with different ``graph`` labels are independent, so many
graphs can be processed together. Each iteration is staged in shared storage, which truncates the lineage and limits
recomputation after an executor is lost. Both algorithms run to convergence with no iteration limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.sets import union_sources
from gridframe.session import release_staged, stage, stage_and_count

# One name-ordered pass contracts a whole star around its lowest vertex; random order would take many passes.
NAME_ORDERED_PASSES = 2
HOPS_BEFORE_SHORTCUTS = 15
PARTS_PER_MERGE = 6
# Relative improvements this small are floating-point noise from summation order and are not propagated.
ROUNDING_TOLERANCE = 1e-13
MAX_DEGREE = 100_000

_RELAY_MARKER_SQL = "chr(0)"


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    other_cols = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr(*other_cols, "stack(2, src, dst, dst, src) AS (src, dst)")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the minimum of itself and its neighbours, by name in the first passes and then by hash."""
    src_rank = f"struct(xxhash64({seed}, src) AS rank, src AS name)"
    dst_rank = f"struct(xxhash64({seed}, dst) AS rank, dst AS name)"
    min_expr = (
        "min(least(src, dst))"
        if seed < NAME_ORDERED_PASSES
        else f"min(least({src_rank}, {dst_rank})).name"
    )
    return stage(
        edges.groupBy(F.expr("src AS vertex"), "graph").agg(
            F.expr(f"{min_expr} AS component")
        ),
        "leaders",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``vertex`` with its ``component``, identified by one of the component's vertices.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex is merged into its representative,
    and the edges between merged groups form the next, smaller graph. Each pass removes a constant fraction of the
    vertices, so even a long chain converges in a logarithmic number of passes.
    """
    remaining = add_reverse_edges(edges.filter("src != dst"))
    mappings = []
    edge_count = None
    while edge_count != 0:
        mappings.append(_select_representatives(remaining, seed=len(mappings)))
        previous = remaining
        for end in ("src", "dst"):
            lookup = mappings[-1].withColumnRenamed("vertex", end)
            remaining = (
                remaining.join(lookup, ["graph", end], "left")
                .drop(end)
                .withColumnRenamed("component", end)
            )
        remaining, edge_count = stage_and_count(
            remaining.filter("src != dst").distinct(), "edges"
        )
        release_staged(previous)

    labels = mappings.pop()
    for earlier in reversed(mappings):
        later = labels.selectExpr("graph", "vertex AS component", "component AS merged")
        labels = earlier.join(later, ["graph", "component"], "left").selectExpr(
            "graph", "vertex", "coalesce(merged, component) AS component"
        )
    return labels


def _next_offers(offers: DataFrame, earlier: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of vertices whose candidate cost in ``offers`` improves on all ``earlier`` costs.

    ``offers`` is staged, so Spark knows its size. While it is small it is broadcast, which avoids shuffling
    ``earlier`` and ``edges``.
    """
    known = earlier.join(offers, ["graph", "vertex"], "left_semi").toDF(
        "known_graph", "known_vertex", "known"
    )
    not_improved = f"graph = known_graph AND vertex = known_vertex AND known * (1 - {ROUNDING_TOLERANCE}) <= total"
    return (
        offers.join(known, F.expr(not_improved), "left_anti")
        .join(edges, F.expr("graph = edge_graph AND vertex = src"))
        .groupBy("graph", F.expr("dst AS vertex"))
        .agg(F.expr("min(total + cost) AS total"))
    )


def _merge_min_costs(parts: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    return (
        union_sources(*(part for part, _ in parts))
        .groupBy("graph", "vertex")
        .agg(F.expr("min(total) AS total"))
    )


def _split_hub_vertices(edges: DataFrame) -> DataFrame:
    """Reduce skew by spreading each high-degree vertex's edges over relay vertices that it reaches at zero cost."""
    relay_counts = edges.groupBy("edge_graph", "src").agg(
        F.expr(f"ceil(count(*) / {MAX_DEGREE}) AS relays")
    )
    relay_expr = (
        f"concat(src, {_RELAY_MARKER_SQL}, pmod(xxhash64(dst), relays)) AS relay"
    )
    hubs = stage(relay_counts.filter("relays > 1"), "hubs")
    salted = edges.join(hubs, ["edge_graph", "src"], "left").selectExpr("*", relay_expr)
    hub_edges = (
        salted.filter("relay IS NOT NULL")
        .selectExpr("edge_graph", "src", "relay AS dst", "0D AS cost")
        .distinct()
    )
    return salted.selectExpr(
        "edge_graph", "coalesce(relay, src) AS src", "dst", "cost"
    ).unionByName(hub_edges)


def _build_chain_shortcuts(edges: DataFrame) -> DataFrame:
    """Add shortcut edges spanning 2, 4, 8... hops of unbranched chains (pointer jumping). Each is a real path."""
    chain_vertices = (
        edges.groupBy("edge_graph", F.expr("src AS via"))
        .agg(
            F.expr("min(dst) AS one_way"),
            F.expr("max(dst) AS other_way"),
            F.expr("count(*) AS ways"),
        )
        .filter("ways <= 2")
        .withColumnRenamed("via", "dst")
    )
    next_hop = (
        "CASE WHEN one_way != src THEN one_way WHEN other_way != src THEN other_way END"
    )
    single_hops = edges.join(chain_vertices, ["edge_graph", "dst"], "left").selectExpr(
        "edge_graph", "src", "dst AS first_step", "dst", f"{next_hop} AS onward", "cost"
    )
    jumps, extendable_count = stage_and_count(
        single_hops, "jumps", "onward IS NOT NULL"
    )
    all_jumps, span = [jumps], 1
    # No simple path is longer than the number of extendable jumps. This bound also ensures termination on cycles.
    while span <= extendable_count:
        next_jumps = jumps.selectExpr(
            "edge_graph",
            "src AS dst",
            "first_step AS onward",
            "dst AS far",
            "onward AS beyond",
            "cost AS rest",
        )
        doubled = jumps.join(next_jumps, ["edge_graph", "dst", "onward"]).selectExpr(
            "edge_graph",
            "src",
            "first_step",
            "far AS dst",
            "beyond AS onward",
            "cost + rest AS cost",
        )
        jumps, extendable_count = stage_and_count(
            doubled, "jumps", "onward IS NOT NULL"
        )
        all_jumps.append(jumps)
        span *= 2
    return union_sources(*all_jumps).select(*edges.columns)


def shortest_path_costs(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``total`` cost from any origin to each reachable ``vertex``.

    Edge ``cost`` must be non-negative. ``origins`` has the columns ``graph`` and ``vertex``. Costs propagate one hop
    per iteration, and only from the frontier of vertices that just improved. Each hop's candidate costs are appended
    as a new part, and the smallest parts are compacted periodically. Slow convergence indicates long chains, so
    shortcut edges are added after ``HOPS_BEFORE_SHORTCUTS`` hops.
    """
    grouped_edges = edges.filter("src != dst").groupBy(
        F.expr("graph AS edge_graph"), "src", "dst"
    )
    adjacency, size = stage_and_count(
        grouped_edges.agg(F.expr("double(min(cost)) AS cost")), "edges"
    )
    if size > MAX_DEGREE:
        adjacency = stage(_split_hub_vertices(adjacency), "edges")
    offers, size = stage_and_count(
        origins.selectExpr("graph", "vertex", "0D AS total").distinct(), "offers"
    )
    parts, hops = [(offers.limit(0), 0)], 0
    while size:
        next_part = stage_and_count(
            _next_offers(offers, union_sources(*(df for df, _ in parts)), adjacency),
            "offers",
        )
        parts = sorted([*parts, (offers, size)], key=lambda part: part[1])
        if len(parts) >= 2 * PARTS_PER_MERGE:
            smallest, parts = parts[:PARTS_PER_MERGE], parts[PARTS_PER_MERGE:]
            parts.append(stage_and_count(_merge_min_costs(smallest), "offers"))
            for part, _ in smallest:
                release_staged(part)
        (offers, size), hops = next_part, hops + 1
        if size and hops == HOPS_BEFORE_SHORTCUTS:
            adjacency = stage(_build_chain_shortcuts(adjacency), "edges")
    return _merge_min_costs(parts).filter(f"NOT contains(vertex, {_RELAY_MARKER_SQL})")
