"""Connected components."""

from functools import reduce

from pyspark.sql import DataFrame

from taktline.operators import views
from taktline.operators.relational import aggregate, distinct
from taktline.operators.skew import lookup_join
from taktline.sources.scratch import advance_state, keeps_only_result, materialize
from taktline.tables import Tables

STEPS_PER_PASS = 4


@keeps_only_result
def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node ID) and ``component_size``.

    ``edges`` has columns ``a`` and ``b``. The graph is contracted until no edges remain, as in Boruvka's
    algorithm with random weights. Each iteration eliminates a constant fraction of the nodes, so even a
    long path converges in O(log n) iterations, each on fewer edges than the last.
    """
    mappings = []
    edges = materialize(_symmetrize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        remapped_edges = lookup_join(
            lookup_join(edges.filter("a < b"), mapping.toDF("a", "new_a"), ["a"]),
            mapping.toDF("b", "new_b"),
            ["b"],
        )
        edges = advance_state(
            edges,
            _symmetrize_edges(remapped_edges.selectExpr("new_a AS a", "new_b AS b")),
        )
        mappings.append(mapping)

    # Compose the mappings in reverse, from the last (smallest) iteration back to the original nodes.
    mapping_chain = [*reversed(mappings), nodes.selectExpr("node", "node AS target")]
    roots = materialize(
        reduce(
            lambda acc, earlier_mapping: _compose_mappings(earlier_mapping, acc),
            mapping_chain,
        )
    )
    components = aggregate(
        roots, ["target"], "min(node) AS component", "count(*) AS component_size"
    )
    return lookup_join(roots, components, ["target"]).selectExpr(
        "node", "component", "component_size"
    )


def find_connected_components(warehouse: Tables) -> DataFrame:
    """Find the connected components of the undirected graph of stations linked by journey patterns."""
    hub_expr = "min(station) OVER (PARTITION BY journeypatternref) AS b"
    edges = views.scheduled_points(warehouse).selectExpr("station AS a", hub_expr)
    stations = distinct(views.scheduled_stops(warehouse), "station AS node")
    return label_components(stations, edges).withColumnRenamed("node", "station")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` node it is merged into.

    Each node repeatedly follows the edge to the neighbour with the lowest hash. These walks quickly
    converge on two-node cycles. Of a walk's last two nodes, the one with the lower hash is the target.
    """
    successors = aggregate(
        edges, ["a AS here"], f"min_by(b, xxhash64({seed}, b)) AS ahead"
    )
    walk = successors.selectExpr("here AS node", "here AS behind", "ahead AS here")
    for _ in range(STEPS_PER_PASS - 1):
        walk = lookup_join(walk, successors, ["here"]).selectExpr(
            "node", "here AS behind", "ahead AS here"
        )
    return walk.selectExpr(
        "node",
        f"if(xxhash64({seed}, behind) < xxhash64({seed}, here), behind, here) AS target",
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two ``node`` to ``target`` mappings. Targets with no match in ``second`` are left unchanged."""
    joined = lookup_join(first, second.toDF("target", "further"), ["target"], "left")
    return joined.selectExpr("node", "coalesce(further, target) AS target")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return distinct(edges.filter("a != b"), "stack(2, a, b, b, a) AS (a, b)")
