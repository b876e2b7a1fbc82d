"""Iterative algorithms on a directed graph, given as distinct rows of ``source``, ``target`` and ``weight``.

Nodes are first assigned numeric ids, so iterations shuffle ids rather than names, and the indexed edges
are materialized once. High-degree nodes are split in every join to avoid skew: by a salted join during
indexing, and afterwards by assigning their edges to salt buckets that each get a copy of the node's state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyworks.operators.totals import salted_join
from tallyworks.sources.workspace import materialize

LINKS_PER_PIECE = 100_000
# Number of PageRank iterations per query. Iterations in one query share a single shuffle of the edges.
STEPS_PER_QUERY = 5

# Id of the virtual node that holds the total score of all dangling nodes (those with no outgoing edges).
_VIRTUAL_NODE_ID = -1


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after exactly ``iterations`` steps from uniform scores.

    A node distributes its score in proportion to its outgoing edge weights; a dangling node distributes
    it evenly over all nodes. The scores sum to 1.

    Summing the dangling nodes' scores would need a separate job in every iteration. Instead, each edge
    into a dangling node also feeds a virtual node, which has an edge to every node.
    """
    edges = materialize(edges, "edges")
    nodes = _index_nodes(edges)
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    virtual_buckets = n_nodes // LINKS_PER_PIECE + 1
    indexed_edges = materialize(
        _edges_with_virtual_node(edges, nodes, n_nodes, virtual_buckets), "links"
    )

    # The virtual node's edges reach every node with share 1/N, so they also carry the teleport term.
    from_virtual_node = col("id") == _VIRTUAL_NODE_ID
    contribution = col("share") * (
        damping * col("score") + when(from_virtual_node, 1 - damping).otherwise(0.0)
    )
    next_score = [F.sum(contribution).alias("score")]
    scores = _gather(
        indexed_edges.filter(from_virtual_node), [F.sum("share").alias("score")]
    )
    for iteration in range(1, iterations + 1):
        scores = _gather(
            _scatter(scores, indexed_edges, in_pieces=virtual_buckets > 1), next_score
        )
        if iteration % STEPS_PER_QUERY == 0:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "id").select("node", "score")


def hop_distances(edges: DataFrame, origin: object) -> DataFrame:
    """Return each ``node`` with its ``distance`` in hops from ``origin``, or null if it is unreachable.

    Runs a breadth-first search until the frontier is empty. Each iteration follows only the frontier's
    outgoing edges and materializes only unvisited nodes.
    """
    edges = materialize(edges, "edges")
    nodes = _index_nodes(edges)
    indexed_edges = _join_target_ids(
        _join_source_ids(edges, nodes).select("id", "piece", "target"), nodes
    )
    indexed_edges = materialize(indexed_edges.drop("is_dead_end"), "links")

    visited = frontier = nodes.filter(col("node") == origin).selectExpr(
        "id", "pieces", "0 AS distance"
    )
    while not frontier.isEmpty():
        neighbours = _gather(
            _scatter(frontier, indexed_edges),
            [F.min(col("distance") + 1).alias("distance")],
        )
        frontier = materialize(neighbours.join(visited, "id", "left_anti"), "level")
        visited = visited.union(frontier)
    return nodes.join(visited, "id", "left").select("node", "distance")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node with its ``id``, out- and in-degree, total outgoing weight and salt bucket count."""
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(None))
    )
    nodes = endpoints.groupBy("node").agg(
        count("weight").alias("links_out"),
        count_if(col("weight").isNull()).alias("links_in"),
        F.sum("weight").alias("out_weight"),
        (floor(count("weight") / LINKS_PER_PIECE) + 1).alias("pieces"),
    )
    # Materialize immediately: the ids are nondeterministic and could change on recomputation.
    return materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")


def _edges_with_virtual_node(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, n_buckets: int
) -> DataFrame:
    """Return the indexed edges, including those to and from the virtual node, with normalized weights in ``share``."""
    transitions = _join_source_ids(edges, nodes).selectExpr(
        "id", "piece", "target", "weight / out_weight AS share"
    )
    teleports = nodes.select(
        lit(_VIRTUAL_NODE_ID),
        _salt_for("node", lit(n_buckets)),
        "node",
        lit(1 / n_nodes),
    )
    target_ids = when(
        col("is_dead_end"), array("to_id", lit(_VIRTUAL_NODE_ID))
    ).otherwise(array("to_id"))
    indexed_edges = (
        _join_target_ids(transitions.union(teleports), nodes)
        .withColumn("to_id", explode(target_ids))
        .withColumn(
            "to_pieces",
            when(col("to_id") == _VIRTUAL_NODE_ID, n_buckets).otherwise(
                col("to_pieces")
            ),
        )
        .drop("is_dead_end")
    )
    # Only nodes with an incoming edge have state, and the virtual node needs it even without dangling nodes.
    self_loop = {
        "id": _VIRTUAL_NODE_ID,
        "piece": 0,
        "share": 0.0,
        "to_id": _VIRTUAL_NODE_ID,
        "to_pieces": n_buckets,
    }
    one_row = edges.sparkSession.range(1, numPartitions=1)
    return indexed_edges.unionByName(
        one_row.select(*(lit(value).alias(name) for name, value in self_loop.items()))
    )


def _join_source_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    sources = nodes.filter("links_out > 0").selectExpr(
        "node AS source", "id", "pieces", "out_weight", "links_out"
    )
    indexed_edges = salted_join(edges, sources, ["source"], "links_out")
    return indexed_edges.withColumn("piece", _salt_for("target", col("pieces")))


def _join_target_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    # Add 1 to the in-degree to allow for an edge from the virtual node.
    targets = nodes.selectExpr(
        "node AS target",
        "id AS to_id",
        "pieces AS to_pieces",
        "links_out = 0 AS is_dead_end",
        "links_in + 1 AS n",
    )
    return salted_join(edges, targets, ["target"], "n").drop("target")


def _salt_for(target_col: str, n_buckets: Column) -> Column:
    return pmod(xxhash64(target_col), n_buckets)


def _scatter(state: DataFrame, edges: DataFrame, in_pieces: bool = True) -> DataFrame:
    """Join each edge to its source's state. With ``in_pieces=False``, skip salting and avoid reshuffling the state."""
    if not in_pieces:
        return edges.join(state, "id")
    salted_state = state.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    return edges.join(salted_state, ["id", "piece"])


def _gather(messages: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate each node's incoming messages into its next state."""
    return messages.groupBy(col("to_id").alias("id")).agg(
        F.max("to_pieces").alias("pieces"), *aggregates
    )
