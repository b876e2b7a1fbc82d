"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018).

Each iteration maps every node to the node with the lowest hash among itself and its neighbors, then
rewrites the edges to connect the merged nodes. Even a long chain shrinks by a constant factor per
iteration. Every iteration is materialized, and every join salts high-degree nodes to reduce skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, min_by, when, xxhash64

from tallyworks.llm.joins import salted_left_join
from tallyworks.operators.totals import salted_join
from tallyworks.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges between numeric IDs ``a`` and ``b``, return each connected ``node`` with its component's ``root``."""
    edges_df = materialize(edges_df.select("a", "b").filter("a != b"), "links")
    mappings = []
    while not edges_df.isEmpty():
        neighbors_df = edges_df.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        candidate = when(xxhash64("other") < xxhash64("node"), col("other")).otherwise(
            col("node")
        )
        root = min_by(candidate, xxhash64(candidate)).alias("root")
        mapping_df = materialize(
            neighbors_df.groupBy("node").agg(root, count("*").alias("degree")), "merges"
        )
        mappings.append(mapping_df.drop("degree"))
        for join_key, other_col in ("ab", "ba"):
            edges_df = salted_join(
                edges_df,
                mapping_df.withColumnRenamed("node", join_key),
                [join_key],
                "degree",
            )
            edges_df = edges_df.select(col("root").alias(join_key), other_col)
        edges_df = edges_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df = materialize(edges_df.distinct(), "links")
    roots_df = mappings.pop() if mappings else edges_df.toDF("node", "root")
    for mapping_df in reversed(mappings):
        joined_df = salted_left_join(
            mapping_df, roots_df.toDF("root", "final"), ["root"]
        )
        roots_df = materialize(
            joined_df.select("node", coalesce("final", "root").alias("root")), "roots"
        )
    return roots_df
