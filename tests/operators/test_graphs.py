import random
from collections import Counter

import pytest

from tallyworks.catalog import load_duckdb_sql
from tallyworks.operators import graphs
from tallyworks.operators.graphs import hop_distances, page_rank
from tallyworks.plans.weblog.navigation import log_page_rank
from tests.builders import table
from tests.comparing import assert_same_rows, duckdb_rows

EDGE_SCHEMA = "source string, target string, weight int"


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weight = Counter()
    for source, _, weight in edges:
        out_weight[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weight
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weight[source]
        scores = next_scores
    return list(scores.items())


@pytest.mark.parametrize(
    ("links_per_piece", "iterations"), [(3, 6), (1000, 1), (1000, 0)]
)
def test_page_rank_with_hub_and_dangling_nodes(
    spark, monkeypatch, as_if_large, links_per_piece, iterations
):
    monkeypatch.setattr(graphs, "LINKS_PER_PIECE", links_per_piece)
    rng = random.Random(5)
    pairs = {
        (rng.choice(["hub", str(rng.randrange(15))]), str(rng.randrange(25)))
        for _ in range(80)
    }
    edges = [(*pair, rng.randint(1, 9)) for pair in sorted(pairs | {("3", "hub")})]
    scores = page_rank(
        table(spark, edges, EDGE_SCHEMA), iterations=iterations
    ).collect()
    assert_same_rows(scores, reference_page_rank(edges, iterations))


def test_page_rank_without_dangling_nodes(spark):
    edges = [
        ("a", "b", 1),
        ("b", "a", 2),
        ("b", "c", 1),
        ("c", "a", 1),
        ("unlinked", "a", 5),
    ]
    assert_same_rows(
        page_rank(table(spark, edges, EDGE_SCHEMA), iterations=3).collect(),
        reference_page_rank(edges, 3),
    )


def test_sample_log_page_rank_matches_reference(spark, small_dir):
    transitions = [
        row[:3] for row in duckdb_rows(load_duckdb_sql("page_transitions"), small_dir)
    ]
    assert_same_rows(
        log_page_rank(spark, small_dir).collect(), reference_page_rank(transitions, 20)
    )


@pytest.mark.parametrize("links_per_piece", [3, 1000])
def test_hop_distances_handle_long_paths_and_cycles(
    spark, monkeypatch, links_per_piece
):
    monkeypatch.setattr(graphs, "LINKS_PER_PIECE", links_per_piece)
    path_edges = [(str(hop), str(hop + 1), 1) for hop in range(11)]
    leaf_edges = [("2", f"leaf{i}", 1) for i in range(10)]
    edges_df = table(
        spark,
        [*path_edges, *leaf_edges, ("7", "0", 1), ("island", "0", 1)],
        EDGE_SCHEMA,
    )
    expected = (
        {str(hop): hop for hop in range(12)}
        | {leaf: 3 for _, leaf, _ in leaf_edges}
        | {"island": None}
    )
    assert dict(hop_distances(edges_df, "0").collect()) == expected


def test_hop_distances_are_null_for_unknown_source_node(spark):
    assert dict(
        hop_distances(table(spark, [("a", "b", 1)], EDGE_SCHEMA), "/").collect()
    ) == {"a": None, "b": None}
