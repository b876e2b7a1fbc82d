import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import neighbour_graph, neighbour_search, vector_blocks
from tallyworks.llm.neighbour_graph import build_neighbour_graph
from tallyworks.llm.neighbour_search import (
    nearest_embeddings,
    search_neighbours,
    search_to_recall,
)
from tallyworks.sources.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        )
    )


def brute_force_neighbours(queries, rows, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], float)
    neighbours = []
    for query_id, vector in queries:
        scores = (matrix * np.array(vector, float)).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return neighbours


def recall(actual, expected):
    scores = {(row.query_id, row.vec_id): row.score for row in actual}
    hits = [
        (scores[query_id, vec_id], score)
        for query_id, _, vec_id, score in expected
        if (query_id, vec_id) in scores
    ]
    assert len(actual) == len(expected) and all(
        math.isclose(*hit, rel_tol=1e-12) for hit in hits
    )
    return len(hits) / len(expected)


def test_search_is_exact_on_small_table_with_edge_cases(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
        (5, [-3e30, 1e-30]),
        (6, [2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = make_embeddings(
        spark,
        [
            *valid_rows[:-1],
            (6, [2.0]),
            valid_rows[0],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result = search_to_recall(build_neighbour_graph(df), df)
    assert_same_rows(
        result.neighbours.collect(), brute_force_neighbours(valid_rows, valid_rows, 20)
    )
    assert result.recall == 1


@pytest.mark.parametrize("shape", ["clusters", "unequal lengths", "a third are copies"])
def test_recall_for_indexed_and_new_queries(spark, monkeypatch, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3100, 16))
    if shape == "clusters":
        vectors += 2 * rng.normal(size=(12, 16))[rng.integers(12, size=3100)]
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 0.3, size=(3100, 1))
        # Vectors with the largest norms become hubs. Lower the limit so their blocks are split.
        monkeypatch.setattr(vector_blocks, "VISITOR_BYTES", 20_000)
    if shape == "a third are copies":
        vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    indexed_rows = rows[:3000]
    queries = rows[::50] + rows[3051:]
    graph = build_neighbour_graph(make_embeddings(spark, indexed_rows), degree=16)
    actual = search_neighbours(graph, make_embeddings(spark, queries), k=10).collect()
    assert graph.members.count() == 3000
    assert recall(actual, brute_force_neighbours(queries, indexed_rows, 10)) >= 0.95


def test_indexes_nodes_without_intra_block_edges(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(600, 8)).tolist()))
    graph = build_neighbour_graph(make_embeddings(spark, rows), degree=2, tolerance=0.4)
    adjacency_lists = np.concatenate(
        [np.frombuffer(row.records, "<i8") for row in graph.links.collect()]
    ).reshape(600, -1)
    assert graph.n_blocks > 2 * graph.degree
    assert (adjacency_lists != vector_blocks.NO_NODE).any(axis=1).all()


def test_beam_width_increases_until_target_recall_is_reached(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(2000, 32)).tolist()))
    graph = build_neighbour_graph(make_embeddings(spark, rows), degree=10)
    queries_df = make_embeddings(spark, rows[::20])
    expected = brute_force_neighbours(rows[::20], rows, 10)

    with pytest.warns(UserWarning, match="Recall is only"):
        capped = search_to_recall(graph, queries_df, k=10, beam=14, max_beam=14)
    assert (
        capped.recall == pytest.approx(recall(capped.neighbours.collect(), expected))
        and capped.recall < 0.9
    )

    widened = search_to_recall(graph, queries_df, k=10, beam=14, sample_size=60)
    assert widened.beam > 14 and recall(widened.neighbours.collect(), expected) >= 0.9


def test_multi_block_search_keeps_intermediate_tables_below_twice_index_size(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_blocks, "_MAX_BLOCK_VECTORS", 64)
    rows = list(enumerate(np.random.default_rng(4).normal(size=(800, 16)).tolist()))
    graph = build_neighbour_graph(
        make_embeddings(spark, rows), degree=12, tolerance=0.2
    )
    materialized_dfs = []

    def materialize_spy(df, step_name):
        materialized_dfs.append(materialize(df, step_name))
        return materialized_dfs[-1]

    def sum_record_bytes(df):
        return df.selectExpr("zeroifnull(sum(length(records)))").first()[0]

    monkeypatch.setattr(neighbour_search, "materialize", materialize_spy)
    actual = search_neighbours(graph, make_embeddings(spark, rows[::8]), k=10).collect()
    assert (
        graph.n_blocks == 13
        and recall(actual, brute_force_neighbours(rows[::8], rows, 10)) >= 0.95
    )
    max_bytes = max(
        sum_record_bytes(df) for df in materialized_dfs if "records" in df.columns
    )
    assert max_bytes < 2 * sum_record_bytes(graph.vectors.union(graph.links))


def test_update_top_k_peak_memory_is_below_input_size():
    scores = np.random.default_rng(5).random((1000, 2000))
    nodes, slots = np.indices(scores.shape)
    fields = [("slot", "<u2"), ("node", "<i8"), ("score", "<f8")]
    candidates = vector_blocks.records(
        fields, slots.ravel(), nodes.ravel(), scores.ravel()
    )
    tracemalloc.start()
    try:
        top_k = vector_blocks.update_top_k(
            vector_blocks.empty_top_k_lists(2000, 5), candidates
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (top_k["nodes"] == np.argsort(-scores, axis=0)[:5].T).all() and top_k[
        "fresh"
    ].all()
    assert peak_bytes < candidates.nbytes


def test_batch_pairs_bounds_batch_size_and_preserves_all_pairs(monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_PAIRS_PER_LOAD", 4)
    pairs = ((chunk, -chunk) for chunk in np.split(np.arange(11), [0, 3, 5, 5, 9]))
    batches = list(neighbour_graph._batch_pairs(pairs))
    assert [targets.tolist() for targets, _ in batches] == [
        [0, 1, 2, 3, 4],
        [5, 6, 7, 8],
        [9, 10],
    ]
    assert all((candidates == -targets).all() for targets, candidates in batches)


def test_empty_index_or_query_set_returns_no_neighbours(spark):
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    empty_df = make_embeddings(spark, [])
    for indexed_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ]:
        result = search_to_recall(build_neighbour_graph(indexed_df), queries_df)
        assert result.neighbours.collect() == [] and result.recall == 1


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = (
        spark.read.parquet(f"{large_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_neighbours(
        [row for row in rows if row.vec_id % 20 == 0], rows, 20
    )
    assert recall(nearest_embeddings(spark, large_dir).collect(), expected) >= 0.95
