"""Data skew tests: a duplicate group with a third of the rows must not land in one task in any materialized step."""

import pytest
from pyspark.sql.functions import col, concat_ws, lit, md5, when, xxhash64

from tallyworks.llm import (
    components,
    near_duplicates,
    neighbour_graph,
    neighbour_search,
)
from tallyworks.operators import totals
from tallyworks.sources.workspace import materialize
from tests.comparing import shuffled_bytes_per_task
from tests.llm.corpus import random_text

ROWS = 24_000
TASKS = 16
# Without splitting, a hot key with a third of the rows would give one task over five times the mean load.
MAX_SKEW_RATIO = 3


@pytest.fixture
def overloaded_steps(configure, as_if_large, monkeypatch):
    """Return a function that runs a job and reports which of the given steps exceed ``MAX_SKEW_RATIO``."""
    configure(
        {
            "spark.sql.shuffle.partitions": str(TASKS),
            "spark.sql.files.minPartitionNum": str(2 * TASKS),
        }
    )
    monkeypatch.setattr(totals, "ROWS_PER_PIECE", 100)

    def find_skewed_steps(job, step_names):
        steps = []

        def materialize_spy(df, step_name):
            steps.append((step_name, df))
            return materialize(df, step_name)

        for module in (components, near_duplicates, neighbour_graph, neighbour_search):
            monkeypatch.setattr(module, "materialize", materialize_spy)
        steps.append(("result", job()))
        skew_ratios = {}
        for step_name in step_names:
            shuffles = [
                task_bytes
                for name, df in steps
                if name == step_name
                for task_bytes in shuffled_bytes_per_task(df)
            ]
            skew_ratios[step_name] = max(map(max, shuffles)) / (
                max(map(sum, shuffles)) / TASKS
            )
        return {
            step_name: ratio
            for step_name, ratio in skew_ratios.items()
            if ratio > MAX_SKEW_RATIO
        }

    return find_skewed_steps


def test_hub_node_does_not_cause_skew(spark, overloaded_steps):
    edges_df = spark.range(1, ROWS, numPartitions=TASKS).selectExpr(
        "xxhash64(id) AS a", "if(id % 3 = 0, 0, -id) AS b"
    )
    assert (
        overloaded_steps(
            lambda: components.connected_components(edges_df), ["links", "roots"]
        )
        == {}
    )


def test_exact_and_near_duplicates_do_not_cause_skew(spark, overloaded_steps):
    unique_text = md5(col("id").cast("string"))
    bucket = col("id") % 3
    text = when(bucket == 0, random_text(9, seed=1)).when(
        bucket == 1, concat_ws(" ", lit(random_text(5, seed=2)), unique_text)
    )
    docs_df = spark.range(ROWS, numPartitions=TASKS).select(
        xxhash64("id").alias("doc_id"), text.otherwise(unique_text)
    )

    def run_job():
        return near_duplicates.near_duplicate_components(
            docs_df.toDF("doc_id", "text"), threshold=0.3, group_sets=64
        )

    assert overloaded_steps(run_job, ["anchored", "result"]) == {}


def test_duplicate_vectors_do_not_cause_skew(spark, overloaded_steps):
    embedding_expr = "array(1.0, if(id % 3 = 0, 0, id % 100)) AS embedding"
    embeddings_df = spark.range(ROWS, numPartitions=TASKS).selectExpr(
        "xxhash64(id) AS vec_id", embedding_expr
    )

    def run_job():
        return neighbour_search.search_neighbours(
            neighbour_graph.build_neighbour_graph(embeddings_df), embeddings_df, k=1
        )

    assert overloaded_steps(run_job, ["members", "askers", "result"]) == {}
