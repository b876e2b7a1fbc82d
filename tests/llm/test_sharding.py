import functools
import hashlib
import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from tallyworks.llm.sharding import (
    Boundaries,
    assign_shards,
    balanced_shards,
    write_shards,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def brute_force_min_capacity(sizes, num_shards):
    """Return the smallest possible maximum shard size by trying every split point."""
    offsets = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_capacity(start, remaining):
        if remaining == 1:
            return offsets[-1] - offsets[start]
        return min(
            max(offsets[i] - offsets[start], min_capacity(i, remaining - 1))
            for i in range(start, len(offsets))
        )

    return min_capacity(0, num_shards)


def shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@given(st.lists(st.integers(1, 30) | st.just(500), max_size=14), st.integers(1, 6))
def test_split_points_minimize_max_shard_size(sizes, num_shards):
    offsets = [0, *itertools.accumulate(sizes)]
    boundaries = Boundaries(offsets[-1])
    boundaries.learn((start, end, 0, 0) for start, end in itertools.pairwise(offsets))
    starts = boundaries.shard_starts(num_shards)
    assert (
        len(starts) == num_shards
        and starts == sorted(starts)
        and set(starts) <= set(offsets)
    )
    assert max(
        b - a for a, b in itertools.pairwise([*starts, offsets[-1]])
    ) == brute_force_min_capacity(sizes, num_shards)


def test_sharding_is_optimal_with_paged_boundaries(spark, as_if_large):
    rng = random.Random(3)
    rows = [(doc_id, "x" * rng.choice([1, 5, 40, 300])) for doc_id in range(240)]
    assignments = assign_shards(
        documents(spark, rows), 7, group=floor(col("doc_id") / 2), rows_per_page=4
    ).collect()
    sizes = [len(rows[i][1]) + len(rows[i + 1][1]) + 32 for i in range(0, 240, 2)]
    assert max(shard_sizes(assignments).values()) == brute_force_min_capacity(sizes, 7)
    assert [
        row.doc_id for row in sorted(assignments, key=lambda row: (row.shard, row.slot))
    ] == list(range(240))


def test_duplicates_share_a_shard_and_edge_case_rows_are_assigned(spark, as_if_large):
    rows = EDGE_CASE_ROWS + [
        (100 + i, "the same" if i % 3 == 0 else str(i)) for i in range(90)
    ]
    assignments = assign_shards(documents(spark, rows), 5).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (i, len(t) + 16, zlib.crc32(t)) for i, t in texts
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in texts}
    )
    group_sizes = Counter()
    for _, text in texts:
        group_sizes[hashlib.sha256(text).digest()] += len(text) + 16
    assert max(shard_sizes(assignments).values()) == brute_force_min_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], 5
    )


def test_handles_small_and_empty_inputs_and_rejects_zero_shards(spark, tmp_path):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    write_shards(docs_df, assign_shards(docs_df), str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")).select("shard", "slot")
    ) == [(0, 0), (1, 0)]
    assert assign_shards(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_sample_corpus_fills_forty_shards(spark, small_dir):
    assignments_df = balanced_shards(spark, small_dir)
    assert [dtype for _, dtype in assignments_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert shard_sizes(assignments_df.collect()).keys() == set(range(40))
