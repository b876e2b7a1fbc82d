import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import joins
from tallyworks.llm.components import connected_components
from tallyworks.llm.near_duplicates import (
    DUPLICATE_COMPONENTS_SQL,
    drop_near_duplicates,
    duplicate_components,
    near_duplicate_components,
    find_similar_pairs,
)
from tallyworks.llm.shingles import build_shingle_sets
from tests.builders import table
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    edited,
    random_text,
    random_words,
)

FRAGMENTS = ["a", "A", "É", " ", "\x0b", "\x00", "\xa0", "b" * 8, "c" * 33]


def reference_shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def reference_components(rows, threshold=Fraction(3, 4), width=5):
    """Compute the expected components from the Jaccard similarity of every pair of documents."""
    shingle_sets, roots = [reference_shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for a, b in itertools.combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            roots = [roots[a] if root == roots[b] else root for root in roots]
    min_id_by_root = {
        root: min(rows[i][0] for i in range(len(rows)) if roots[i] == root)
        for root in set(roots)
    }
    return sort_rows(
        (doc_id, len(shingle_sets[i]), min_id_by_root[roots[i]])
        for i, (doc_id, _) in enumerate(rows)
    )


def adversarial_texts():
    """Generate clusters of varying similarity, a chain, shared boilerplate, and pairs at and just below the threshold."""
    texts = [
        edited(random_words(200, cluster), n % 8, 100 * cluster + n)
        for cluster in range(3)
        for n in range(cluster, 60)
    ]
    texts += [
        " ".join(random_words(600, seed=7)[start : start + 100])
        for start in range(0, 500, 11)
    ]
    texts += [
        f"{random_text(60, seed=8)} {random_text(n % 40, 1000 + n)}" for n in range(80)
    ]
    for seed, prefix_len in itertools.product(range(20, 26), (34, 33)):
        texts += [
            random_text(44, seed + prefix_len * 100),
            " ".join(random_words(44, seed + prefix_len * 100)[:prefix_len]),
        ]
    random.Random(0).shuffle(texts)
    return texts


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_hashing_preserves_shingle_overlap(texts):
    hashed_sets = build_shingle_sets(
        pa.array([text.encode() for text in texts], pa.binary()), width=3
    )
    for a, b in itertools.combinations_with_replacement(range(len(texts)), 2):
        expected = reference_shingles(texts[a], 3) & reference_shingles(texts[b], 3)
        assert sum(
            shingle_hash in hashed_sets.of(b) for shingle_hash in hashed_sets.of(a)
        ) == len(expected)


@pytest.mark.parametrize("group_sets", [1, 7, 512])
def test_components_match_brute_force(spark, as_if_large, group_sets):
    rows = EDGE_CASE_ROWS + list(enumerate(adversarial_texts(), 100))
    assert collect_sorted(
        near_duplicate_components(documents(spark, rows), group_sets=group_sets)
    ) == reference_components(rows)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1)])
def test_components_match_brute_force_for_short_texts_with_small_vocabulary(
    spark, threshold
):
    rng = random.Random(4)
    rows = [
        (n, " ".join(rng.choices("abcdefghijklmnopqrstuvwx", k=rng.randrange(12))))
        for n in range(300)
    ]
    components_df = near_duplicate_components(
        documents(spark, rows), float(threshold), width=1, group_sets=5
    )
    assert collect_sorted(components_df) == reference_components(
        rows, threshold, width=1
    )


def test_similar_pairs_match_brute_force(spark):
    rows = list(enumerate([*adversarial_texts(), None, "", "x", "X"]))
    first_id_by_shingles = {}
    expected = []
    for doc_id, text in rows:
        shingles = frozenset(reference_shingles(text))
        if shingles and first_id_by_shingles.setdefault(shingles, doc_id) != doc_id:
            expected.append((first_id_by_shingles[shingles], doc_id, 1.0))
    for a, b in itertools.combinations(first_id_by_shingles, 2):
        if 4 * len(a & b) >= 3 * len(a | b):
            expected.append(
                (
                    first_id_by_shingles[a],
                    first_id_by_shingles[b],
                    len(a & b) / len(a | b),
                )
            )
    assert collect_sorted(
        find_similar_pairs(
            documents(spark, [*rows, rows[-1], (None, "x")]), group_sets=7
        )
    ) == sort_rows(expected)


def test_deduplication_keeps_one_document_per_component(spark):
    original = random_words(100, seed=1)
    rows = [
        (5, " ".join(original)),
        (2, edited(original, 1, 1)),
        (7, random_text(9, 2)),
        (8, None),
        (9, None),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(
        docs_df.filter("doc_id IS DISTINCT FROM 5")
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_components_match_sql_on_sample_corpus(spark, small_dir):
    assert_matches_sql(
        duplicate_components(spark, small_dir), DUPLICATE_COMPONENTS_SQL, small_dir
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 500)]
        + [(900, 900)]
    )
    roots = dict(
        connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert len(roots) == 800 and len(set(roots.values())) == 2
    assert all(root == roots[0 if node >= 0 else -1] for node, root in roots.items())


def test_saturated_bitmap_does_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    docs_df = documents(spark, [(n, "x") for n in range(900)])
    even_ids_df = spark.range(0, 900, 2).toDF("doc_id")
    assert collect_sorted(
        joins.anti_join_by_id(docs_df, even_ids_df)
    ) == collect_sorted(docs_df.filter("doc_id % 2 = 1"))
    assert collect_sorted(joins.join_by_id(docs_df, even_ids_df)) == collect_sorted(
        docs_df.filter("doc_id % 2 = 0")
    )
