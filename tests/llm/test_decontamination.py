import random
import re

import numpy as np
import pytest

from tallyworks.llm.decontamination import (
    CONTAMINATED_DOCUMENTS_SQL,
    contaminated_documents,
    drop_contaminated,
    find_benchmark_items,
    signature_bits,
)
from tallyworks.llm.tables import BENCHMARK, DOCUMENTS
from tests.builders import table
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)


def reference_matches(docs, items):
    """Compute the expected matches by comparing every document with every benchmark item."""

    def build_shingles(text):
        tokens = re.findall(r"[^\W_]+", (text or "").casefold())
        return (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )

    docs, items = [(i, build_shingles(text)) for i, text in docs], [
        (i, build_shingles(text)) for i, text in set(items)
    ]
    overlaps = (
        (doc_id, item_id, len(doc & item), len(item))
        for doc_id, doc in docs
        for item_id, item in items
        if item
    )
    return sort_rows(
        (*match, match[2] / match[3])
        for match in overlaps
        if 4 * match[2] >= 3 * match[3]
    )


@pytest.mark.parametrize("block_bytes", [8000, 1 << 20])
def test_benchmark_matches_agree_with_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = [
        (n, random_text(length, 5000 + n))
        for n, length in enumerate([5, 6, 9, 14, 20, 36, 60, 130, 700] * 2)
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(100, 260):
        excerpt = rng.choice(items)[1].split()
        excerpt = excerpt[
            : round(len(excerpt) * rng.choice([0.4, 0.74, 0.78, 0.82, 1]))
        ]
        padding = random_words(rng.choice([0, 30, 1000, 8000]), doc_id)
        rows.append(
            (
                doc_id,
                " ".join([*padding, ", ".join(excerpt).upper() + "”", *padding[:9]]),
            )
        )
    items += [
        items[0],
        (50, items[1][1]),
        (None, items[2][1]),
        (51, None),
        (52, "?!"),
        (53, "one"),
    ]
    benchmark_df = with_conflicting_columns(table(spark, items, BENCHMARK.schema))
    matches_df = find_benchmark_items(
        documents(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert collect_sorted(matches_df) == reference_matches(rows, items)


def test_items_sharing_a_template_have_no_false_or_missed_matches(spark):
    template = random_text(30, seed=1)
    items = [
        (item_id, f"{template} {random_text(item_id % 25, 100 + item_id)}")
        for item_id in range(100)
    ]
    rows = [
        (1, f"{random_text(5000, 2)} {template}"),
        (2, f"{items[24][1]} {random_text(5000, 3)}"),
    ]
    matches_df = find_benchmark_items(
        documents(spark, rows), table(spark, items, BENCHMARK.schema)
    )
    assert collect_sorted(matches_df) == reference_matches(rows, items)


def test_signature_bits_increase_with_document_size_and_decrease_with_min_overlap():
    sizes = np.array([4, 14])
    assert signature_bits(sizes, least_shared=200).tolist() == [3, 13]
    assert signature_bits(sizes, least_shared=6).tolist() == [8, 18]


def test_drops_only_contaminated_documents(spark):
    docs_df = documents(
        spark,
        [(1, f"It asks: {random_text(9, 1)}?"), (2, random_text(9, 2)), (3, None)],
    )
    benchmark_df = table(spark, [(1, random_text(9, 1))], BENCHMARK.schema)
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == collect_sorted(
        docs_df.filter("doc_id > 1")
    )
    assert collect_sorted(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_sorted(docs_df)
    assert collect_sorted(drop_contaminated(docs_df.limit(0), benchmark_df)) == []


def test_contamination_flags_match_sql_and_brute_force_on_sample_corpus(
    spark, small_dir
):
    docs = DOCUMENTS.load(spark, small_dir).select("doc_id", "text").collect()
    contaminated_ids = {
        match[0]
        for match in reference_matches(docs, BENCHMARK.load(spark, small_dir).collect())
    }
    result_df = contaminated_documents(spark, small_dir)
    assert_matches_sql(result_df, CONTAMINATED_DOCUMENTS_SQL, small_dir)
    flags = {row.doc_id: row.contaminated for row in result_df.collect()}
    assert contaminated_ids and flags == {
        row.doc_id: row.doc_id in contaminated_ids for row in docs
    }
