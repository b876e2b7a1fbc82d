"""End-to-end tests for the corpus pipeline. The credential is a dummy test value."""

import pyarrow.parquet as pq

import corpus_pipeline
from tallyworks.llm.tables import BENCHMARK, DOCUMENTS
from tallyworks.sources.workspace import materialize
from tests.builders import arrow_table
from tests.llm.corpus import edited, random_text, with_conflicting_columns, random_words

SECRET = 'token = "9f2c41d7b08e6a35c1d94e7f20ab58c3d6e1f047"'


def write_corpus_folder(corpus_dir, doc_rows, benchmark_rows):
    pq.write_table(
        arrow_table(doc_rows, DOCUMENTS.schema), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        arrow_table(benchmark_rows, BENCHMARK.schema), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_expected_rows_and_preserves_others(spark, tmp_path):
    texts = [
        random_text(200, 0),
        edited(random_words(200, 0), 2, 1),
        random_text(200, 0),
        None,
        "",
        "123 456",
    ]
    texts += [
        f"{random_text(99, 6)} {random_text(20, 77)}",
        f"{random_text(99, 7)} {SECRET}",
        random_text(9000, 8),
    ]
    rows = [(doc_id, text, "xx", "web", 0) for doc_id, text in enumerate(texts)]
    rows += [(9, random_text(50, 9), None, None, None)] * 2 + [
        (None, random_text(50, 10), "xx", "web", 1)
    ]
    corpus_dir = write_corpus_folder(tmp_path, rows, [(1, random_text(20, 77))])

    docs_df, dropped_ids_by_stage = (
        with_conflicting_columns(DOCUMENTS.load(spark, corpus_dir)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, corpus_dir), name
        )
        dropped_ids_by_stage[name] = {row.doc_id for row in previous_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        }
        assert name == "packing" or docs_df.dtypes == previous_df.dtypes
    assert list(dropped_ids_by_stage.values()) == [{3, 4, 5}, {1, 2}, {6}, set(), set()]
    redacted = previous_df.filter("doc_id = 7").first()
    assert (
        redacted.text == f'{random_text(99, 7)} token = "[SECRET]"'
        and redacted.n_chars == len(redacted.text)
    )
    assert docs_df.filter("doc_id = 8").count() > 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_folder(tmp_path, [], [])).collect()
        == []
    )
