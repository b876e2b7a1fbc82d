import random

from pyspark.sql.functions import col

from tallyworks.llm.quality import fit_quality_model, quality_scores, score_quality
from tallyworks.llm.tables import LABELS, sample_per_label
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words

LABEL_COLUMNS = "doc_id bigint, quality int"
VOCABULARY = random_words(150, seed=1)


def text(number):
    """Generate high-quality text for even numbers and uppercase spam for odd numbers."""
    words = random.Random(number).choices(VOCABULARY, k=40 + number % 300)
    return " ".join(words) if number % 2 == 0 else "!!! ".join(words).upper()


def test_classifies_unseen_texts_of_any_length(spark):
    labels = [(n, 1 - n % 2) for n in range(100, 300)] + [
        (100, 1),
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + [(n, text(n)) for n in range(100, 300)])
    model = fit_quality_model(docs_df, table(spark, labels, LABEL_COLUMNS))
    unseen_rows = [(n, text(n)) for n in range(300, 340)] + [
        (341, text(340) + "".join(map(text, range(1, 999, 2))))
    ]
    scored_rows = score_quality(documents(spark, unseen_rows), model).collect()
    assert [row.predicted for row in scored_rows] == [
        1 - row.doc_id % 2 for row in scored_rows
    ]

    scores = [
        (row.text, row.score)
        for row in score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    for labels, prior in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = fit_quality_model(docs_df, table(spark, labels, LABEL_COLUMNS))
        assert {
            round(row.score, 9) for row in score_quality(docs_df, model).collect()
        } == {prior}
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, table(spark, [], LABEL_COLUMNS))
        ).collect()
        == []
    )


def test_sampling_caps_rows_per_label_and_keeps_all_rare_label_rows(spark):
    labelled_df = spark.range(20_000).select(
        col("id").alias("doc_id"), (col("id") < 30).alias("label")
    )
    assert dict(
        sample_per_label(labelled_df, 3000).groupBy("label").count().collect()
    ) == {True: 30, False: 3000}


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, large_dir):
    rows = (
        quality_scores(spark, large_dir)
        .filter("held_out")
        .join(LABELS.load(spark, large_dir), "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.97
    assert abs(sum(row.score - row.quality for row in rows)) / len(rows) < 0.02
