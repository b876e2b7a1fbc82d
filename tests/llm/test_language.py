import numpy as np
import pytest

from tallyworks.llm.language import (
    document_languages,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tallyworks.llm.tables import DOCUMENTS
from tests.builders import table
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id bigint, text string, lang string"
# Eleven synthetic languages, enough to require two bit planes. Consecutive Latin alphabets overlap.
ALPHABETS = {
    f"l{n:02}": "abcdefghijklmnopqrstuvwxyz"[2 * n : 2 * n + 4] for n in range(10)
} | {"el": "αβγδ"}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (100 * k + n, random_text(300, n, ALPHABETS[lang]), lang)
        for k, lang in enumerate(ALPHABETS)
        for n in range(4)
    ]
    rows += [
        rows[0],
        (5000, "жжж", None),
        (5001, None, "l00"),
        (5002, "123", "mute"),
        (None, "жжж", "l01"),
    ]
    return with_conflicting_columns(table(spark, rows, COLUMNS))


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def predictions(spark, texts, model):
    rows = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    texts = [random_text(30, 77, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts.append(
        random_text(2000, 1, ALPHABETS["l00"])
        + " "
        + random_text(40_000, 2, ALPHABETS["l09"])
    )
    assert [lang for lang, _ in predictions(spark, texts, model)] == [*ALPHABETS, "l09"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.text for row in rows if row.lang_pred == "und"} == {
        None,
        "",
        " \t\n",
        "12 345 !?",
    }
    assert predictions(spark, ["жжж"], model) == [("el", 0.0)]


def test_filter_drops_unknown_languages_and_preserves_other_rows(spark, model):
    docs_df = documents(
        spark,
        [
            (1, random_text(20, 5, ALPHABETS["l03"])),
            (2, random_text(20, 5, "жзий")),
            (3, None),
            (4, "1 2"),
        ],
    )
    assert collect_sorted(filter_known_languages(docs_df, model)) == collect_sorted(
        docs_df.filter("doc_id = 1")
    )


def test_scores_correct_for_false_positives_in_saturated_filters(spark, training):
    saturated_model = fit_language_model(training, slot_bits=11)
    assert np.all(saturated_model.false_positive_rates() > 0.4)
    texts = [random_text(99, 9, "abcd"), random_text(999, 9, "жзийклмнопрстуф")]
    (lang, score), (_, unknown_lang_score) = predictions(spark, texts, saturated_model)
    assert lang == "l00" and score > 0.8 and unknown_lang_score < 0.25


def test_handles_empty_training_set(spark):
    empty_df = table(spark, [], COLUMNS)
    model = fit_language_model(empty_df)
    assert predictions(spark, ["text"], model) == [("und", 0.0)]
    assert identify_languages(empty_df, model).collect() == []
    filtered_df = filter_known_languages(
        documents(spark, [(1, "é"), (2, "42"), (3, None)]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    held_out_df = (
        document_languages(spark, small_dir)
        .filter("held_out")
        .join(DOCUMENTS.load(spark, small_dir), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
