"""Test language identification, including accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from starhatch.llm import jobs
from starhatch.llm.language import (
    FtrlOptimizer,
    TrainingConfig,
    fit_temperature,
    identify_languages,
    keep_languages,
    train_language_model,
)
from tests.llm.corpus import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import to_multiset

LABELLED_SCHEMA = "doc_id bigint, text string, lang string, score string"
TO_GREEK = str.maketrans("bdgklmnprstvzaeiouü", "βδγκλμνπρστφζαειουω")


def test_classifies_held_out_documents_accurately(spark, catalog_dir):
    docs_df = jobs.read_corpus_table(spark, catalog_dir)
    rows = jobs.document_languages(spark, catalog_dir).join(docs_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert len(rows) == docs_df.count() and 0.25 < len(held_out) / len(rows) < 0.4
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_edge_case_rows_have_valid_predictions(spark):
    greek_rows = [
        (100 + i, generate_text(i, 30).translate(TO_GREEK), "el", "old")
        for i in range(60)
    ]
    greek_rows.append((99, "βαδε κιλο", None, ""))
    docs_df = make_corpus_df(
        spark,
        [(*row, "xx", "old") for row in make_edge_case_rows()] + greek_rows,
        LABELLED_SCHEMA,
    )
    model = train_language_model(docs_df, TrainingConfig(rows_per_language=10))
    rows = identify_languages(docs_df, model).collect()
    predicted = {row.doc_id: row.lang_pred for row in rows}
    non_alpha_ids = {1, 2, 3, -(2**62)}
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert {
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    } == non_alpha_ids
    assert [predicted[doc_id] for doc_id in (6, 9, None, 99, 159)] == [
        "xx",
        "xx",
        "xx",
        "el",
        "el",
    ]
    assert to_multiset(keep_languages(docs_df, model)) == to_multiset(
        [row for row in docs_df.collect() if row.doc_id not in non_alpha_ids]
    )
    assert {
        row.doc_id for row in keep_languages(docs_df, model, ["el"]).collect()
    } == set(range(99, 160))


@pytest.mark.parametrize("rows", [[], [(1, "words", None, ""), (2, "123", "en", "")]])
def test_predicts_undetermined_without_labelled_words(spark, rows):
    docs_df = make_corpus_df(spark, rows, LABELLED_SCHEMA)
    model = train_language_model(docs_df)
    assert [row.lang_pred for row in identify_languages(docs_df, model).collect()] == [
        "und"
    ] * len(rows)
    assert [row.doc_id for row in keep_languages(docs_df, model).collect()] == [
        1
    ] * bool(rows)


def test_learns_language_with_only_duplicate_rows(spark):
    unique_df = make_corpus_df(
        spark,
        [
            (1, generate_text(1, 30), "xx", ""),
            (2, generate_text(2, 30).translate(TO_GREEK), "el", ""),
        ],
        LABELLED_SCHEMA,
    )
    duplicated_df = unique_df.withColumn("copy", explode(sequence(lit(1), lit(2000))))
    model = train_language_model(duplicated_df, TrainingConfig(rows_per_language=4))
    assert [
        row.lang_pred for row in identify_languages(unique_df, model).collect()
    ] == ["xx", "el"]


def test_l1_penalty_keeps_uninformative_feature_weights_at_zero():
    optimizer = FtrlOptimizer(2, TrainingConfig(l1=1.0))
    for step in range(200):
        optimizer.learn(np.array([step % 2, 2]), np.ones(2, np.float32), step % 2)
    weights = optimizer.weights()
    assert weights[0, 0] > 0 > weights[0, 1]
    assert not weights[:, 2:].any()


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    true_logits = 2 * rng.normal(size=(20_000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * true_logits, labels) == pytest.approx(3, rel=0.05)
