"""Tests for the quality classifier: held-out accuracy and edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from farehouse.llm.quality import (
    TrainingSettings,
    filter_by_quality,
    train_quality_model,
)
from farehouse.llm.queries import quality_scores
from farehouse.llm.recipe import quality_model
from farehouse.llm.tables import held_out, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_words,
    make_documents_df,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_text(doc_id: int, num_words: int = 80) -> str:
    """Generate synthetic text. Every third doc_id gets low-quality text: uppercase words followed by "!!"."""
    return " ".join(
        word if doc_id % 3 else f"{word.upper()}!!"
        for word in generate_words(doc_id, num_words)
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(90)]
    return make_documents_df(
        spark, [*rows, rows[0], (None, generate_text(1)), (100, None)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    return make_documents_df(
        spark,
        [*rows, rows[1], (2, None), (4, 7), (None, 1), (100, 0), (999, 1)],
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels)


def test_held_out_recall_meets_per_class_thresholds(spark, medium_data):
    scores_df = quality_scores(spark, medium_data)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[0] >= 0.9 and recalls[1] >= 0.99


def test_unseen_texts_are_scored_without_truncation(spark, model):
    text_with_junk_suffix = f"{generate_text(1, 2000)} {generate_text(3, 300_000)}"
    good_score, junk_score, long_good_score, long_junk_score = evaluate_on_texts(
        spark,
        model.score("text"),
        [
            generate_text(200),
            generate_text(201),
            generate_text(202, 300_000),
            text_with_junk_suffix,
        ],
    )
    assert (
        min(good_score, long_good_score) > 0.9
        and max(junk_score, long_junk_score) < 0.1
    )


def test_edge_case_scores_are_probabilities_and_blank_texts_score_equally(spark, model):
    scores = evaluate_on_texts(spark, model.score("text"), EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:3])) == 1


def test_filter_preserves_columns_and_rows_with_null_ids(docs, model):
    filtered_df = filter_by_quality(docs.filter("text IS NOT NULL"), model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        None,
        *(doc_id for doc_id in range(90) if doc_id % 3),
    }


def test_model_is_independent_of_partitioning_and_held_out_labels(docs, labels):
    flipped_labels = labels.withColumn(
        "quality", when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    np.testing.assert_allclose(
        quality_model(docs, labels).weights,
        quality_model(docs.coalesce(1), flipped_labels).weights,
    )


def test_max_examples_and_strong_l1_penalty_each_increase_sparsity(docs, labels, model):
    for settings in (
        TrainingSettings(max_examples=10, epochs=1),
        TrainingSettings(l1=0.5, epochs=1),
    ):
        weights = train_quality_model(docs, labels, settings).weights
        assert 0 < np.count_nonzero(weights) < np.count_nonzero(model.weights)


def test_model_trained_on_empty_data_returns_neutral_scores(spark, docs, labels):
    untrained_model = train_quality_model(docs.limit(0), labels)
    assert evaluate_on_texts(
        spark, untrained_model.score("text"), ["any text", None]
    ) == [0.5, 0.5]
    assert filter_by_quality(
        docs.limit(0), train_quality_model(docs, labels.limit(0))
    ).isEmpty()
