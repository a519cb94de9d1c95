"""Tests for language identification: held-out accuracy, and Viterbi decoding against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.arrays import counts_to_offsets
from farehouse.llm.language import train_language_model
from farehouse.llm.queries import document_languages
from farehouse.llm.tables import read_table
from farehouse.llm.viterbi import decode_spans
from tests.llm.corpus import evaluate_on_texts, make_documents_df

# Syllables for synthetic languages: two in Latin script, one in Cyrillic, and two that share Han characters.
SYLLABLES = {
    "ka": "ka ki ko ta to na".split(),
    "el": "el er es an on que".split(),
    "ru": "ра по ст ни ко".split(),
    "zh": "山 水 人 大".split(),
    "ja": "山 水 の は です".split(),
}
LABELLED_TEXT_SCHEMA = "lang string, text string"


def generate_sentence(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (lang, generate_sentence(lang, 200, seed))
        for lang in SYLLABLES
        for seed in (1, 1, 2)
    ]
    model = train_language_model(
        make_documents_df(
            spark,
            [*rows, (None, "ka"), ("xx", None), ("yy", "1 2")],
            LABELLED_TEXT_SCHEMA,
        )
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    return lambda *texts: evaluate_on_texts(spark, model.identify("text"), texts)


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    predictions_df = document_languages(spark, medium_data)
    assert predictions_df.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.filter("held_out").join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    accuracy, min_score, max_score = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "min(score)", "max(score)"
    ).first()
    assert accuracy >= 0.98 and 0 <= min_score <= max_score <= 1


def test_multilingual_text_is_segmented_with_code_point_offsets(identify):
    segments = [
        ("ru", generate_sentence("ru", 8)),
        ("ka", generate_sentence("ka", 60)),
        ("el", generate_sentence("el", 10)),
        ("ru", "Рапо!"),
    ]
    text = "😀 1. " + "\n".join(segment for _, segment in segments)
    (prediction,) = identify(text)
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == segments
    assert prediction["lang"] == "ka" and 0.6 < prediction["score"] < 0.9


def test_single_loanword_does_not_trigger_language_switch(identify):
    (prediction,) = identify(
        f"{generate_sentence('ka', 10)} queeleresque {generate_sentence('ka', 10)}"
    )
    assert [span["lang"] for span in prediction["spans"]] == ["ka"]


def test_script_narrows_candidates_even_for_unseen_letters(identify):
    assert [
        prediction["lang"] for prediction in identify("ЩУЖ", "人大人大カ", "人大人大")
    ] == ["ru", "ja", "zh"]


def test_long_text_is_classified_without_truncation(identify):
    (prediction,) = identify(
        f"{generate_sentence('ka', 20_000)} {generate_sentence('el', 40_000)}"
    )
    assert (prediction["lang"], len(prediction["spans"])) == ("el", 2)


def test_only_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    identify,
):
    assert (
        identify(None, "", " \n", "12 ² + _ 😀\x00")
        == [{"lang": "und", "score": 0.0, "spans": []}] * 4
    )
    (unknown_script,) = identify("ᚠᚢᚦ")
    assert (unknown_script["lang"], unknown_script["score"]) == (
        "el",
        pytest.approx(1 / len(SYLLABLES)),
    )


def test_model_trained_on_empty_data_returns_undetermined(spark):
    model = train_language_model(make_documents_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert evaluate_on_texts(spark, model.identify("text")["lang"], ["kaki", None]) == [
        "und",
        "und",
    ]
    assert evaluate_on_texts(spark, model.identify("text"), []) == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5), max_size=4),
    st.integers(0, 5),
)
def test_viterbi_finds_highest_scoring_path(sequences, penalty):
    def score_path(rows, labels) -> float:
        switches = sum(previous != current for previous, current in pairwise(labels))
        return (
            sum(row[label] for row, label in zip(rows, labels, strict=True))
            - penalty * switches
        )

    offsets = counts_to_offsets([len(rows) for rows in sequences])
    starts, ends, labels = decode_spans(
        np.array(sum(sequences, []), np.float32).reshape(-1, 3), offsets, penalty
    )
    decoded_labels = np.repeat(labels, ends - starts)
    for rows, (start, end) in zip(sequences, pairwise(offsets)):
        assert score_path(rows, decoded_labels[start:end]) == max(
            score_path(rows, path) for path in product(range(3), repeat=len(rows))
        )
