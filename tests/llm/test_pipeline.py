"""Tests that each corpus pipeline stage applies its transformation and retains clean documents."""

import pytest

import corpus_pipeline
from farehouse.llm.runtime import store
from farehouse.llm.tables import read_table
from farehouse.session import create_small_df
from tests.datasets import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, sha256, make_documents_df
from tests.llm.test_tokenizer import WORD_FILE, run_reference_tokenizer


@pytest.fixture(scope="module")
def outputs(spark, medium_data):
    """Return the input documents followed by the output of each stage."""
    stage_dfs = [read_table(spark, medium_data, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], medium_data)))
    return stage_dfs


def collect_texts(docs) -> dict[int, str]:
    return dict(collect_sorted_rows(docs, "doc_id", "text"))


def write_corpus(spark, directory, rows) -> str:
    make_documents_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_all_stages_except_last_preserve_document_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_quality_filter_agrees_with_labels(spark, medium_data, outputs):
    retained_texts = collect_texts(outputs[1])
    labels = collect_sorted_rows(
        read_table(spark, medium_data, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in retained_texts) == bool(quality) for doc_id, quality in labels
    ) >= 0.99 * len(labels)


def test_deduplication_keeps_one_document_per_group(outputs):
    groups = brute_force.find_near_duplicates(collect_texts(outputs[1]), 5, "0.8")
    assert (
        collect_texts(outputs[2]).keys()
        == {component for _, component in groups.values()}
        < groups.keys()
    )


def test_redaction_masks_secrets_and_leaves_clean_documents_unchanged(outputs):
    before = collect_texts(outputs[2])
    after = collect_texts(outputs[3])
    ids_with_secrets = {
        doc_id for doc_id, text in before.items() if brute_force.pattern_spans(text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in before if before[doc_id] != after[doc_id]
    }
    assert not any(map(brute_force.pattern_spans, after.values()))
    assert outputs[3].filter("n_chars <> length(text)").isEmpty()


def test_mix_meets_target_volume_and_every_copy_is_tokenized(outputs):
    mixed_rows = collect_sorted_rows(outputs[4], "doc_id", "text")
    input_word_count = sum(
        len(brute_force.words_of(text)) for text in collect_texts(outputs[3]).values()
    )
    assert sum(
        len(brute_force.words_of(text)) for _, text in mixed_rows
    ) == pytest.approx(1.5 * input_word_count, rel=0.002)
    encoded = run_reference_tokenizer(WORD_FILE, [text for _, text in mixed_rows])
    expected = [
        (doc_id, ids, len(ids), sha256(decoded))
        for (doc_id, _), (ids, decoded) in zip(mixed_rows, encoded)
    ]
    assert (
        collect_sorted_rows(
            outputs[5], "doc_id", "token_ids", "n_tokens", "decoded_sha256"
        )
        == expected
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tokens_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, [*rows, *rows, (None, "no id", "en", None, 5)]),
    )
    assert collect_sorted_rows(tokens_df.select("doc_id").distinct()) == [
        (None,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
