"""Tests for source mixing: hand-computed targets, sampling rates and the rounding error of copy counts."""

import random
from collections import Counter

import numpy as np
import pytest

from farehouse.llm.mixing import Mixture, mix_sources, plan_mix
from farehouse.llm.queries import source_mix
from farehouse.session import create_small_df
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import make_documents_df

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"
MIXTURE = Mixture((3, 1, 2), volume=1.5)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = ["Z", "a", "a", "a", "é", None]
    rows = [
        (doc_id, rng.choice(sources), "w " * int(rng.lognormvariate(3, 1)))
        for doc_id in range(600)
    ]
    rows += [(doc_id, "a", "one of many copies") for doc_id in range(600, 900)]
    rows += [rows[0], (None, "é", "no id"), (900, "a", None), (901, "é", "w " * 9000)]
    return make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, MIXTURE).toPandas()


def test_query_allocates_target_volume_across_sources(spark, medium_data):
    mix_pdf = source_mix(spark, medium_data).toPandas()
    assert list(mix_pdf.columns[:5]) == [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ]
    source_totals = mix_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        source_totals["size"].equals(source_totals.source_size)
        and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    np.testing.assert_allclose(source_totals.taken, source_totals.target, rtol=0.01)


@pytest.mark.parametrize(
    ("mixture", "sizes", "targets"),
    [
        (MIXTURE, [100, 100, 100], [200, 250 / 3, 500 / 3]),
        (MIXTURE, [10, 170, 20], [20, 240, 40]),
        (MIXTURE, [0, 0, 0], [0, 0, 0]),
        (Mixture({"a": 1, None: 1}, volume=5), [10, 20, 30], [20, 0, 60]),
    ],
)
def test_shortfall_from_capped_sources_is_redistributed(mixture, sizes, targets):
    np.testing.assert_allclose(
        mixture.targets(["a", "b", None], np.array(sizes)), targets
    )


def test_sampling_rates_meet_targets_and_are_exponentially_tilted_by_size(plan):
    assert len(plan) == 904 and (plan.copies[plan["size"] == 0] == 0).all()
    by_source = plan.groupby("source", dropna=False)
    expected_targets = MIXTURE.targets(
        ["Z", "a", "é", None], by_source["size"].sum().to_numpy()
    )
    for (_, source_pdf), target in zip(by_source, expected_targets, strict=True):
        assert (source_pdf.target == target).all()
        assert (source_pdf.rate * source_pdf["size"]).sum() == pytest.approx(
            target, abs=0.1
        )
        unclipped_pdf = source_pdf[(source_pdf.rate > 0) & (source_pdf.rate < 2)]
        assert (np.log(unclipped_pdf.rate) / unclipped_pdf["size"]).round(
            10
        ).nunique() <= 1
        assert (source_pdf.copies * source_pdf["size"]).sum() == pytest.approx(
            target, rel=0.002
        )
    assert plan.copies.between(0, 2).all()
    assert set(plan.source[(plan.copies - plan.rate).abs() >= 1]) == {
        plan.source[plan["size"].idxmax()]
    }


def test_copy_counts_match_plan_regardless_of_partitioning(docs, plan):
    mixed_df = mix_sources(docs.repartition(5), MIXTURE)
    assert mixed_df.columns == docs.columns
    planned_copies = plan.fillna({"doc_id": -1}).groupby("doc_id").copies.sum()
    assert Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(mixed_df.fillna({"doc_id": -1}), "doc_id")
    ) == Counter(dict(planned_copies))


def test_large_group_of_identical_documents_is_sampled_at_target_rate(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'a' AS source", "'same text' AS text"
    )
    counts = dict(
        plan_mix(duplicates_df, Mixture([1], volume=0.37))
        .groupBy("copies")
        .count()
        .collect()
    )
    assert counts.keys() == {0, 1} and counts[1] == pytest.approx(1850, abs=5)


def test_copies_of_skewed_key_are_distributed_across_tasks(spark_as_for_large_data):
    skewed_df = spark_as_for_large_data.range(3000).selectExpr(
        "id AS row_no",
        "IF(id < 1000, 0, id) AS doc_id",
        "IF(id < 1000, 'a', 'b') AS source",
        "'same text' AS text",
    )
    mixed_df = mix_sources(skewed_df, Mixture({"a": 1300, "b": 1700})).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_pdf = mixed_df.toPandas().query("source == 'a'")
    assert Counter(hot_key_pdf.row_no.value_counts()) == {1: 700, 2: 300}
    assert hot_key_pdf.task.value_counts().max() < len(hot_key_pdf) / 2


def test_sampling_rows_with_null_ids_is_order_independent(spark):
    rows = [(None, "a", f"text {i}") for i in range(40)]
    half_mixture = Mixture([1], volume=0.5)
    forward_sample, reversed_sample = (
        collect_sorted_rows(
            mix_sources(
                create_small_df(spark, ordered_rows, SOURCE_DOCUMENT_SCHEMA),
                half_mixture,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_sample == reversed_sample and len(forward_sample) == 20


def test_empty_tables_blank_texts_and_zero_weight_sources_yield_no_rows(spark, docs):
    assert plan_mix(docs.limit(0), MIXTURE).isEmpty()
    assert mix_sources(
        make_documents_df(
            spark, [(1, "a", " "), (2, None, None)], SOURCE_DOCUMENT_SCHEMA
        ),
        MIXTURE,
    ).isEmpty()
    assert collect_sorted_rows(
        mix_sources(docs, Mixture({"Z": 1})).select("source").distinct()
    ) == [("Z",)]
