"""Tests for the nearest-neighbour graph index against a brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from farehouse.llm.graph import NO_NODE, GraphSettings, beam_search, build_graph
from farehouse.llm.neighbours import build_index
from farehouse.llm.queries import nearest_neighbours
from tests.datasets import collect_sorted_rows
from tests.llm.brute_force import find_nearest_neighbours
from tests.llm.corpus import make_documents_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list[tuple], ground_truth: dict[int, list[tuple[int, float]]]
) -> float:
    """Return the fraction of true neighbours retrieved, asserting that their scores match the ground truth."""
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in results}
    true_scores = {
        (query_id, vec_id): score
        for query_id, neighbours in ground_truth.items()
        for vec_id, score in neighbours
    }
    hits = scores.keys() & true_scores.keys()
    assert len(results) == len(true_scores)
    assert all(
        scores[hit] == pytest.approx(true_scores[hit], abs=1e-14) for hit in hits
    )
    return len(hits) / len(true_scores)


def test_query_recall_meets_threshold(spark, medium_data):
    table = pq.read_table(f"{medium_data}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    neighbours_df = nearest_neighbours(spark, medium_data)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            collect_sorted_rows(neighbours_df),
            find_nearest_neighbours(ids, vectors, ids[ids % 50 == 0], 5),
        )
        >= 0.95
    )


def test_recall_holds_across_shards_and_blocks_with_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    ids = np.arange(3000)
    vectors = rng.normal(size=(len(ids), 32))
    vectors[ids % 3 == 0] = vectors[0]
    vectors[ids % 6 == 1] = vectors[1] + 0.03 * vectors[ids % 6 == 2]
    vectors_df = make_documents_df(
        spark, zip(ids.tolist(), vectors.tolist()), VECTOR_SCHEMA
    )
    neighbours_df = build_index(vectors_df, shard_size=1000).search(
        vectors_df.filter("vec_id % 25 = 0"), 5, block_size=50
    )
    assert (
        compute_recall(
            collect_sorted_rows(neighbours_df),
            find_nearest_neighbours(ids, vectors, ids[::25], 5),
        )
        >= 0.95
    )


def test_invalid_vectors_are_ignored_and_ties_break_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [4.0, 0.0]),
        (3, [1e300, 0.0]),
        (9, [0.0, -2.0]),
        (20, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = make_documents_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    neighbours_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL"), 5
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 9, 0.0),
    ]


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = make_documents_df(spark, [(1, [1.0]), (2, [2.0])], VECTOR_SCHEMA)
    assert build_index(vectors_df.limit(0)).search(vectors_df, 5).isEmpty()
    assert build_index(vectors_df).search(vectors_df.limit(0), 5).isEmpty()


def test_pruning_keeps_diverse_edges_so_narrow_beam_search_converges_quickly():
    angles = np.random.default_rng(2).permutation(500) / 500 * 2 * np.pi
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    edges = build_graph(points, GraphSettings(degree=16))
    for node, row in enumerate(edges):
        neighbours = row[row != NO_NODE]
        assert node not in neighbours and len(set(neighbours)) == len(neighbours) <= 17
    beams, expanded = beam_search(points, edges, points, width=2)
    assert (beams[:, 0] == np.arange(len(points))).all() and expanded.shape[1] < 15
    strictly_pruned_edges = build_graph(points, GraphSettings(degree=16, alpha=1.0))
    assert (strictly_pruned_edges != NO_NODE).sum() < (edges != NO_NODE).sum()
