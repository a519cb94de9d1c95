"""Approximate nearest neighbour search by cosine similarity over a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and frequent vectors cannot cause
skew. Each task builds its shard's graph with robust pruning. A search sends blocks of queries to every shard,
rescores the beam search candidates in double precision, and merges the top results across shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from farehouse.llm.arrays import to_list_array, counts_to_offsets
from farehouse.llm.graph import (
    NO_NODE,
    POINT_BATCH_SIZE,
    GraphSettings,
    beam_search,
    build_graph,
)
from farehouse.llm.runtime import store

SHARD_SIZE = 8192
BLOCK_SIZE = 16_384

_NODE_SCHEMA = "dimensions int, shard long, node long, ids array<long>, vector array<double>, edges array<int>"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``nodes`` has one row per distinct vector per shard and can be saved like any table."""

    nodes: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        count: int,
        beam_width: int = 128,
        block_size: int = BLOCK_SIZE,
    ) -> DataFrame:
        """Find ``count`` approximate nearest neighbours per query (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact cosine similarity), with ties
        broken by lowest id. A query is compared only with vectors of the same dimension, and all of them are
        returned if there are fewer than ``count``. Invalid queries (see ``build_index``) produce no rows, and
        duplicate queries are searched once. A larger ``beam_width`` improves recall.
        """
        valid_queries = _filter_valid_vectors(queries).distinct()
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        valid_queries = valid_queries.withColumn(
            "block", pmod(xxhash64("id"), lit(num_blocks))
        )
        valid_queries = valid_queries.withColumn(
            "shard", explode(expr(f"sequence(0L, {self.shards - 1}L)"))
        )
        nodes = self.nodes.withColumn(
            "block", explode(expr(f"sequence(0L, {num_blocks - 1}L)"))
        )

        group_keys = ("dimensions", "shard", "block")
        candidates = nodes.groupBy(*group_keys).cogroup(
            valid_queries.groupBy(*group_keys)
        )
        candidates = candidates.applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, count, max(beam_width, count + 1)
            ),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= count)


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_size: int = SHARD_SIZE,
) -> GraphIndex:
    """Index every row of ``vectors`` (``vec_id``, ``embedding``) and write the graphs to shared storage.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or have a null or non-finite
    component. Duplicate rows are indexed once, and other columns are ignored. Search cost is proportional to
    the number of shards, so set ``shard_size`` as high as task memory allows.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", pmod(xxhash64("id"), lit(num_shards))
    )
    nodes = sharded.groupBy("dimensions", "shard").applyInArrow(
        lambda table: _build_shard(table, settings), _NODE_SCHEMA
    )
    return GraphIndex(store(nodes), num_shards)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "CAST(vec_id AS LONG) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("dimensions", size("vector"))


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy().reshape(table.num_rows, -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling avoids overflow and preserves cosine similarity."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled, norms = _rescale_vectors(vectors)
    return (scaled / norms[:, None]).astype(np.float32)


def _build_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph. Duplicate vectors share a node so they do not fill each other's adjacency lists."""
    vectors, row_to_vector = np.unique(
        _to_matrix(table, "vector"), axis=0, return_inverse=True
    )
    vector_to_node = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[np.argsort(vector_to_node)]
    node_indices, ids = np.unique(
        np.stack([vector_to_node[row_to_vector.ravel()], table["id"].to_numpy()]),
        axis=1,
    )
    edges = build_graph(_normalize_vectors(vectors), settings)
    positions = np.arange(len(vectors) + 1)
    key_columns = {
        key: pa.repeat(table[key][0], len(vectors)) for key in ("dimensions", "shard")
    }
    node_columns = {
        "node": positions[:-1],
        "ids": to_list_array(counts_to_offsets(np.bincount(node_indices)), ids),
        "vector": to_list_array(positions * vectors.shape[1], vectors.ravel()),
        "edges": to_list_array(
            positions * edges.shape[1], edges.ravel().astype(np.int32)
        ),
    }
    return pa.table(key_columns | node_columns)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, beam_width: int
) -> pa.Table:
    """Return candidates for each query's top ``count`` in this shard, over-fetching to allow for a self-match."""
    if not (nodes.num_rows and queries.num_rows):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes, "vector")
    edges = _to_matrix(nodes, "edges").astype(np.int64)
    ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, count + 1)
    points, (scaled, norms), min_ids = (
        _normalize_vectors(vectors),
        _rescale_vectors(vectors),
        pc.list_element(ids, 0).to_numpy(),
    )

    results = []
    for start in range(0, queries.num_rows, POINT_BATCH_SIZE):
        batch = queries.slice(start, POINT_BATCH_SIZE)
        query_vectors, query_norms = _rescale_vectors(_to_matrix(batch, "vector"))
        beams, _ = beam_search(
            points, edges, _normalize_vectors(query_vectors), beam_width
        )
        scores = np.stack(
            [(scaled[column] * query_vectors).sum(axis=1) for column in beams.T], axis=1
        )
        scores = np.where(
            beams == NO_NODE, -np.inf, scores / (norms[beams] * query_norms[:, None])
        )
        ranks = np.lexsort((min_ids[beams], -scores)).argsort(axis=1)
        rows, columns = np.nonzero((ranks <= count) & (beams != NO_NODE))
        candidate_ids = ids.take(beams[rows, columns])
        rows, columns = np.repeat(
            [rows, columns], candidate_ids.value_lengths().to_numpy(), axis=1
        )
        results.append(
            pa.table(
                [
                    batch["id"].take(rows),
                    candidate_ids.flatten(),
                    scores[rows, columns],
                ],
                schema=_SEARCH_RESULT_SCHEMA,
            )
        )
    results = pa.concat_tables(results)
    return results.filter(pc.not_equal(results["query_id"], results["vec_id"]))
