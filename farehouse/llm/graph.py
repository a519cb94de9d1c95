"""A per-shard nearest-neighbour graph over unit vectors, with batched beam search and robust pruning.

See Subramanya et al., "DiskANN" (2019). The metric is cosine distance, which for unit vectors is half the
squared Euclidean distance.
"""

from dataclasses import dataclass

import numpy as np

from farehouse.llm.arrays import run_start_mask

NO_NODE = -1

# Searches start from the first N nodes, so a dense cluster around any one entry node cannot trap them.
NUM_ENTRY_NODES = 8

POINT_BATCH_SIZE = 256

# Each beam slot is packed into an int64. From high to low bits: distance, node ID and an "expanded" flag.
_EMPTY_BEAM_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters. Each node keeps up to ``degree`` candidates from a search with beam size ``width``.

    An edge is pruned if a selected neighbour is ``alpha`` times closer to its target than the source node is.
    """

    degree: int = 32
    width: int = 64
    alpha: float = 1.2


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """For each query, return the ``width`` nearest nodes found and all expanded nodes, both padded with NO_NODE."""
    beams = np.full((len(queries), width), _EMPTY_BEAM_SLOT)
    seen = np.zeros((len(queries), len(edges) + 1), bool)
    seen[:, NO_NODE] = True
    active, expanded = np.arange(len(queries)), []
    candidates = np.tile(np.arange(min(NUM_ENTRY_NODES, len(edges))), (len(queries), 1))
    while len(active):
        distances = _compute_distances(points, candidates, queries[active])
        beam_slots = distances.view(np.int32).astype(np.int64) << 32 | candidates << 1
        beam_slots[seen[active[:, None], candidates]] = _EMPTY_BEAM_SLOT
        seen[active[:, None], candidates] = True
        beams[active] = merged = np.sort(
            np.hstack([beams[active], beam_slots]), axis=1
        )[:, :width]

        nearest_unexpanded = (merged & 1).argmin(axis=1)
        has_unexpanded = beams[active, nearest_unexpanded] & 1 == 0
        active = active[has_unexpanded]
        nearest_unexpanded = nearest_unexpanded[has_unexpanded]
        beams[active, nearest_unexpanded] |= 1
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = _decode_node_ids(beams[active, nearest_unexpanded])
        candidates = edges[expanded[-1][active]]
    return _decode_node_ids(beams), np.stack(expanded, axis=1)


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build each point's adjacency list, padded with NO_NODE. The points should be in random order.

    Points are inserted in batches that double in size up to POINT_BATCH_SIZE. An extra edge from each node
    to the next makes every node reachable.
    """
    edges = np.full((len(points), settings.degree * 3 // 2 + 1), NO_NODE)
    num_inserted = 1
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, POINT_BATCH_SIZE), len(points)),
        )
        _, candidates = beam_search(
            points, edges[:num_inserted], points[nodes], settings.width
        )
        _prune_edges(
            points,
            edges,
            nodes,
            np.hstack([candidates, _find_nearest_in_batch(points, nodes)]),
            settings,
        )
        _add_reverse_edges(points, edges, nodes, settings)
        num_inserted += len(nodes)
    overfull_nodes = np.flatnonzero(edges[:, settings.degree] != NO_NODE)
    _prune_edges(points, edges, overfull_nodes, edges[overfull_nodes], settings)

    edges = edges[:, : settings.degree]
    next_nodes = np.roll(np.arange(len(points)), -1)[:, None]
    return np.hstack([np.where(edges == next_nodes, NO_NODE, edges), next_nodes])


def _decode_node_ids(beam_slots: np.ndarray) -> np.ndarray:
    return np.where(
        beam_slots == _EMPTY_BEAM_SLOT, NO_NODE, (beam_slots & 0xFFFFFFFF) >> 1
    )


def _compute_distances(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute the cosine distance from each query to its row of ``nodes``.

    Distances are clamped above zero so that their bit patterns sort in numeric order.
    """
    return np.maximum(
        1 - (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        np.float32(1e-12),
    )


def _find_nearest_in_batch(
    points: np.ndarray, nodes: np.ndarray, k: int = 8
) -> np.ndarray:
    """Return each node's ``k`` nearest nodes within its batch, which graph search cannot reach yet."""
    return nodes[np.argsort(-points[nodes] @ points[nodes].T, axis=1)[:, :k]]


def _prune_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
):
    """Replace the edges of ``nodes`` in place with a diverse subset of ``candidates``."""
    edges[nodes] = NO_NODE
    for start in range(0, len(nodes), POINT_BATCH_SIZE):
        batch = slice(start, start + POINT_BATCH_SIZE)
        edges[nodes[batch], : settings.degree] = _select_diverse_neighbours(
            points, nodes[batch], candidates[batch], settings
        )


def _select_diverse_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select candidates by distance: first those no selected edge occludes, then those occluded within ``alpha``.

    This order retains the long-range edges out of a dense cluster before its many short edges fill the list.
    """
    rows = np.arange(len(nodes))
    distances = _compute_distances(points, candidates, points[nodes])
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(distances, axis=1)
    candidates = candidates[rows[:, None], order]
    distances = distances[rows[:, None], order]
    candidate_vectors = points.take(candidates, axis=0)
    similarities = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    occlusion = np.where(np.isinf(distances), distances, 0)
    selected = []
    for _ in range(settings.degree):
        tier = (occlusion > 1).astype(np.int8) + (occlusion > settings.alpha**2)
        best = tier.argmin(axis=1)
        selected.append(np.where(tier[rows, best] < 2, candidates[rows, best], NO_NODE))
        distance_ratios = distances / np.maximum(
            1 - similarities[rows, best], np.float32(1e-12)
        )
        np.maximum(
            occlusion,
            distance_ratios,
            out=occlusion,
            where=np.arange(candidates.shape[1]) > best[:, None],
        )
        occlusion[rows, best] = np.inf
    return np.stack(selected, axis=1)


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add the reverse of every outgoing edge of ``nodes``, pruning each adjacency list whenever it is full."""
    sources = edges[nodes].ravel()
    targets = np.repeat(nodes, edges.shape[1])
    new_indices = np.flatnonzero(
        (sources != NO_NODE) & (edges[sources] != targets[:, None]).all(axis=1)
    )
    new_indices = new_indices[np.argsort(sources[new_indices], kind="stable")]
    sources = sources[new_indices]
    targets = targets[new_indices]
    while len(sources):
        rank_in_source = np.arange(len(sources)) - np.searchsorted(sources, sources)
        slots = (edges[sources] != NO_NODE).sum(axis=1) + rank_in_source
        has_capacity = slots < edges.shape[1]
        edges[sources[has_capacity], slots[has_capacity]] = targets[has_capacity]
        sources = sources[~has_capacity]
        targets = targets[~has_capacity]
        full_nodes = sources[run_start_mask(sources)]
        _prune_edges(points, edges, full_nodes, edges[full_nodes], settings)
