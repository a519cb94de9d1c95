"""Pure Python reference implementations of the operators: too slow for production, but easy to verify."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_spans(
    texts: dict[int, str | None], ngram_size: int
) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by an n-gram that appears in an earlier document."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [
            " ".join(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        duplicate_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                duplicate_mask[start : start + ngram_size] = True
        seen.update(ngrams)
        deduplicated[doc_id] = [
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ]
    return deduplicated


def get_shingles(text: str | None, shingle_size: int) -> set[str]:
    words = words_of((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component ID, based on exact pairwise Jaccard similarity."""
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    edges = []
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if overlap * denominator >= numerator * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), component)
        for doc_id, component in find_connected_components(shingle_sets, edges).items()
    }


def find_nearest_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_ids, k: int
) -> dict[int, list[tuple[int, float]]]:
    """Return each query's ``k`` nearest neighbours as (ID, cosine similarity) pairs, excluding the query itself."""
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = {}
    for query_id in query_ids:
        (query_index,) = np.flatnonzero(ids == query_id)
        similarities = (vectors * vectors[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        top_indices = [
            i for i in np.lexsort((ids, -similarities))[: k + 1] if i != query_index
        ][:k]
        neighbours[query_id] = [(ids[i], similarities[i]) for i in top_indices]
    return neighbours


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (pattern name, start, end) for each match of the three fixed secret patterns, ordered by start."""
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(
            assignment_pattern, text.translate(_ASCII_LOWERCASE_TABLE)
        )
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])
