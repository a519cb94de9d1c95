"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ordered span starts, ends and labels that maximise the total score minus ``penalty`` per switch.

    ``scores`` has one row per item and one column per label, and ``offsets`` gives the sequence boundaries.
    Ties favour extending the current span over switching, and the lower label index.
    """
    non_empty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    relative_scores = _forward_pass(scores, seq_starts, ends - seq_starts, penalty)

    # The best path to a label switches if that label trailed the best by more than the penalty at the previous item.
    switches = np.roll(relative_scores < -penalty, 1, axis=0)
    switches[seq_starts] = True
    span_start = np.maximum.accumulate(
        switches * np.arange(len(scores), dtype=np.int32)[:, None], axis=0
    )

    spans = [np.empty((3, 0), np.int64)]
    while len(ends):
        labels = relative_scores[ends - 1].argmax(axis=1)
        starts = span_start[ends - 1, labels]
        spans.append(np.stack([starts, ends, labels]))
        unfinished = starts > seq_starts
        seq_starts = seq_starts[unfinished]
        ends = starts[unfinished]
    spans = np.concatenate(spans, axis=1)
    return tuple(spans[:, np.argsort(spans[0])])


def _forward_pass(
    scores: np.ndarray, seq_starts: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score ending at each item and label, relative to the maximum for that item."""
    longest_first = np.argsort(-lengths)
    seq_starts = seq_starts[longest_first]
    relative_scores = np.empty_like(scores)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    path_scores = np.zeros((len(seq_starts), scores.shape[1]), scores.dtype)
    for step, num_active in enumerate(active_counts.tolist()):
        indices = seq_starts[:num_active] + step
        path_scores = np.maximum(path_scores[:num_active], -penalty) + scores.take(
            indices, axis=0
        )
        path_scores -= np.maximum.reduce(path_scores, axis=1, keepdims=True)
        relative_scores[indices] = path_scores
    return relative_scores
