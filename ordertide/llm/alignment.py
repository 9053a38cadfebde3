"""Banded edit distance (Ukkonen, "Algorithms for Approximate String Matching", 1985)."""

import numpy as np

_UNREACHED = np.full(2, -(2**40))


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds ``max_distance``.

    For each edit count, only the furthest-reaching row on each diagonal is tracked, and only for
    the band of diagonals that can still reach the end. Near-duplicates take roughly linear time.
    """
    target_diag = len(right) - len(left)
    if abs(target_diag) > max_distance:
        return None
    diagonals = np.zeros(1, np.int64)
    rows = np.zeros(1, np.int64)
    for edits in range(max_distance + 1):
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.minimum(rows, ends)
        _extend_diagonals(left, right, diagonals, rows, ends)
        if diagonals[0] <= target_diag <= diagonals[-1] and rows[
            target_diag - diagonals[0]
        ] == len(left):
            return edits
        padded = np.concatenate([_UNREACHED, rows, _UNREACHED])
        rows = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
        in_band = np.abs(target_diag - diagonals) < max_distance - edits
        in_band &= (-len(left) <= diagonals) & (diagonals <= len(right))
        diagonals = diagonals[in_band]
        rows = rows[in_band]
    return None


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    diagonals: np.ndarray,
    rows: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Advance each entry of ``rows`` in place while the sequences match along its diagonal."""
    active = np.flatnonzero(rows < ends)
    stride = max(2048 // len(rows), 1)
    while len(active):
        lookahead = rows[active, None] + np.arange(min(stride, len(left)))
        matches = left.take(lookahead, mode="clip") == right.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        match_lengths = np.where(all_match, lookahead.shape[1], matches.argmin(axis=1))
        rows[active] = np.minimum(rows[active] + match_lengths, ends[active])
        active = active[all_match & (rows[active] < ends[active])]
        stride = max(min(8 * stride, 2**18 // max(len(active), 1)), 1)
