"""Greedy string tiling for a pair of word sequences.

The algorithm is from Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin
Matching" (1993).
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from ordertide.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

_INITIAL_SEARCH_LENGTH = 32
_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _MarkedSequence:
    """A word sequence that tracks which words are marked, i.e. already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.free = np.ones(len(words), dtype=bool)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=self._sums[1:]
        )
        self._rescale = np.cumprod(np.full(len(words), _HASH_BASE_INVERSE))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each window of ``length`` unmarked words."""
        cum_unmarked = lengths_to_offsets(self.free)
        starts = np.flatnonzero(
            cum_unmarked[length:] - cum_unmarked[:-length] == length
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._rescale[starts],
        )


def find_greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked run of words common to both sequences.

    Ties are broken by the earliest position in the item, then in the document.
    """
    item = _MarkedSequence(item_words)
    doc = _MarkedSequence(doc_words)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while item.free.any():
        heap = _find_maximal_matches(item, doc, search_length)
        heapq.heapify(heap)
        while heap:
            neg_length, item_start, doc_start = heapq.heappop(heap)
            item_slice = slice(item_start, item_start - neg_length)
            doc_slice = slice(doc_start, doc_start - neg_length)
            unmarked = item.free[item_slice] & doc.free[doc_slice]
            if unmarked.all():
                item.free[item_slice] = doc.free[doc_slice] = False
                tiles.append(Tile(item_start, doc_start, -neg_length))
            elif unmarked.any():
                boundaries = np.flatnonzero(
                    np.diff(unmarked, prepend=False, append=False)
                ).tolist()
                for start, end in zip(boundaries[::2], boundaries[1::2]):
                    if end - start >= search_length:
                        heapq.heappush(
                            heap, (start - end, item_start + start, doc_start + start)
                        )
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def _find_maximal_matches(
    item: _MarkedSequence, doc: _MarkedSequence, min_length: int
) -> list[tuple[int, int, int]]:
    """Return ``(-length, item_start, doc_start)`` for unmarked matches of at least ``min_length``."""
    item_starts, item_hashes = item.free_windows(min_length)
    doc_starts, doc_hashes = doc.free_windows(min_length)
    item_starts_by_hash = defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_starts_by_hash[window_hash].append(start)

    matches, end_by_diagonal = [], {}
    hits = np.isin(doc_hashes, item_hashes)
    for doc_start, window_hash in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist()
    ):
        for item_start in item_starts_by_hash[window_hash]:
            if end_by_diagonal.get(doc_start - item_start, 0) > doc_start:
                continue
            max_length = min(len(item.words) - item_start, len(doc.words) - doc_start)
            item_slice = slice(item_start, item_start + max_length)
            doc_slice = slice(doc_start, doc_start + max_length)
            is_match = item.words[item_slice] == doc.words[doc_slice]
            is_match &= item.free[item_slice] & doc.free[doc_slice]
            match_length = max_length if is_match.all() else int(is_match.argmin())
            end_by_diagonal[doc_start - item_start] = doc_start + match_length
            if match_length >= min_length:
                matches.append((-match_length, item_start, doc_start))
    return matches
