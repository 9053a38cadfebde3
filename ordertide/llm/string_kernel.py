"""A gap-weighted subsequence kernel between words.

Two words are similar if they share three-character subsequences, contiguous or not; each skipped
character reduces the match weight (Lodhi et al., "Text Classification using String Kernels", 2002).
This makes the kernel robust to character insertions. Markers for the start and end of a word count
as characters.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from ordertide.llm import arrays

MAX_GAPS = 3
GAP_DECAY = 0.8
# The kernel is the sum of two parts: cosine similarity raised to the powers 4 and 32. The first
# matches a word to its misspellings; the second distinguishes it from harmless words with a similar
# spelling.
NUM_KERNEL_PARTS = 2

_FEATURE_BITS = 20
_CHUNK_CHARACTERS = 4096


class SubsequenceKernel:
    """Computes the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        word_ids, features, values = _extract_subsequence_features(self.landmarks)
        order = np.argsort(features, kind="stable")
        self._owners = word_ids[order]
        self._values = values[order]
        counts = np.bincount(features, minlength=2**_FEATURE_BITS)
        self._known = counts > 0
        self._offsets = arrays.lengths_to_offsets(counts).astype(np.int32)

    def __reduce__(self):
        return type(self), (self.landmarks,)

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel values for each chunk of words, with shape (parts, words, landmarks)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        num_landmarks = len(self.landmarks)
        for chunk in arrays.slices_by_weight(lengths + 2, _CHUNK_CHARACTERS):
            word_ids, features, values = _extract_subsequence_features(words[chunk])
            matched = np.flatnonzero(self._known[features])
            starts = self._offsets[features[matched]]
            counts = self._offsets[features[matched] + 1] - starts
            entries = arrays.concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(word_ids[matched] * num_landmarks, counts)
                + self._owners[entries]
            )
            products = np.repeat(values[matched], counts) * self._values[entries]
            num_words = chunk.stop - chunk.start
            broad, sharp = parts = np.empty(
                (NUM_KERNEL_PARTS, num_words * num_landmarks), np.float32
            )
            np.square(
                np.bincount(flat_indices, products, num_words * num_landmarks),
                out=broad,
                casting="unsafe",
            )
            np.square(broad, out=broad)
            # Clamp negligible values, whose powers would underflow to slow subnormal floats.
            np.maximum(broad, 1e-3, out=sharp)
            for _ in range(3):
                np.square(sharp, out=sharp)
            yield parts.reshape(NUM_KERNEL_PARTS, num_words, num_landmarks)

    def matrices(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate(list(self.blocks(words)), axis=1)


def _extract_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word's subsequences to a unit vector, as COO arrays of word id, feature and value."""
    code_points = np.frombuffer(
        "".join([f"^{word}$" for word in words]).encode("utf-32-le"), np.uint32
    )
    code_points = code_points.astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    # Each key packs the word id, the feature and a two-bit gap count.
    key_type = np.uint32 if len(words) <= 2 ** (30 - _FEATURE_BITS) else np.uint64
    word_ids = np.repeat(
        np.arange(len(words), dtype=key_type) << (_FEATURE_BITS + 2), lengths
    )

    keys = []
    for middle, last in combinations(range(1, MAX_GAPS + 3), 2):
        count = max(len(code_points) - last, 0)
        trigrams = (
            code_points[:count] << 42
            | code_points[middle : middle + count] << 21
            | code_points[last:]
        )
        features = (arrays.mix(trigrams) >> (64 - _FEATURE_BITS)).astype(word_ids.dtype)
        keys.append(
            (word_ids[:count] | features << 2 | last - 2)[
                word_ids[:count] == word_ids[last:]
            ]
        )
    keys = np.sort(np.concatenate(keys)).astype(np.int64)

    is_run_start = arrays.run_start_mask(keys >> 2)
    weights = (GAP_DECAY ** np.arange(MAX_GAPS + 1))[keys & 3]
    values = np.bincount(np.cumsum(is_run_start) - 1, weights)
    keys = keys[is_run_start] >> 2
    word_ids = keys >> _FEATURE_BITS
    norms = np.sqrt(np.bincount(word_ids, values**2))
    return word_ids, keys & (2**_FEATURE_BITS - 1), values / norms[word_ids]
