"""Order MinHash sketches, from Marçais et al., "Locality-sensitive hashing for the edit distance".

A sketch consists of a text's few shingles with the smallest hashes, in order of appearance. Two
texts have the same sketch only if they contain those shingles in the same order.
"""

import numpy as np

from ordertide.llm import arrays
from ordertide.llm.words import Sequences, hash_ngrams

_POSITION_MASK = np.uint64(2**30 - 1)


def hash_shingles_with_occurrence(words: Sequences, shingle_size: int) -> Sequences:
    """Hash each shingle of ``shingle_size`` words with its occurrence index within the text."""
    shingles, offsets = hash_ngrams(words, shingle_size)
    keys = (
        shingles
        + arrays.offsets_to_row_ids(offsets).view(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    sorted_keys = np.sort(keys)
    # Duplicates are rare, so run the slower stable sort only on keys that share a prefix with one.
    is_duplicate_prefix = np.zeros(2**20, dtype=bool)
    is_duplicate_prefix[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 44] = (
        True
    )
    positions = np.flatnonzero(is_duplicate_prefix[(keys >> 44).view(np.int64)])
    positions = positions[np.argsort(keys[positions], kind="stable")]
    shingles[positions] ^= arrays.mix(arrays.positions_in_runs(keys[positions]))
    return Sequences(shingles, offsets)


def compute_order_sketches(
    shingles: Sequences, num_sketches: int, depth: int
) -> Sequences:
    """Compute ``num_sketches`` hashed sketches of ``depth`` shingles per text that has shingles."""
    sizes = np.diff(shingles.offsets)
    starts = shingles.offsets[:-1][sizes > 0]
    positions = np.arange(len(shingles.values), dtype=np.uint64)
    multipliers = arrays.mix(np.arange(1, num_sketches + 1)) | 1
    sketches = np.tile(multipliers, (len(starts), 1))
    keys = np.empty_like(positions)
    for sketch_idx, multiplier in enumerate(multipliers):
        np.multiply(shingles.values, multiplier, out=keys)
        keys &= ~_POSITION_MASK
        keys |= positions
        min_hash_positions = []
        for _ in range(depth):
            min_hash_positions.append(
                np.minimum.reduceat(keys, starts) & _POSITION_MASK
            )
            keys[min_hash_positions[-1]] |= ~_POSITION_MASK
        for shingle_idx in np.sort(min_hash_positions, axis=0):
            sketches[:, sketch_idx] = arrays.mix(
                sketches[:, sketch_idx] + shingles.values[shingle_idx]
            )
    return Sequences(
        sketches.ravel(), arrays.lengths_to_offsets((sizes > 0) * num_sketches)
    )
