"""Cached tokenization that avoids re-encoding repeated words in a corpus."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ordertide.llm import arrays
from ordertide.llm.words import LOW_BYTE_MASKS, eight_byte_windows

# The concatenated token ids of a batch of texts, and the per-text offsets.
Encoded = tuple[np.ndarray, np.ndarray]

_IDS_PER_SLOT = 4
_MAX_KEY_BYTES = 23


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level BPE pre-tokenizer always splits.

    It splits, with no lookaround across the boundary, between a letter or digit and a punctuation
    mark, and between any printable character and a newline.
    """
    is_safe_split = np.zeros((256, 256), dtype=bool)
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    is_safe_split[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
    is_safe_split[0x21:0x7F, ord("\n")] = True
    return is_safe_split


_SAFE_SPLIT_TABLE = _build_safe_split_table()
# A space also starts a new piece unless whitespace follows it. In UTF-8, all non-ASCII whitespace
# begins with one of the four bytes excluded here.
_STARTS_NON_SPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class PieceEncoder:
    """Tokenizes texts by splitting them into pieces and encoding only the cache misses.

    Texts are split only where the pre-tokenizer also splits, so the token ids match those of the
    whole text. The cache is direct-mapped with 48 bytes per slot; a collision evicts the old entry.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Encoded], slot_bits: int):
        self._encode_pieces = encode_pieces
        self._slot_bits = slot_bits
        # Each slot has three uint64s for the key and one for the offset and count of its token ids.
        self._slots = np.zeros((2**slot_bits, 4), np.uint64)
        self._ids, self._used = np.empty(0, np.int32), 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        before_non_letter = np.flatnonzero((data[1:] | 0x20) - np.uint8(ord("a")) >= 26)
        is_boundary[before_non_letter + 1] = _SAFE_SPLIT_TABLE[
            data[before_non_letter], data[before_non_letter + 1]
        ]
        space_idx = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_idx] = _STARTS_NON_SPACE[data[space_idx + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = (
            arrays.binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        token_spans = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        token_counts = token_spans & 0xFFFFFFFF
        token_ids = self._ids[arrays.concat_ranges(token_spans >> 32, token_counts)]
        return arrays.list_array(
            token_ids,
            arrays.lengths_to_offsets(token_counts)[
                np.searchsorted(boundaries, offsets)
            ],
        )

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Encode cache misses and return each piece's packed (offset, count) in the id buffer."""
        data, offsets = arrays.flatten_bytes(pieces)
        if self._used + len(data) > len(self._ids):
            capacity = max(len(data), _IDS_PER_SLOT * len(self._slots))
            self._ids, self._used = np.empty(capacity, np.int32), 0
            self._slots = np.zeros(self._slots.shape, np.uint64)

        lengths = np.diff(offsets)
        windows = eight_byte_windows(data)
        entries = np.zeros((len(pieces), 4), np.uint64)
        hashes = lengths.astype(np.uint64)
        for word_idx, byte_offset in enumerate((0, 8, 16)):
            key_words = windows[np.minimum(offsets[:-1] + byte_offset, len(data) - 1)]
            entries[:, word_idx] = (
                key_words & LOW_BYTE_MASKS[np.clip(lengths - byte_offset, 0, 8)]
            )
            hashes = arrays.mix(hashes + entries[:, word_idx])
        entries[:, 2] |= np.minimum(lengths, _MAX_KEY_BYTES + 1).astype(np.uint64) << 56
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        cached_entries = self._slots.take(slots, axis=0)
        entries[:, 3] = cached_entries[:, 3]

        misses = np.flatnonzero((entries != cached_entries).any(axis=1))
        if len(misses):
            token_ids, token_offsets = self._encode_pieces(
                pieces.take(misses).to_numpy(False).tolist()
            )
            self._ids[self._used : self._used + len(token_ids)] = token_ids
            entries[misses, 3] = (self._used + token_offsets[:-1]) << 32 | np.diff(
                token_offsets
            )
            self._used += len(token_ids)
            cacheable = misses[lengths[misses] <= _MAX_KEY_BYTES]
            self._slots[slots[cacheable]] = entries[cacheable]
        return entries[:, 3].astype(np.int64)
