"""Vectorized tokenization of text columns into hashed words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

# Every byte of a multi-byte character counts as a letter.
IS_WORD_BYTE = np.array(
    [byte >= 128 or chr(byte).isalnum() for byte in range(256)], dtype=np.uint8
)
# Masks that keep the first 0 to 8 bytes of an eight-byte window.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
_UNSPACED_LETTER_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


class Sequences(NamedTuple):
    """Ragged array holding one sequence of hashes per text."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def split_words(texts: pa.Array) -> Sequences:
    """Hash each lowercased alphanumeric run. Each Chinese or Japanese character is one word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    content, offsets = flatten_bytes(texts)
    if content.max(initial=0) >= 0xE2:
        content, offsets = flatten_bytes(
            pc.replace_substring_regex(texts, _UNSPACED_LETTER_PATTERN, r" \0 ")
        )
    starts, ends = find_byte_class_runs(IS_WORD_BYTE.take(content), offsets)
    return Sequences(
        hash_spans(content, starts, ends), np.searchsorted(starts, offsets)
    )


def find_byte_class_runs(
    byte_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of same-class bytes within a text, skipping class 0."""
    is_boundary = np.zeros(len(byte_classes) + 1, dtype=bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    return boundaries[run_indices], boundaries[run_indices + 1]


def eight_byte_windows(content: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    windows = eight_byte_windows(content)
    lengths = ends - starts
    hashes = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) >> 3
        offsets = concat_ranges(1, block_counts) << 3
        spans = np.repeat(long_spans, block_counts)
        blocks = (
            windows[starts[spans] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
        )
        blocks += offsets.astype(np.uint64) * GOLDEN_RATIO_64
        hashes[long_spans] += np.add.reduceat(
            mix(blocks), lengths_to_offsets(block_counts)[:-1]
        )
    return mix(hashes)


def hash_ngrams(words: Sequences, n: int) -> Sequences:
    """Hash each word n-gram. Texts with fewer than ``n`` words produce no hashes."""
    num_windows = max(len(words.values) - n + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(n):
        combined += words.values[offset : offset + num_windows]
        combined *= GOLDEN_RATIO_64
    lengths = np.maximum(np.diff(words.offsets) - n + 1, 0)
    return Sequences(
        mix(combined[concat_ranges(words.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )
