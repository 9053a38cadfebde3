"""Vectorised sentence splitting for text columns, with each sentence stored as a set of words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm import arrays

# Longer sentences are split into several.
MAX_SENTENCE_WORDS = 24

_MIN_SPELLED_LETTERS = 4


class Sentences(NamedTuple):
    """Dictionary-encoded sentences: ``words`` indexes ``vocabulary`` and is split by ``offsets``.

    ``texts`` holds the row index of each sentence's source text.
    """

    vocabulary: list[str]
    words: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    def as_lists(self) -> pa.Array:
        """Return each sentence's words, sorted so that their order is independent of other texts."""
        vocabulary = pa.array(self.vocabulary, pa.string())
        order = pc.sort_indices(vocabulary).to_numpy()
        ranks = np.sort(
            arrays.offsets_to_row_ids(self.offsets) << 32
            | np.argsort(order)[self.words]
        )
        return arrays.list_array(
            vocabulary.take(order[ranks & (2**32 - 1)]), self.offsets
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at newlines, full stops, question marks and exclamation marks.

    Words are lowercased and stripped of non-alphanumeric characters. A run of single letters also
    produces the word it spells.
    """
    normalised = pc.replace_substring(pc.utf8_lower(texts.fill_null("")), "\n", ". ")
    token_lists = pc.utf8_split_whitespace(normalised)
    tokens = token_lists.flatten().dictionary_encode()
    row_ids = pc.list_parent_indices(token_lists).to_numpy()
    token_ids = tokens.indices.to_numpy()
    cleaned = _keep_alphanumeric(tokens.dictionary).dictionary_encode()
    vocabulary = cleaned.dictionary.to_numpy(zero_copy_only=False).tolist()
    word_ids = cleaned.indices.to_numpy()[token_ids]

    trimmed_lengths = pc.binary_length(
        pc.ascii_rtrim(tokens.dictionary, ".?!")
    ).to_numpy()
    is_end = (trimmed_lengths < pc.binary_length(tokens.dictionary).to_numpy())[
        token_ids
    ]
    is_start = arrays.run_start_mask(row_ids)
    is_start[1:] |= is_end[:-1]
    is_start = arrays.positions_in_runs(np.cumsum(is_start)) % MAX_SENTENCE_WORDS == 0
    sentence_ids = np.cumsum(is_start) - 1

    letter_positions = np.flatnonzero(
        (pc.utf8_length(cleaned.dictionary).to_numpy() == 1)[word_ids]
    )
    runs = arrays.run_offsets(
        letter_positions - np.arange(len(letter_positions)), row_ids[letter_positions]
    )
    spelled_keys = []
    for run in np.flatnonzero(np.diff(runs) >= _MIN_SPELLED_LETTERS):
        run_positions = letter_positions[runs[run] : runs[run + 1]]
        spelled_keys.append(sentence_ids[run_positions[0]] << 32 | len(vocabulary))
        vocabulary.append(
            "".join(vocabulary[word_id] for word_id in word_ids[run_positions])
        )

    keys = np.sort(
        np.concatenate(
            [sentence_ids << 32 | word_ids, np.array(spelled_keys, np.int64)]
        )
    )
    keys = keys[arrays.run_start_mask(keys)]
    return Sentences(
        vocabulary,
        keys & (2**32 - 1),
        arrays.run_offsets(keys >> 32),
        row_ids[is_start],
    )


def _keep_alphanumeric(tokens: pa.Array) -> pa.Array:
    trimmed = pc.ascii_rtrim(tokens, ".,;:?!")
    needs_cleaning = pc.invert(pc.utf8_is_alnum(trimmed))
    stripped = pc.replace_substring_regex(
        trimmed.filter(needs_cleaning), r"[^\pL\pN\pM]+", ""
    )
    return pc.replace_with_mask(trimmed, needs_cleaning, stripped)
