"""Byte-level BPE column functions, with transducer-based encoding and streaming decoding."""

from base64 import b64decode
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from ordertide.llm import arrays
from ordertide.llm.pieces import Encoded, PieceEncoder
from ordertide.llm.tasks import ChunkedFunction, make_arrow_udf
from ordertide.llm.transducer import MergeTransducer
from ordertide.llm.utf8 import Utf8StreamDecoder

# Pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_BATCH_SIZE = 4096
_PIECE_SLOT_BITS = 20


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's rank is both its merge priority and its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("A split pattern must not have capturing groups")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and rank per line. Executors need no access to it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def __reduce__(self):
        return type(self), (self._ranks, self._pattern.pattern)

    def __len__(self) -> int:
        """Return the largest token id plus one."""
        return max(self._ranks.values()) + 1

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, one pattern match at a time and without special tokens.

        Null or empty text gives an empty array. Encoding takes linear time, even for long text
        without spaces. Rank ties merge leftmost first. Rows are encoded independently, so
        duplicate rows, other columns and empty tables need no special handling.
        """
        return make_arrow_udf(ChunkedFunction(self.encode_texts), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text. A null list gives an empty string.

        Null or unknown ids and invalid UTF-8 sequences are replaced with U+FFFD.
        """
        return make_arrow_udf(self.decode_lists, "string")(ids)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        if self._pattern.pattern == SPLIT_PATTERN:
            return self._by_pieces(texts)
        return arrays.list_array(*self._encode_each(texts.fill_null("").to_pylist()))

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).tolist()
        texts = []
        for start, end in zip(offsets, offsets[1:]):
            chunk_starts = range(start, end, _DECODE_BATCH_SIZE)
            chunks = (ids[i : min(i + _DECODE_BATCH_SIZE, end)] for i in chunk_starts)
            texts.append("".join(self.decode_stream(chunks)).encode())
        return pa.array(texts, pa.string())

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield decoded text for each chunk of ids, then flush any incomplete UTF-8 sequence."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.int64).view(np.uint64), unknown_id)
            _, offsets, content = self._spellings.take(ids).buffers()
            yield decoder.feed(
                content[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()
            )
        yield decoder.finish()

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    @cached_property
    def _by_pieces(self) -> PieceEncoder:
        return PieceEncoder(self._encode_each, _PIECE_SLOT_BITS)

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = ["\N{REPLACEMENT CHARACTER}".encode()] * (len(self) + 1)
        for token, rank in self._ranks.items():
            id_to_token[rank] = token
        return pa.array(id_to_token, pa.binary())

    def _encode_each(self, texts: list[str]) -> Encoded:
        encode = self._transducer.encode
        findall = self._pattern.findall
        packed = [
            b"".join([encode(match.encode()) for match in findall(text)])
            for text in texts
        ]
        content, offsets = arrays.flatten_bytes(pa.array(packed, pa.large_binary()))
        return content.view(np.int32), offsets >> 2
