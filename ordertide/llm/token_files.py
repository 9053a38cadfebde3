"""Read and write token ids as ORC files sorted by document id.

ORC run-length encodes the integers and splits each file into stripes that tasks can read in
parallel. Stripe statistics, row indexes and a Bloom filter on ``doc_id`` let selective reads skip
nearly all other data.

A store has two folders. ``stripes`` has one row per document, with its token offset within its
file. ``manifest`` has one row per file, with the total token count of all earlier files. The
manifest is written last, so its presence marks the store as complete.
"""

import os
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordertide.llm import arrays
from ordertide.llm.documents import select_unique_texts
from ordertide.llm.pieces import Encoded, PieceEncoder
from ordertide.llm.tasks import Batches, map_batches
from ordertide.llm.workspace import WRITE_SETTINGS
from ordertide.session import tuned

_STRIPE_SCHEMA = (
    "doc_id long, first_doc_id long, start_in_file long, n_tokens long, ids array<int>"
)
_MANIFEST_SCHEMA = (
    "first_doc_id long, last_doc_id long, file_tokens long, file_start long"
)
# Use large chunks, since they contain a higher proportion of repeated words.
_CHUNK_BYTES = 2 * 2**20
_PIECE_SLOT_BITS = 21


class TextEncoder:
    """Wraps a Hugging Face tokenizer, encoding special tokens in the input as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def __reduce__(self):
        return type(self), (self._definition,)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._is_plain_byte_level:
            return self._by_pieces(texts)
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_plain_byte_level(self) -> bool:
        """Whether tokenization preserves the input bytes and splits only on the ByteLevel regex."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and all(
                tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
        )

    @cached_property
    def _by_pieces(self) -> PieceEncoder:
        return PieceEncoder(self._encode_pieces, _PIECE_SLOT_BITS)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        groups = [pieces[start : start + 64] for start in range(0, len(pieces), 64)]
        encodings = self._tokenizer.encode_batch_fast(
            groups, True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        _, piece_offsets = arrays.flatten_bytes(pa.array(pieces, pa.large_string()))
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), piece_offsets
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each document, append ``end_id`` and write the result to ``folder``.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Extra
    columns are ignored. Rows with a null id are dropped, the rest are deduplicated by id, and empty
    input produces an empty store. An existing store is never overwritten. Executors do not need
    access to ``tokenizer_path``.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )
    sorted_docs = (
        select_unique_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    options = {
        "compression": "zstd",
        # Format version 0.12 uses the more compact RLEv2 run-length encoding.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        "orc.rows.between.memory.checks": 100,
    }
    with tuned(spark, WRITE_SETTINGS):
        encoded_df = map_batches(
            sorted_docs, partial(_encode_file, encoder, end_id), _STRIPE_SCHEMA
        )
        encoded_df.write.options(**options).orc(f"{folder}/stripes")
    encoder.destroy()

    file_stats = _read_stripes(spark, folder).groupBy("first_doc_id")
    file_stats = file_stats.agg(
        F.max("doc_id").alias("last_doc_id"), F.sum("n_tokens").alias("file_tokens")
    )
    # This unpartitioned window runs in a single task, but its input is only one row per file.
    cumulative_tokens = F.sum("file_tokens").over(Window.orderBy("first_doc_id"))
    manifest = file_stats.withColumn(
        "file_start", cumulative_tokens - F.col("file_tokens")
    )
    manifest.write.orc(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).orc(f"{folder}/manifest")
    file_offsets = F.broadcast(manifest.select("first_doc_id", "file_start"))
    start = (F.col("file_start") + F.col("start_in_file")).alias("start")
    joined = _read_stripes(spark, folder).join(file_offsets, "first_doc_id")
    return joined.select("doc_id", start, "n_tokens", "ids")


def _read_stripes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STRIPE_SCHEMA).orc(f"{folder}/stripes")


def _encode_file(encoder: Broadcast, end_id: int, batches: Batches) -> Batches:
    first_doc_id, tokens_written = None, 0
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"], _CHUNK_BYTES):
            doc_ids = batch["doc_id"][chunk].to_numpy()
            first_doc_id = doc_ids[0] if first_doc_id is None else first_doc_id
            ids, offsets = arrays.flatten_lists(encoder.value(batch["text"][chunk]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "first_doc_id": np.full(len(doc_ids), first_doc_id),
                    "start_in_file": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.list_array(ids, offsets),
                }
            )
            tokens_written += offsets[-1]
