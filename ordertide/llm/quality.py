"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update is from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Shards of
the examples are trained in parallel, and their states are averaged after each epoch.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.documents import sample_labelled_docs
from ordertide.llm.tasks import (
    Batches,
    ChunkedFunction,
    make_arrow_udf,
    map_batches,
    map_sorted_groups,
)
from ordertide.llm.words import (
    IS_WORD_BYTE,
    Sequences,
    hash_spans,
    hash_ngrams,
    find_byte_class_runs,
)
from ordertide.llm.workspace import Workspace
from ordertide.sources.scratch import cached

FEATURE_BITS = 20

_INTERCEPT = 0
# The per-shard state deltas are split into this many blocks for aggregation.
_NUM_BLOCKS = 64
_DELTA_SCHEMA = "block long, change binary"
# Byte classes: 0 for whitespace, 1 for letters and digits, 2 for punctuation.
_BYTE_CLASSES = np.where(np.arange(256) <= 32, 0, 2 - IS_WORD_BYTE).astype(np.uint8)
_BYTE_SHAPES = _BYTE_CLASSES + np.array(
    [2 * bytes([byte]).isupper() + 3 * bytes([byte]).isdigit() for byte in range(256)],
    np.uint8,
)


class SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-feature learning rates.

    The state has two rows: each feature's adjusted gradient sum and its sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ):
        """Update ``state`` in place with one example."""
        grad_sums, sq_sums = active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        gradient = (arrays.sigmoid(weights @ values) - label) * values
        new_sq_sums = sq_sums + gradient**2
        sigma = (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha
        state[0, features], state[1, features] = (
            grad_sums + gradient - sigma * weights,
            new_sq_sums,
        )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1.

        The score depends only on the text, which is never truncated. Duplicate rows get the same
        score, other columns are ignored, and empty input gives empty output. A null or empty text
        is scored from the intercept alone.
        """
        return make_arrow_udf(ChunkedFunction(self.probabilities, 2**18), "double")(
            text
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        rows = extract_ngram_features(texts)
        products = self.weights[rows.features] * rows.values
        return pa.array(arrays.sigmoid(np.add.reduceat(products, rows.offsets[:-1])))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    epochs: int = 4,
    shards: int = 8,
    rule: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on up to ``max_examples`` documents that have a ``label`` of 0 or 1 in ``labels``.

    Duplicate texts count once. Examples are sharded and sorted by a hash of the text and label, so
    the model does not depend on the input partitioning. With no examples, every score is 0.5.
    """
    spark = docs.sparkSession
    state = np.zeros((2, 2**FEATURE_BITS), np.float32)
    sampled = sample_labelled_docs(docs, labels, max_examples)
    sampled = sampled.withColumn("draw", F.xxhash64("text", "label"))
    sharded = sampled.repartitionById(shards, F.pmod("draw", F.lit(shards)).cast("int"))
    with cached(sharded.sortWithinPartitions("draw")) as examples, Workspace(
        spark, "ftrl"
    ) as workspace:
        for _ in range(epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            deltas = map_batches(
                examples, partial(_train_shard, rule, broadcast_state), _DELTA_SCHEMA
            )
            summed_deltas = workspace.store(
                map_sorted_groups(deltas, "block", _sum_deltas, _DELTA_SCHEMA)
            )
            for block, delta in summed_deltas.collect():
                state.reshape(_NUM_BLOCKS, -1)[block] += (
                    np.frombuffer(delta, np.float32) / shards
                )
            workspace.release(summed_deltas)
            broadcast_state.destroy()
    return QualityModel(rule.weights(state))


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Hash each text's unigrams, bigrams and word-shape bigrams to a unit vector plus an intercept.

    Punctuation runs count as words and case is preserved, since both help separate prose from junk.
    A word's shape encodes the class of its first and last characters, and whether it repeats either
    of the previous two words.
    """
    content, text_offsets = arrays.flatten_bytes(texts)
    starts, ends = find_byte_class_runs(_BYTE_CLASSES.take(content), text_offsets)
    words = Sequences(
        hash_spans(content, starts, ends), np.searchsorted(starts, text_offsets)
    )
    row_ids = arrays.offsets_to_row_ids(words.offsets)
    is_repeat = np.zeros(len(starts), np.uint8)
    for lag in (1, 2):
        same_text = row_ids[lag:] == row_ids[:-lag]
        is_repeat[lag:] |= same_text & (words.values[lag:] == words.values[:-lag])
    shapes = (
        is_repeat << 6
        | _BYTE_SHAPES[content[starts]] << 3
        | _BYTE_SHAPES[content[ends - 1]]
    )

    keys = [np.arange(len(texts)) << FEATURE_BITS | _INTERCEPT]
    for ngrams in (
        words,
        hash_ngrams(words, 2),
        hash_ngrams(Sequences(shapes, words.offsets), 2),
    ):
        features = (ngrams.values >> (64 - FEATURE_BITS)).view(np.int64)
        keys.append(
            arrays.offsets_to_row_ids(ngrams.offsets) << FEATURE_BITS | features
        )
    keys = np.sort(np.concatenate(keys))
    runs = arrays.run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    values = np.sqrt(
        np.diff(runs) / np.repeat(np.diff(runs[offsets]), np.diff(offsets))
    )
    values[offsets[:-1]] = 1
    return SparseRows(keys & (2**FEATURE_BITS - 1), values, offsets)


def _train_shard(rule: Ftrl, shared: Broadcast, batches: Batches) -> Batches:
    state = shared.value.astype(np.float64)
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"]):
            rows = extract_ngram_features(batch["text"][chunk])
            labels = batch["label"][chunk].to_pylist()
            for start, end, label in zip(rows.offsets, rows.offsets[1:], labels):
                rule.learn(
                    state, rows.features[start:end], rows.values[start:end], label
                )
    yield _pack_deltas(
        np.arange(_NUM_BLOCKS), (state - shared.value).reshape(_NUM_BLOCKS, -1)
    )


def _sum_deltas(changes: pa.RecordBatch) -> pa.RecordBatch:
    deltas = (
        arrays.flatten_bytes(changes["change"])[0]
        .view(np.float32)
        .reshape(len(changes), -1)
    )
    blocks, block_starts = np.unique(changes["block"].to_numpy(), return_index=True)
    return _pack_deltas(blocks, np.add.reduceat(deltas, block_starts, dtype=np.float64))


def _pack_deltas(blocks: np.ndarray, deltas: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(blocks) + 1) * deltas.shape[1]
    packed = arrays.binary_array(deltas.astype(np.float32), offsets)
    return pa.record_batch({"block": blocks, "change": packed})
