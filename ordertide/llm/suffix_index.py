"""A log-structured suffix array index for incrementally finding long repeated substrings.

Each batch gets its own suffix array, which is merge-joined against the existing levels. Levels
with the same number of batches are then merged, like carries in a binary counter. As a result, n
batches produce O(log n) levels, and each suffix is rewritten at most log n times.

The arrays are sparse (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers",
2015). Every window of ``min_length`` bytes selects a minimizer based only on its content, so equal
windows sample suffixes with the same prefix and no repeat is missed. Adjacent windows usually share
a minimizer, so only about one suffix in 75 is sampled. A suffix's context is the union of the
windows that selected it.

A level stores each distinct suffix once, truncated to a fixed-length prefix and sorted within hash
buckets. All levels use the same bucketing, so scans and merges are shuffle-free sort-merge joins,
and a passage that appears in a third of all documents is still a single entry.
"""

import json
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.documents import select_unique_texts
from ordertide.llm.tasks import Batches, map_batches
from ordertide.llm.words import eight_byte_windows
from ordertide.llm.workspace import SortedBuckets, Workspace, checkpoint_to_storage
from ordertide.operators.joins import lookup
from ordertide.session import tuned
from ordertide.sources import folders

# A context spans ``length`` bytes from ``start``. ``context`` is its hash, and ``lead`` is the
# suffix's offset within it. Consecutive identical contexts are collapsed into one row, whose
# ``end`` is the end of the last one.
LOCATION_COLUMNS = ("context", "doc_id", "start", "lead", "length", "end")

_LOCATION_SCHEMA = "context long, doc_id long, start int, lead int, length int, end int"
_LEVEL_SCHEMA = f"suffix binary, {_LOCATION_SCHEMA}"
_SORT_KEY_BYTES = 48
_BLOCK_SIZE = 2**16


class SuffixIndex:
    """A suffix array index persisted in ``folder``, resumed from the last committed ``add``.

    ``min_length`` and ``buckets`` are fixed by the first batch. ``buckets`` defaults to the
    session's shuffle partition count. After a merge, an obsolete level is deleted only by the
    instance that wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 200,
        buckets: int | None = None,
    ):
        if not 8 <= min_length <= _BLOCK_SIZE // 2:
            raise ValueError(f"min_length must lie between 8 and {_BLOCK_SIZE // 2}")
        self._spark, self._folder = spark, folder
        self._written: dict[str, folders.ManagedFolder] = {}
        self._state = self._last_state() or {
            "min_length": min_length,
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [],
            "matches": [],
        }

    @property
    def min_length(self) -> int:
        return self._state["min_length"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, in descending order."""
        return [num_batches for num_batches, _ in self._state["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Index a possibly empty batch of documents. Ids must not appear in any earlier batch."""
        levels, tables = list(self._state["levels"]), {}

        def get_level(name: str) -> SortedBuckets:
            if name not in tables:
                path = f"{self._folder}/{name}"
                buckets = self._state["buckets"]
                tables[name] = SortedBuckets(
                    self._spark, path, _LEVEL_SCHEMA, "suffix", buckets
                )
            return tables[name]

        with Workspace(self._spark, "suffixes") as workspace:
            sampler = partial(_sample_suffixes, self.min_length)
            samples = workspace.store(
                map_batches(select_unique_texts(docs), sampler, _LEVEL_SCHEMA)
            )
            new_level, matches_folder = self._new_folder("level"), self._new_folder(
                "matches"
            )
            with tuned(
                self._spark,
                {"spark.sql.shuffle.partitions": str(self._state["buckets"])},
            ):
                get_level(new_level).write(_build_suffix_array(samples))
            match_dfs = [
                _find_matches_within_array(samples, get_level(new_level).read())
            ]
            match_dfs += [
                _find_matches_across_arrays(
                    get_level(new_level).read(), get_level(name).read()
                )
                for _, name in levels
            ]
            checkpoint_to_storage(
                reduce(DataFrame.unionByName, match_dfs), self._written[matches_folder]
            )

        num_batches = 1
        while levels and levels[-1][0] == num_batches:
            old_level = levels.pop()[1]
            merged_level = self._new_folder("level")
            get_level(merged_level).write(
                _merge_suffix_arrays(
                    get_level(new_level).read(), get_level(old_level).read()
                )
            )
            num_batches, new_level = 2 * num_batches, merged_level
        levels.append((num_batches, new_level))
        self._commit(
            self._state
            | {"levels": levels, "matches": [*self._state["matches"], matches_folder]}
        )

        for name, table in tables.items():
            table.close()
            if name in self._written and all(
                name != active_level for _, active_level in levels
            ):
                self._written.pop(name).remove()

    def matches(self) -> DataFrame:
        """Return the locations of sampled suffixes that share a prefix, hashed as ``seed``."""
        paths = [f"{self._folder}/{name}" for name in self._state["matches"]]
        return (
            self._spark.read.schema(f"seed long, {_LOCATION_SCHEMA}")
            .parquet(*paths)
            .distinct()
        )

    def _new_folder(self, label: str) -> str:
        folder = folders.ManagedFolder(self._spark, self._folder, label)
        self._written[folder.name] = folder
        return folder.name

    def _commit(self, state: dict) -> None:
        state_folder = folders.ManagedFolder(
            self._spark, f"{self._folder}/states", f"{len(state['matches']):09}"
        )
        folders.write_text_file(
            self._spark, f"{state_folder.path}/state.json", json.dumps(state)
        )
        state_folder.seal()
        self._state = state

    def _last_state(self) -> dict | None:
        for name in reversed(
            folders.list_folder(self._spark, f"{self._folder}/states")
        ):
            path = f"{self._folder}/states/{name}"
            if folders.ManagedFolder.is_sealed(self._spark, path):
                return json.loads(
                    folders.read_text_file(self._spark, f"{path}/state.json")
                )
        return None


def _build_suffix_array(samples: DataFrame) -> DataFrame:
    """Deduplicate suffixes, setting the location to null for any that occur more than once."""
    grouped = samples.groupBy("suffix").agg(
        F.count("*").alias("copies"),
        *(F.min(name).alias(name) for name in LOCATION_COLUMNS),
    )
    is_unique = (F.col("copies") == 1) & (
        F.col("end") - F.col("start") == F.col("length")
    )
    return grouped.select(
        "suffix",
        *(F.when(is_unique, F.col(name)).alias(name) for name in LOCATION_COLUMNS),
    )


def _find_matches_within_array(
    samples: DataFrame, suffix_array: DataFrame
) -> DataFrame:
    seed = F.xxhash64("suffix").alias("seed")
    duplicate_seeds = suffix_array.filter(F.col("doc_id").isNull()).select(seed)
    return lookup(
        samples.select(seed, *LOCATION_COLUMNS), duplicate_seeds, "seed", "left_semi"
    )


def _sort_merge_join(new_df: DataFrame, old_df: DataFrame, how: str) -> DataFrame:
    new_df, old_df = (
        df.select("suffix", F.struct(*LOCATION_COLUMNS).alias(side))
        for df, side in ((new_df, "new"), (old_df, "old"))
    )
    return new_df.join(old_df.hint("merge"), "suffix", how)


def _find_matches_across_arrays(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the locations of suffixes that are unique in one array and also occur in the other."""
    joined = _sort_merge_join(new_df, old_df, "inner")
    locations = joined.select(
        F.xxhash64("suffix").alias("seed"), F.inline(F.array("new", "old"))
    )
    return locations.filter(F.col("doc_id").isNotNull())


def _merge_suffix_arrays(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    location = F.when(F.col("old").isNull(), F.col("new")).when(
        F.col("new").isNull(), F.col("old")
    )
    merged = _sort_merge_join(new_df, old_df, "full").select(
        "suffix", location.alias("place")
    )
    return merged.select("suffix", "place.*")


def _sample_suffixes(min_length: int, batches: Batches) -> Batches:
    key_length = min(_SORT_KEY_BYTES, max(min_length // 4, 8))
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"]):
            content, offsets = arrays.flatten_bytes(batch["text"][chunk])
            if len(content) < min_length:
                continue
            change_points, minimizers = _find_minimizers(
                content, min_length, min_length - key_length + 1
            )
            start_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
            boundaries = np.sort(np.concatenate([change_points, offsets, start_limits]))
            row_ids = (
                np.minimum(
                    np.searchsorted(offsets, boundaries[:-1], "right"),
                    len(start_limits),
                )
                - 1
            )
            is_valid = (boundaries[:-1] < boundaries[1:]) & (
                boundaries[:-1] < start_limits[row_ids]
            )
            row_ids = row_ids[is_valid]
            starts = boundaries[:-1][is_valid]
            ends = boundaries[1:][is_valid] + min_length - 1

            raw_bytes, spans = content.tobytes(), zip(starts.tolist(), ends.tolist())
            digests = np.array(
                [xxhash.xxh3_64_intdigest(raw_bytes[a:b]) for a, b in spans], np.uint64
            )
            run_offsets = arrays.run_offsets(row_ids, digests)
            first = run_offsets[:-1]
            last = run_offsets[1:] - 1
            suffix_starts = minimizers[
                np.searchsorted(change_points, starts[first], "right") - 1
            ]
            suffixes = sliding_window_view(content, key_length)[suffix_starts].ravel()
            doc_offsets = offsets[row_ids[first]]
            yield pa.record_batch(
                {
                    "suffix": arrays.binary_array(
                        suffixes, np.arange(len(suffix_starts) + 1) * key_length
                    ),
                    "context": digests[first].view(np.int64),
                    "doc_id": batch["doc_id"][chunk].take(row_ids[first]),
                    "start": (starts[first] - doc_offsets).astype(np.int32),
                    "lead": (suffix_starts - starts[first]).astype(np.int32),
                    "length": (ends[first] - starts[first]).astype(np.int32),
                    "end": (ends[last] - doc_offsets).astype(np.int32),
                }
            )


def _find_minimizers(
    content: np.ndarray, window_length: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes, and each new minimizer's position.

    A window's minimizer is the position with the smallest hash among its first ``num_candidates``
    positions. Ties go to the leftmost position.
    """
    ngrams = eight_byte_windows(content)[
        : len(content) - window_length + num_candidates
    ]
    change_points = []
    minimizers = []
    positions = np.arange(_BLOCK_SIZE, dtype=np.uint32)
    for block_start in range(
        0, len(content) - window_length + 1, _BLOCK_SIZE - num_candidates + 1
    ):
        hashes = (
            ngrams[block_start : block_start + _BLOCK_SIZE] * arrays.GOLDEN_RATIO_64
            >> 48
        ).astype(np.uint32)
        rolling_min = hashes << 16 | positions[: len(hashes)]
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        run_starts = np.flatnonzero(arrays.run_start_mask(rolling_min))
        change_points.append(block_start + run_starts)
        minimizers.append(
            block_start + (rolling_min[run_starts] & 0xFFFF).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    minimizers = np.concatenate(minimizers)
    is_new_minimizer = arrays.run_start_mask(minimizers)
    return change_points[is_new_minimizer], minimizers[is_new_minimizer]
