"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ordertide
from ordertide.llm.arrays import CHUNK_BYTES, text_slices
from ordertide.operators.joins import repartition_for_fanout

Batches = Iterator[pa.RecordBatch]

_ship_library_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was loaded from an archive."""
    package_dir = Path(ordertide.__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", "ordertide-library.zip"
    )
    with _ship_library_lock:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(
            archive_path, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def make_arrow_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a Spark UDF.

    ``func`` is broadcast, so each Python worker reuses one copy, and its caches, across tasks.
    """
    spark = SparkSession.active()
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(*columns: pa.Array) -> pa.Array:
        return broadcast_func.value(*columns)

    # Mark the UDF nondeterministic so the optimizer does not repeat it wherever its result is used.
    return F.arrow_udf(apply, result_type).asNondeterministic()


class ChunkedFunction:
    """Applies a function to a text column in chunks of bounded byte size."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], chunk_bytes: int = CHUNK_BYTES
    ):
        self._compute, self._limit = func, chunk_bytes

    def __call__(self, texts: pa.Array) -> pa.Array:
        results = [
            self._compute(texts[chunk]) for chunk in text_slices(texts, self._limit)
        ]
        return pa.concat_arrays(results) if results else self._compute(texts)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_sorted_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Intended for many small groups, where the overhead of one call per group would dominate.
    """

    def process_partition(batches: Batches) -> Batches:
        pending_group = None
        for batch in filter(len, batches):
            batch = (
                pa.concat_batches([pending_group, batch]) if pending_group else batch
            )
            keys = batch[key].to_numpy()
            last_group_start = int(keys.searchsorted(keys[-1]))
            pending_group = batch[last_group_start:]
            if last_group_start:
                yield func(batch[:last_group_start])
        if pending_group:
            yield func(pending_group)

    return map_batches(
        repartition_for_fanout(df, key).sortWithinPartitions(key),
        process_partition,
        schema,
    )


class BatchCache:
    """A bounded cache for a function that computes results for a batch of keys.

    When full, it evicts the newer half of its entries, because frequent keys tend to be seen first.
    """

    def __init__(self, func: Callable[[list], Iterable], capacity: int = 600_000):
        self._compute = func
        self._capacity = capacity
        self._known = {}

    def __call__(self, keys: Sequence[Hashable]) -> list:
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        results = list(map(self._known.get, keys))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        if miss_indices:
            for i, result in zip(
                miss_indices, self._compute([keys[i] for i in miss_indices])
            ):
                results[i] = result
                if len(keys[i]) <= 64:
                    self._known[keys[i]] = result
        return results
