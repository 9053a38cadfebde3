"""Manage an operator's intermediate tables on shared storage, deleting them as early as possible."""

from collections.abc import Callable
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ordertide.session import tuned
from ordertide.sources.folders import ManagedFolder, qualify_path
from ordertide.sources.scratch import materialize, create_scratch_folder

WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Lets a sort-merge join reuse each bucket's existing sort order.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def checkpoint_to_storage(
    df: DataFrame, folder: ManagedFolder | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the data survives executor loss."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false":
        # Without AQE coalescing, each of the many small tables would write a file per partition.
        df = df.repartition(spark.sparkContext.defaultParallelism)
    with tuned(spark, WRITE_SETTINGS):
        return materialize(df, folder)


class SortedBuckets:
    """A Parquet table bucketed and sorted by ``key``, which Spark can join without a shuffle."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, buckets: int
    ):
        self._spark = spark
        self._name = f"sorted_buckets_{path.rpartition('-')[2]}"
        location = qualify_path(spark, path).replace("'", r"\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def write(self, df: DataFrame) -> None:
        """Insert ``df``. Its partitioning should match the bucketing to get one file per bucket."""
        with tuned(self._spark, WRITE_SETTINGS):
            df.select(self.read().columns).write.insertInto(self._name)

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def close(self) -> None:
        """Drop the table from the catalog, keeping its data files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")


class Workspace:
    """Stores tables until they are released or the ``with`` block ends."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._root = create_scratch_folder(spark, label)
        self._tables: list[tuple[DataFrame, ManagedFolder]] = []
        self._clean_up = ExitStack()
        self.on_exit(self._root.remove)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._clean_up.close()

    def on_exit(self, callback: Callable[[], None]) -> None:
        self._clean_up.callback(callback)

    def folder(self, label: str) -> ManagedFolder:
        return ManagedFolder(self.spark, self._root.path, label)

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Checkpoint ``df``, then release the ``replacing`` table, if any."""
        folder = self.folder("rows")
        table = checkpoint_to_storage(df, folder)
        self._tables.append((table, folder))
        self.release(replacing)
        return table

    def release(self, table: DataFrame | None) -> None:
        for stored_table, folder in self._tables:
            if stored_table is table:
                folder.remove()
        self._tables = [entry for entry in self._tables if entry[0] is not table]
