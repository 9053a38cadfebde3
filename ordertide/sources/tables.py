"""Plain Parquet tables with writes that are safe to interrupt and retry.

Each table assumes a single writer at a time.
"""

import json
import random
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide import schemas
from ordertide.operators.joins import apply_bloom_filter
from ordertide.sources import folders
from ordertide.sources.folders import ManagedFolder
from ordertide.sources.scratch import (
    materialize,
    create_empty_df,
    create_scratch_folder,
)

# Dates may also be partition value strings, to support years outside Python's date range.
Dates = Collection[date | str | None]
Layout = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUMMARY_WRITERS = 8


class DatedTable:
    """A Parquet table with one Hive-style ``<date_column>=<date>`` partition per date.

    Any engine can read it. A ``summary`` table has few rows per date and writes one file for each.
    For other tables, Spark sizes the files and splits skewed partitions across tasks as needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str = "date",
        summary: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.date_column = date_column
        self._summary = summary
        self._staging = f"{self.path}/_staging"

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def dates(self, among: Dates | None = None) -> set[str]:
        """Return the existing partition dates, optionally restricted to ``among``."""
        prefix = f"{self.date_column}="
        names = folders.list_folder(self.spark, self.path)
        existing_dates = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return (
            existing_dates
            if among is None
            else existing_dates & _to_partition_values(among)
        )

    def covers(self, day: date) -> bool:
        """Return whether a partition exists for ``day``, even if it is empty."""
        return bool(self.dates([day]))

    def sizes(self, dates: Dates | None = None) -> dict[str, int]:
        """Return the size of each partition in bytes, without opening any files."""
        days = sorted(self.dates(dates))
        return {
            day: folders.size_in_bytes(self.spark, self._partition(day)) for day in days
        }

    def dates_in(self, df: DataFrame) -> set[str]:
        """Return the distinct partition dates in ``df``, which are few enough to collect."""
        dates_df = df.select(self.date_column).distinct()
        return {row[0] for row in dates_df.select(self._spelling()).collect()}

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions."""
        if dates is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = sorted(self._partition(day) for day in self.dates(dates))
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.columns)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self.recover()
        writer = self._by_date(df.select(self.columns)).write.mode("append")
        # With the default attempt ID, Hadoop would also commit files left by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
        )
        writer.partitionBy(self.date_column).parquet(self.path)

    def append_missing(
        self, df: DataFrame, key_columns: Sequence[str], among: Column | None = None
    ) -> None:
        """Append rows whose key is not in the table yet, which completes an interrupted append.

        ``among`` restricts which existing rows are checked. Existing keys are Bloom-filtered during
        the scan, so the shuffle scales with ``df`` rather than with the table.
        """
        self.recover()
        if self.dates():
            existing_df = self.read() if among is None else self.read().filter(among)
            candidate_keys = apply_bloom_filter(
                existing_df.select(*key_columns), df.select(*key_columns)
            )
            df = df.join(candidate_keys, list(key_columns), "left_anti")
        self.append(df)

    def replace_dates(
        self, df: DataFrame, dates: Dates = (), layout: Layout | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``dates``.

        ``df`` may be derived from this table. It is fully staged before any partition is modified,
        and if the job fails after that, the next write completes the overwrite from the staged
        copy. ``layout`` controls how rows are distributed across write tasks.
        """
        self.recover()
        staging = ManagedFolder(self.spark, self._staging, "rewrite")
        folders.write_text_file(
            self.spark,
            f"{staging.path}/_DATES",
            json.dumps(sorted(_to_partition_values(dates))),
        )
        df.select(self.columns).write.mode("append").parquet(staging.path)
        staging.seal()
        self._publish(staging.path, layout or self._by_date)
        staging.remove()

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert rows, rewriting their partitions. ``key_columns`` must determine the date."""
        self.recover()
        unchanged_df = self.read(self.dates_in(df)).join(
            df, list(key_columns), "left_anti"
        )
        self.replace_dates(unchanged_df.unionByName(df.select(self.columns)))

    @contextmanager
    def matching(
        self, keys: DataFrame, dates: Dates | None = None
    ) -> Iterator[DataFrame]:
        """Yield a snapshot of the rows matching ``keys``, isolated from later writes."""
        self.recover()
        if not self.dates(dates):
            yield create_empty_df(self.spark, self.schema)
            return
        scratch_folder = create_scratch_folder(self.spark, "matching")
        try:
            existing_df = (
                apply_bloom_filter(self.read(), keys)
                if dates is None
                else self.read(dates)
            )
            yield materialize(
                existing_df.join(keys, keys.columns, "left_semi"), scratch_folder
            )
        finally:
            scratch_folder.remove()

    def swap(
        self, old_df: DataFrame, new_df: DataFrame, may_replace: Column | None = None
    ) -> None:
        """Replace the rows in ``old_df``, obtained from ``matching``, with ``new_df``.

        Rows present in both are unchanged. Only partitions that lose a row are rewritten; the rest
        are appended to. ``may_replace`` must be false for new rows that cannot replace an existing
        row, and true for all others. Insert-only rows are appended and excluded from the rewrite.
        """
        old_df = old_df.select(self.columns)
        may_replace = F.lit(True) if may_replace is None else may_replace
        old_dates = self.dates_in(old_df)
        if not old_dates:
            self.append(new_df)
            return
        rewrite_dates = self.dates_in(
            old_df.subtract(new_df.filter(may_replace).select(self.columns))
        )
        if rewrite_dates:
            in_rewrite = may_replace & self._spelling().isin(list(rewrite_dates))
            replacements = new_df.filter(in_rewrite).select(self.columns)
            self.replace_dates(
                _null_safe_anti_join(self.read(rewrite_dates), old_df).union(
                    replacements
                ),
                rewrite_dates,
            )
            new_df = new_df.filter(~in_rewrite)
        # New rows can only duplicate existing rows in partitions that kept their old rows.
        self.append(
            _null_safe_anti_join(new_df.select(self.columns), old_df)
            if old_dates - rewrite_dates
            else new_df
        )

    def recover(self) -> None:
        """Complete any overwrite that an earlier run staged but did not finish."""
        for name in folders.list_folder(self.spark, self._staging):
            staging_path = f"{self._staging}/{name}"
            marker_path = f"{staging_path}/_RECOVERED"
            if ManagedFolder.is_sealed(self.spark, staging_path) and not folders.exists(
                self.spark, marker_path
            ):
                self._publish(staging_path, self._by_date)
                folders.write_text_file(self.spark, marker_path)

    def _publish(self, staging_path: str, layout: Layout) -> None:
        df = self.spark.read.schema(self.schema).parquet(staging_path)
        writer = (
            layout(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(self.date_column).parquet(self.path)

        # Dynamic partition overwrite skips dates with no new rows, so truncate those explicitly.
        requested_dates = json.loads(
            folders.read_text_file(self.spark, f"{staging_path}/_DATES")
        )
        empty_dates = (
            set(requested_dates) - self.dates_in(df) if requested_dates else ()
        )
        for day in empty_dates:
            empty_df = df.drop(self.date_column).limit(0)
            empty_df.write.mode("overwrite").parquet(self._partition(day))

    def _by_date(self, df: DataFrame) -> DataFrame:
        if self._summary:
            return df.repartition(_SUMMARY_WRITERS, self.date_column)
        return df.hint("rebalance", self.date_column)

    def _spelling(self) -> Column:
        return F.coalesce(
            F.col(self.date_column).cast("string"), F.lit(_NULL_PARTITION)
        )

    def _partition(self, day: str) -> str:
        return f"{self.path}/{self.date_column}={day}"


class SnapshotTable:
    """A versioned table where each write creates a full snapshot alongside the previous one.

    Readers see the latest committed version, so an interrupted write has no effect. Streams use
    the batch ID as the version, which lets a replayed batch read the state that preceded it.
    """

    _VERSIONS_KEPT = 3

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._written: dict[int, ManagedFolder] = {}

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest version (below ``before``, if given), or an empty DataFrame if none."""
        name = self._newest(before)
        if name is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write a new version and expire all but the latest few written by this instance."""
        if version is None:
            latest_name = self._newest()
            version = _parse_version(latest_name) + 1 if latest_name else 0
        folder = ManagedFolder(self.spark, self.path, f"version-{version:012d}")
        df.select(self.schema.fieldNames()).write.mode("append").parquet(folder.path)
        folder.seal()
        self._written[version] = folder
        for expired in sorted(self._written)[: -self._VERSIONS_KEPT]:
            self._written.pop(expired).remove()

    def _newest(self, before: int | None = None) -> str | None:
        for name in reversed(folders.list_folder(self.spark, self.path)):
            is_candidate = name.startswith("version-") and (
                before is None or _parse_version(name) < before
            )
            if is_candidate and ManagedFolder.is_sealed(
                self.spark, f"{self.path}/{name}"
            ):
                return name
        return None


def open_order_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the enriched order table. ``message_id`` is null for historical orders."""
    return DatedTable(spark, path, f"{schemas.ENRICHED_ORDER}, message_id bigint")


def open_existing_order_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the order table, raising if it is missing so a mistyped path is not read as empty."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"There is no order table at {path}")
    return open_order_table(spark, path)


def mark_as_historical(orders: DataFrame) -> DataFrame:
    """Set ``message_id`` to null to mark orders that did not come from the message feed."""
    return orders.withColumn("message_id", F.lit(None).cast("bigint"))


def _to_partition_values(dates: Dates) -> set[str]:
    return {str(day) if day else _NULL_PARTITION for day in dates}


def _null_safe_anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Anti-join ``left_df`` against ``right_df`` on all columns using null-safe equality."""
    conditions = [
        F.col(f"row.{name}").eqNullSafe(F.col(f"other.{name}"))
        for name in left_df.columns
    ]
    return left_df.alias("row").join(right_df.alias("other"), conditions, "left_anti")


def _parse_version(name: str) -> int:
    return int(name.split("-")[1])
