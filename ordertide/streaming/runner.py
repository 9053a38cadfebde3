"""Helpers to start streaming queries and write each micro-batch exactly once, even on replay."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertide.functions.clock import MINUTE, to_micros
from ordertide.sources.folders import (
    ManagedFolder,
    list_folder,
    make_folder,
    read_text_file,
    write_text_file,
)
from ordertide.sources.scratch import cached, create_empty_df
from ordertide.sources.tables import DatedTable

DEFAULT_INTERVAL = 2 * MINUTE
ZERO_INTERVAL = timedelta(0)

TriggerInterval = timedelta | None

# Some streams keep state for every order, which would outgrow the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. If it is ``replayed``, an earlier attempt may have written any part of it."""

    rows: DataFrame
    number: int
    replayed: bool
    checkpoint: str
    # Marker folders of all attempts at this batch, with the current attempt last.
    attempts: Sequence[str]

    def settled(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Compute and persist a small JSON value once per batch, and reuse it in later attempts."""
        spark = self.rows.sparkSession
        for attempt in self.attempts:
            for entry in list_folder(spark, attempt):
                if entry.startswith(f"{name}-") and ManagedFolder.is_sealed(
                    spark, f"{attempt}/{entry}"
                ):
                    return json.loads(read_text_file(spark, f"{attempt}/{entry}/value"))
        value = json.dumps(compute_value())
        entry = ManagedFolder(spark, self.attempts[-1], name)
        write_text_file(spark, f"{entry.path}/value", value)
        entry.seal()
        return json.loads(value)

    def append_once(
        self, table: DatedTable, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append ``df``, skipping rows whose key was already written by an interrupted attempt."""
        if self.replayed:
            table.append_missing(
                df, key_columns, among=build_range_filter(df, key_columns[0])
            )
        else:
            table.append(df)

    def append_totals(
        self, table: DatedTable, totals: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append this batch's partial aggregates, tagged with its ``batch`` number."""
        tagged = totals.withColumn("batch", F.lit(self.number).cast("bigint"))
        self.append_once(table, tagged, ["batch", *key_columns])

    def merge_once(
        self, table: DatedTable, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Idempotently merge ``df`` with the stored rows, overwriting the affected date partitions.

        Rows are tagged with their ``batch`` number, and ``merge`` must keep the highest one.
        """
        table.recover()
        with cached(
            df.withColumn("batch", F.lit(self.number).cast("bigint"))
        ) as incoming:
            stored = table.read(table.dates_in(incoming))
            # A batch replaces all of its partitions or none, so one row proves it was applied.
            if (
                not self.replayed
                or stored.filter(F.col("batch") == self.number).isEmpty()
            ):
                table.replace_dates(
                    merge(stored.unionByName(incoming, allowMissingColumns=True))
                )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a min/max predicate that lets Parquet skip files outside the range of ``df``."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(low, high)


def force_empty_batches(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even without new data. The rows are unchanged."""
    ticks = stream.sparkSession.readStream.format("rate-micro-batch")
    ticks = ticks.options(rowsPerBatch=1, numPartitions=1).load().filter("value < 0")
    return stream.unionByName(ticks.select(), allowMissingColumns=True)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: TriggerInterval
) -> StreamingQuery:
    """Start a query that runs every ``interval`` or, if that is None, until it has caught up."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{to_micros(interval) // 1000} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: TriggerInterval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes every micro-batch to ``handler``."""
    spark, attempts_path = stream.sparkSession, f"{checkpoint}/attempts"
    # Spark disables adaptive query execution (AQE) in a stateful stream's own session. A union that
    # starts from this DataFrame is planned in the caller's session, where AQE can handle skew.
    caller_session_df = create_empty_df(spark, stream.schema)
    marker = None
    for key, value in _ROCKSDB_STATE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

    def run_batch(df: DataFrame, batch_id: int) -> None:
        """Run the handler, using attempt markers to detect replays.

        A marker is kept until the next batch starts, by which time Spark has committed this one.
        """
        nonlocal marker
        leftover_markers = [] if marker else list_folder(spark, attempts_path)
        prior_attempts = [
            f"{attempts_path}/{name}"
            for name in leftover_markers
            if f"batch-{batch_id}-" in name
        ]
        if marker:
            marker.remove()
        marker = ManagedFolder(spark, attempts_path, f"batch-{batch_id}")
        df = caller_session_df.union(df)
        handler(
            MicroBatch(
                df,
                batch_id,
                bool(prior_attempts),
                checkpoint,
                [*prior_attempts, marker.path],
            )
        )

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(run_batch),
        checkpoint,
        interval,
    )


def append_to_folder(
    stream: DataFrame, folder: str, checkpoint: str, interval: TriggerInterval
) -> StreamingQuery:
    """Start a query on Spark's file sink, whose metadata log guarantees exactly-once writes."""
    make_folder(stream.sparkSession, folder)
    return start(
        stream.writeStream.format("parquet").option("path", folder),
        checkpoint,
        interval,
    )


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
