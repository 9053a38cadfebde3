"""Streaming upserts that keep one row per order despite late and out-of-order duplicates.

The streaming state holds each order's best version and the dates of all its versions. A new order
is simply appended, and a known one is looked up only in those date partitions, avoiding a full
table scan. A partition is rewritten only when one of its rows is superseded. State never expires,
because duplicates can arrive arbitrarily far apart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide import schemas
from ordertide.operators.decoding import decode_valid_orders
from ordertide.operators.orders import deduplicate_orders
from ordertide.sources.folders import make_folder
from ordertide.sources.scratch import cached
from ordertide.sources.tables import DatedTable, mark_as_historical
from ordertide.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    for_each_batch,
)

_VERSION_COLUMNS = (*schemas.HEADER_COLUMNS[1:], "date", "message_id", "received_at")


class OrderPartitionLog:
    """Records the date partitions that batch jobs wrote orders to, so a stream can locate them."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def add(self, orders: DataFrame) -> None:
        """Log the orders' partitions. Call before writing the orders; extra entries are safe."""
        orders.select("order_id", "date").write.mode("append").parquet(self._path)

    def stream(self) -> DataFrame:
        make_folder(self._spark, self._path)
        return self._spark.readStream.schema("order_id string, date date").parquet(
            self._path
        )


def select_best_versions(
    messages: DataFrame, rank: Column, partition_log: OrderPartitionLog | None = None
) -> DataFrame:
    """Emit each order's valid message with the lowest ``rank`` whenever that message changes.

    ``dates`` lists the partitions that may hold an earlier version. It is empty for a new order.
    """
    versions = decode_valid_orders(messages).select(
        "order_id", *_VERSION_COLUMNS, rank.alias("rank")
    )
    if partition_log:
        versions = versions.unionByName(
            partition_log.stream(), allowMissingColumns=True
        )
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    versions = versions.withColumn("seen_at", F.current_timestamp())
    orders = versions.groupBy("order_id").agg(
        F.min_by(F.struct(*_VERSION_COLUMNS, "seen_at"), "rank").alias("best"),
        F.max("seen_at").alias("last_seen_at"),
        F.collect_set(F.struct("date")).alias("places"),
        F.count("*").alias("copies"),
    )
    dates = (
        F.when(F.col("copies") > 1, F.col("places.date"))
        .otherwise(F.array())
        .alias("dates")
    )
    return orders.filter("best.seen_at = last_seen_at").select(
        "order_id", "best.*", dates
    )


def get_candidate_partitions(batch: MicroBatch, versions: DataFrame) -> DataFrame:
    """Return each ``order_id`` with every ``date`` partition that may hold a version of it."""
    return versions.select("order_id", F.explode(_candidate_dates(batch)).alias("date"))


def unique_order_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the table of deduplicated orders, each with its source message ID, if any."""
    return DatedTable(
        spark, path, f"{schemas.ORDER_HEADER}, date date, message_id bigint"
    )


def start_deduplication(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Deduplicate orders, keeping the valid message with the lowest ID for each."""
    return _start_version_upsert(
        select_best_versions(messages, F.col("message_id")),
        output,
        checkpoint,
        interval,
    )


def seed_order_merge(history: DataFrame, output: str) -> None:
    """Insert missing historical orders into the target table of ``start_order_merge``."""
    spark = history.sparkSession
    with cached(
        deduplicate_orders(history, *schemas.HEADER_COLUMNS[1:], "date")
    ) as orders:
        _get_seed_partition_log(spark, output).add(orders)
        unique_order_table(spark, output).append_missing(
            mark_as_historical(orders), ["order_id"]
        )


def start_order_merge(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_INTERVAL,
    by_arrival: bool = False,
) -> StreamingQuery:
    """Upsert orders into the stored history, keeping the valid message with the highest ID.

    Message IDs are not chronological in a multi-partition topic. In that case, set ``by_arrival``
    to keep the most recently received message and use the ID only as a tiebreaker.
    """
    sort_keys = (
        [F.unix_micros("received_at"), "message_id"] if by_arrival else ["message_id"]
    )
    descending_rank = F.array(*map(F.bitwise_not, sort_keys))
    versions = select_best_versions(
        messages,
        descending_rank,
        _get_seed_partition_log(messages.sparkSession, output),
    )
    return _start_version_upsert(versions, output, checkpoint, interval)


def _candidate_dates(batch: MicroBatch) -> Column:
    """Return the date partitions to search for stored versions of an order.

    On replay, even a new order may already be stored under its own date.
    """
    return F.array_append("dates", F.col("date")) if batch.replayed else F.col("dates")


def _get_seed_partition_log(spark: SparkSession, output: str) -> OrderPartitionLog:
    return OrderPartitionLog(spark, f"{output}/_seeded/dates")


def _start_version_upsert(
    versions: DataFrame, output: str, checkpoint: str, interval: TriggerInterval
) -> StreamingQuery:
    table = unique_order_table(versions.sparkSession, output)

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as orders:
            partitions = get_candidate_partitions(batch, orders)
            may_exist = F.size(_candidate_dates(batch)) > 0
            with table.matching(
                partitions.select("order_id"), table.dates_in(partitions)
            ) as stored:
                table.swap(stored, orders, may_exist)

    return for_each_batch(versions, upsert_batch, checkpoint, interval, "update")
