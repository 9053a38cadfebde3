"""The main job: decode the order feed, enrich it with industries and append to the order table.

Every message is written to exactly one of two tables: the order table as enriched rows, or the
quarantine table with its raw payload and rejection reason.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide import schemas
from ordertide.functions.clock import utc_date
from ordertide.operators.decoding import decode_orders
from ordertide.operators.enrichment import (
    is_matched,
    match_messages,
    match_orders,
    explode_industries,
    unmatched,
)
from ordertide.sources.deliveries import DeliveryFolder
from ordertide.sources.files import CsvSource
from ordertide.sources.messages import Channel, StartingPosition, open_channel
from ordertide.sources.scratch import cached, materialize
from ordertide.sources.tables import DatedTable, open_order_table
from ordertide.streaming.profiles import (
    CustomerFile,
    CustomerLookup,
    PointInTimeCustomerLookup,
)
from ordertide.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    append_to_folder,
    for_each_batch,
    build_range_filter,
)

DECODED_MESSAGE_SCHEMA = f"message_id bigint, {schemas.ORDER}, date date"


def open_quarantine_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the table of messages that could not be enriched, partitioned by arrival date."""
    schema = (
        f"{schemas.MESSAGE}, reason string, {schemas.ORDER_HEADER}, received_date date"
    )
    return DatedTable(spark, path, schema, "received_date")


def open_refreshed_order_table(spark: SparkSession, path: str) -> DatedTable:
    """Open an order table that also records which customer delivery supplied each industry."""
    schema = f"message_id bigint, {schemas.ENRICHED_ORDER}, delivered_at timestamp"
    return DatedTable(spark, path, schema)


def start_enrichment(
    spark: SparkSession,
    source: str | Channel,
    customer_file: CsvSource,
    output: str,
    quarantine: str,
    checkpoint: str,
    starting_position: StartingPosition = "earliest",
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Enrich messages from a topic or folder using a customer CSV file.

    Replacing the file takes effect in the next batch, without a restart. Malformed CSV lines are
    written to ``<quarantine>/_customer_lines``.
    """
    orders = open_order_table(spark, output)
    quarantine_table = open_quarantine_table(spark, quarantine)
    customers = CustomerFile(spark, customer_file, f"{quarantine}/_customer_lines")
    messages = open_channel(source).stream(spark, starting_position)
    return for_each_batch(
        messages,
        partial(_enrich_and_write_batch, customers, orders, quarantine_table),
        checkpoint,
        interval,
    )


def start_refreshed_enrichment(
    messages: DataFrame,
    deliveries: DeliveryFolder,
    output: str,
    quarantine: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Enrich each message using the customer delivery in effect at its arrival time."""
    spark = messages.sparkSession
    customers = PointInTimeCustomerLookup(deliveries)
    orders = open_refreshed_order_table(spark, output)
    quarantine_table = open_quarantine_table(spark, quarantine)
    return for_each_batch(
        messages,
        partial(_enrich_and_write_batch, customers, orders, quarantine_table),
        checkpoint,
        interval,
    )


def requeue(profiles: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Move quarantined orders that now match an industry to the order table and return their rows.

    Run this while the stream is paused. Rows are appended before their messages are deleted from
    quarantine, so an interrupted run can be retried without data loss or duplicates.
    """
    spark = profiles.sparkSession
    orders = open_order_table(spark, output)
    quarantine_table = open_quarantine_table(spark, quarantine)
    quarantine_table.recover()
    quarantined_df = quarantine_table.read().withColumn("date", utc_date("timestamp"))
    enriched_df = materialize(
        explode_industries(match_orders(quarantined_df, profiles)).select(
            orders.columns
        )
    )
    id_range_filter = build_range_filter(enriched_df, "message_id")
    orders.append_missing(
        enriched_df, ["message_id", "industry"], among=id_range_filter
    )
    with quarantine_table.matching(enriched_df.select("message_id")) as resolved_df:
        quarantine_table.swap(resolved_df, resolved_df.limit(0))
    return enriched_df


def start_decoding(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write every message as a typed, nested order, with nulls for fields that fail to parse."""
    decoded_df = decode_orders(messages).select(
        "message_id", *schemas.ORDER_COLUMNS, "date"
    )
    return append_to_folder(decoded_df, output, checkpoint, interval)


def send_to_quarantine(
    batch: MicroBatch, rejected_df: DataFrame, quarantine: DatedTable
) -> None:
    """Append rejected messages and their ``reason`` to the quarantine table."""
    dated_df = rejected_df.withColumn("received_date", utc_date("received_at"))
    batch.append_once(quarantine, dated_df, ["message_id"])


def _enrich_and_write_batch(
    customers: CustomerLookup,
    orders: DatedTable,
    quarantine: DatedTable,
    batch: MicroBatch,
) -> None:
    """Decode and join once for both tables, caching payloads only for quarantined messages."""
    match_results = match_messages(batch.rows, partial(customers.match, batch))
    with cached(
        match_results.withColumn("payload", F.when(~is_matched(), F.col("payload")))
    ) as df:
        batch.append_once(orders, explode_industries(df), ["message_id", "industry"])
        send_to_quarantine(batch, unmatched(df), quarantine)
