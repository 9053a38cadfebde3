"""Streaming jobs that consume customer deliveries."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide import schemas
from ordertide.functions.clock import HOUR, to_micros, utc_date
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.decoding import decode_valid_orders
from ordertide.operators.deliveries import (
    deliveries_after_arrival,
    delivery_as_of_arrival,
    merge_latest_versions,
)
from ordertide.operators.joins import lookup
from ordertide.sources.deliveries import DeliveryFolder, get_effective_delivery_times
from ordertide.sources.scratch import cached
from ordertide.sources.tables import DatedTable, SnapshotTable
from ordertide.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    for_each_batch,
)

_PENDING_ORDER_COLUMNS = (
    "message_id",
    "received_at",
    "order_id",
    "customer_id",
    "amount",
)
_MATCH_RESULT_SCHEMA = (
    "message_id bigint, received_at timestamp, order_id string, customer_id string, amount double, "
    "matched_at timestamp, industries array<string>"
)


def start_current_customers(
    deliveries: DataFrame,
    output: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each customer's latest version. Deliveries and table updates are full snapshots."""
    table = _open_customer_versions_table(deliveries.sparkSession, output)

    def merge_batch(batch: MicroBatch) -> None:
        table.replace(merge_latest_versions(table.read(), batch.rows))

    return for_each_batch(deliveries, merge_batch, checkpoint, interval)


def read_current_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read each customer's latest version, flagging those in the latest delivery as ``active``."""
    versions = _open_customer_versions_table(spark, path).read()
    latest_delivery_time = versions.agg(F.max("last_seen")).scalar()
    return versions.withColumn("active", F.col("last_seen") == latest_delivery_time)


class PendingOrderBuffer:
    """Buffers orders whose customer had no industry on arrival, to retry against later deliveries.

    Messages may arrive out of order. The delivery stream only triggers processing: each batch reads
    complete deliveries from their folder, so it never matches against a partial one. A message
    stays in the ``open`` table until no future delivery can change its match result. It then moves
    to ``settled``, or is dropped from the buffer if it matched on arrival.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_wait: timedelta = 48 * HOUR
    ):
        self.open = SnapshotTable(
            spark, f"{folder}/open", f"{_MATCH_RESULT_SCHEMA}, waits boolean"
        )
        self.settled = DatedTable(
            spark,
            f"{folder}/settled",
            f"{_MATCH_RESULT_SCHEMA}, received_date date",
            "received_date",
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._patience = to_micros(max_wait)

    def start(
        self,
        messages: DataFrame,
        deliveries: DeliveryFolder,
        interval: TriggerInterval = HOUR,
    ) -> StreamingQuery:
        """Consume both streams. Only deliveries produce matches, so ``interval`` can be long."""
        delivery_events = deliveries.stream(messages.sparkSession).select(
            "delivered_at"
        )
        events = (
            decode_valid_orders(messages)
            .select(*_PENDING_ORDER_COLUMNS)
            .unionByName(delivery_events, allowMissingColumns=True)
        )
        return for_each_batch(
            events, partial(self._reconsider, deliveries), self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return all messages that were unmatched on arrival, with their later match, if any."""
        pending_df = self.open.read().filter("waits").drop("waits")
        return self.settled.read().drop("received_date").unionByName(pending_df)

    def _reconsider(self, deliveries: DeliveryFolder, batch: MicroBatch) -> None:
        with cached(
            batch.rows.filter(F.col("message_id").isNotNull()).select(
                *_PENDING_ORDER_COLUMNS
            )
        ) as new_orders:
            pending_df = (
                self.open.read(before=batch.number)
                .select(*_PENDING_ORDER_COLUMNS)
                .union(new_orders)
            )
            delivery_times = batch.settled(
                "deliveries", lambda: deliveries.times(pending_df.sparkSession)
            )
            with cached(
                self._verdicts(pending_df, deliveries, delivery_times)
            ) as match_results:
                finalized_df = match_results.filter("waits and final")
                finalized_df = finalized_df.withColumn(
                    "received_date", utc_date("received_at")
                )
                batch.append_once(self.settled, finalized_df, ["message_id"])
                self.open.replace(match_results.filter("not final"), batch.number)

    def _verdicts(
        self,
        pending_df: DataFrame,
        deliveries: DeliveryFolder,
        delivery_times: Sequence[int],
    ) -> DataFrame:
        """Match each message, flagging if it was unmatched on arrival (``waits``) and is ``final``."""
        arrival_micros = F.unix_micros("received_at")
        deadline = F.timestamp_micros(arrival_micros + self._patience)
        min_arrival, max_arrival = pending_df.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        effective_times = (
            []
            if min_arrival is None
            else get_effective_delivery_times(
                delivery_times, min_arrival, max_arrival + self._patience
            )
        )
        deliveries_df = deliveries.read(pending_df.sparkSession, effective_times)
        profiles = build_customer_profiles(deliveries_df, ["delivered_at"]).filter(
            F.size("industries") > 0
        )

        # Use the earliest delivery with industries, from the one in effect on arrival to the deadline.
        later_times = deliveries_after_arrival(effective_times, deadline)
        candidate_times = F.array_prepend(
            later_times, delivery_as_of_arrival(effective_times)
        )
        candidates = pending_df.withColumn("delivered_at", F.explode(candidate_times))
        match_struct = F.when(
            F.col("industries").isNotNull(), F.struct("delivered_at", "industries")
        )
        earliest_matches = (
            lookup(candidates, profiles, ["delivered_at", "customer_id"], "left")
            .groupBy(*_PENDING_ORDER_COLUMNS)
            .agg(F.min(match_struct).alias("found"))
        )
        matched_at = F.col("found.delivered_at")
        resolved_at = F.greatest(F.coalesce(matched_at, deadline), "received_at")
        return earliest_matches.select(
            *_PENDING_ORDER_COLUMNS,
            matched_at.alias("matched_at"),
            F.coalesce("found.industries", F.array()).alias("industries"),
            (matched_at.isNull() | (matched_at > F.col("received_at"))).alias("waits"),
            _is_before_latest_delivery(resolved_at, delivery_times).alias("final"),
        )


def _is_before_latest_delivery(
    timestamp: Column, delivery_times: Sequence[int]
) -> Column:
    return (
        F.unix_micros(timestamp) < delivery_times[-1]
        if delivery_times
        else F.lit(False)
    )


def _open_customer_versions_table(spark: SparkSession, path: str) -> SnapshotTable:
    schema = f"{schemas.CUSTOMER_PROFILE}, first_seen timestamp, last_seen timestamp"
    return SnapshotTable(spark, path, schema)
