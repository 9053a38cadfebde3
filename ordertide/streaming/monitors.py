"""Streaming monitors for large orders, inactivity gaps, customer sessions and heavy hitters."""

import math
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    to_micros,
    placed_between,
    time_bucket_start,
    utc_date,
)
from ordertide.operators import spells
from ordertide.operators.decoding import decode_valid_orders
from ordertide.operators.enrichment import match_messages, explode_industries
from ordertide.operators.estimates import (
    get_frequent_customers,
    merge_frequent_customers,
)
from ordertide.operators.joins import lookup
from ordertide.operators.movers import filter_reportable
from ordertide.sources.scratch import cached, materialize
from ordertide.sources.tables import DatedTable, SnapshotTable
from ordertide.streaming import totals
from ordertide.streaming.profiles import CustomerLookup, as_customer_lookup
from ordertide.streaming.runner import (
    ZERO_INTERVAL,
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    for_each_batch,
)

_ALERT_SCHEMA = (
    "message_id bigint, industry string, order_id string, customer_id string, "
    "amount double, threshold double, timestamp timestamp, date date"
)
_SPAN_SCHEMA = "first_ts timestamp, last_ts timestamp"


def compute_alert_thresholds(
    enriched: DataFrame, start: datetime, end: datetime, num_stddevs: float = 4.0
) -> DataFrame:
    """Compute and materialize an alert threshold per industry from orders in ``[start, end)``.

    The threshold is the mean amount plus ``num_stddevs`` standard deviations.
    """
    upper_bound = F.avg("amount") + num_stddevs * F.stddev_pop("amount")
    # Rounding can put the mean of identical amounts just below them, making every order an alert.
    threshold = F.when(F.min("amount") == F.max("amount"), F.max("amount")).otherwise(
        upper_bound
    )
    baseline = filter_reportable(enriched).filter(
        placed_between(start, end - MICROSECOND)
    )
    return materialize(baseline.groupBy("industry").agg(threshold.alias("threshold")))


def open_alert_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, _ALERT_SCHEMA)


def start_large_order_alerts(
    messages: DataFrame,
    customers: CustomerLookup | DataFrame,
    thresholds: DataFrame,
    output: str,
    checkpoint: str,
    interval: TriggerInterval = ZERO_INTERVAL,
) -> StreamingQuery:
    """Append an alert for each message and industry where the amount exceeds the threshold."""
    table, customers = open_alert_table(
        messages.sparkSession, output
    ), as_customer_lookup(customers)

    def process_batch(batch: MicroBatch) -> None:
        _append_alerts(
            batch,
            table,
            customers.match(batch, decode_valid_orders(batch.rows)),
            thresholds,
        )

    return for_each_batch(messages, process_batch, checkpoint, interval)


class SessionLog:
    """Tracks customer sessions, in which consecutive orders are at most ``gap`` apart.

    Stored sessions are split at midnight, and each batch merges its orders into the matching date
    partitions. An order that arrives weeks late can therefore still bridge two sessions, whereas
    Spark's session windows drop state behind the watermark. Use a new folder when changing ``gap``.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = 30 * MINUTE):
        metrics = "order_count bigint, amount_total double"
        schema = (
            f"customer_id string, {_SPAN_SCHEMA}, {metrics}, batch bigint, date date"
        )
        self._sessions = DatedTable(spark, f"{folder}/sessions", schema)
        self._checkpoint = f"{folder}/checkpoint"
        self._gap = gap

    def start(
        self, messages: DataFrame, interval: TriggerInterval = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        def merge_fragments(fragments: DataFrame) -> DataFrame:
            return spells.sessionize(
                fragments, self._gap, ["date"], [F.max("batch").alias("batch")]
            )

        def process_batch(batch: MicroBatch) -> None:
            fragments = spells.build_session_fragments(
                decode_valid_orders(batch.rows), self._gap
            )
            batch.merge_once(self._sessions, fragments, merge_fragments)

        return for_each_batch(messages, process_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return all sessions. Only those within ``gap`` of midnight still need to be merged."""
        stored = self._sessions.read().drop("batch", "date")
        day_micros = to_micros(DAY)
        gap_micros = to_micros(self._gap)
        start, end = (
            F.pmod(F.unix_micros(name), day_micros) for name in ("first_ts", "last_ts")
        )
        is_complete = (start > gap_micros) & (end < day_micros - gap_micros)
        return stored.filter(is_complete).unionByName(
            spells.sessionize(stored.filter(~is_complete), self._gap)
        )


class InactivityLog:
    """Tracks periods longer than ``gap`` in which no orders arrived for an industry.

    Only the first and last arrival per time slot are stored, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = HOUR):
        schema = f"industry string, slot bigint, {_SPAN_SCHEMA}, date date"
        self._fragments = DatedTable(spark, f"{folder}/fragments", schema, summary=True)
        self._checkpoint = f"{folder}/checkpoint"
        self._gap = gap

    def start(
        self,
        messages: DataFrame,
        customers: CustomerLookup | DataFrame,
        interval: TriggerInterval = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        customers = as_customer_lookup(customers)

        def process_batch(batch: MicroBatch) -> None:
            self.record(match_messages(batch.rows, partial(customers.match, batch)))

        return for_each_batch(messages, process_batch, self._checkpoint, interval)

    def record(self, matched_messages: DataFrame) -> None:
        fragments = spells.build_arrival_fragments(matched_messages, self._gap)
        self._fragments.append(fragments.withColumn("date", utc_date("first_ts")))

    def read(self) -> DataFrame:
        return spells.silences(self._fragments.read(), self._gap)


class IndustryMonitor:
    """Maintains all live per-industry metrics in a single job, under one folder.

    Each message is decoded and matched once, so it has the same industries in ``hours``, the
    24-hour ``windows``, ``days``, ``alerts`` and ``silences``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.hours = totals.open_hourly_table(spark, f"{folder}/hours")
        self.windows = totals.open_sliding_table(spark, f"{folder}/windows")
        self.days = totals.open_rollup_table(spark, f"{folder}/days")
        self.alerts = open_alert_table(spark, f"{folder}/alerts")
        self.silences = InactivityLog(spark, f"{folder}/silences")
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self,
        messages: DataFrame,
        customers: CustomerLookup | DataFrame,
        thresholds: DataFrame,
        interval: TriggerInterval = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        customers = as_customer_lookup(customers)

        def process_batch(batch: MicroBatch) -> None:
            matched = match_messages(batch.rows, partial(customers.match, batch)).drop(
                "payload"
            )
            with cached(matched), cached(
                totals.compute_hourly_totals(explode_industries(matched))
            ) as hourly_totals:
                _append_alerts(batch, self.alerts, matched, thresholds)
                totals.merge_hourly_totals(batch, self.hours, hourly_totals)
                totals.merge_sliding_window_totals(batch, self.windows, hourly_totals)
                totals.merge_daily_rollup(batch, self.days, hourly_totals)
                self.silences.record(matched)

        return for_each_batch(messages, process_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return each hour's totals, alert count and trailing 24-hour mean, including that hour."""
        join_keys = ["hour_start", "industry"]
        last_hour = F.timestamp_micros(F.unix_micros("window_end") - to_micros(HOUR))
        means = self.windows.read().select(last_hour, "industry", "amount_avg")
        alerts = totals.compute_hourly_totals(self.alerts.read())
        alerts = alerts.select(
            time_bucket_start("hour", HOUR), "industry", "order_count"
        )
        hourly_totals = self.hours.read().select(
            *join_keys, "order_count", "amount_total"
        )
        hourly_totals = hourly_totals.join(
            means.toDF(*join_keys, "sliding_avg"), join_keys
        )
        return hourly_totals.join(
            alerts.toDF(*join_keys, "alert_count"), join_keys, "left"
        ).fillna({"alert_count": 0})


class HeavyHitterTracker:
    """Tracks the customers that send a large share of messages, using a fixed-size summary.

    Every customer with at least ``share`` of the valid messages is reported, and none with less
    than ``share - tolerance``. Counts are underestimated by at most ``tolerance`` of all messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share: float = 0.005,
        tolerance: float = 0.0005,
    ):
        if not 0 < tolerance < share:
            raise ValueError("tolerance must be positive and below share")
        schema = "total_orders bigint, counters array<struct<customer_id: string, orders: bigint>>"
        self.summary = SnapshotTable(spark, f"{folder}/summary", schema)
        self._checkpoint = f"{folder}/checkpoint"
        self._counters = math.ceil(1 / tolerance)
        self._proven_share = share - tolerance

    def start(
        self, messages: DataFrame, interval: TriggerInterval = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        def process_batch(batch: MicroBatch) -> None:
            with cached(batch.rows) as orders:
                previous_summary = self.summary.read(before=batch.number)
                merged = merge_frequent_customers(
                    previous_summary, orders, self._counters
                )
                self.summary.replace(merged, batch.number)

        customer_ids = decode_valid_orders(messages).select("customer_id")
        return for_each_batch(customer_ids, process_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        return get_frequent_customers(self.summary.read(), self._proven_share)


def _append_alerts(
    batch: MicroBatch, table: DatedTable, matched: DataFrame, thresholds: DataFrame
) -> None:
    alerts = lookup(explode_industries(matched), thresholds, "industry").filter(
        "amount > threshold"
    )
    batch.append_once(table, alerts, ["message_id", "industry"])
