"""Sessionization and inactivity detection using time buckets.

Events are pre-aggregated to one fragment per key and time bucket. The bucket width equals the
session gap, so a fragment can never span a session boundary. Fragments from any number of batches
can be merged, and the number per key and day is bounded regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.clock import seconds_between, time_bucket_index
from ordertide.operators.rollups import merged_totals, order_totals


def build_session_fragments(orders: DataFrame, gap: timedelta) -> DataFrame:
    """Compute ``first_ts``, ``last_ts`` and order totals per customer, date and time bucket."""
    return orders.groupBy(
        "customer_id", "date", time_bucket_index("timestamp", gap).alias("slot")
    ).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        *order_totals()
    )


def sessionize(
    fragments: DataFrame,
    gap: timedelta,
    partition_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge each customer's fragments or sessions that are at most ``gap`` apart.

    Rows are never merged across ``partition_cols``. ``extra_aggs`` adds per-session aggregates.
    """
    customer_window = Window.partitionBy("customer_id", *partition_cols).orderBy(
        "first_ts"
    )
    previous_end = F.max("last_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "after_break",
            seconds_between(previous_end, "first_ts") > gap.total_seconds(),
        )
        .withColumn("session", F.count_if("after_break").over(customer_window))
        .groupBy("customer_id", *partition_cols, "session")
        .agg(*_merged_span(), *merged_totals(), *extra_aggs)
        .drop("session")
    )


def build_arrival_fragments(matched: DataFrame, gap: timedelta) -> DataFrame:
    """Compute the first and last arrival per industry (null if unmatched) and time bucket."""
    return (
        matched.select(F.explode_outer("industries").alias("industry"), "received_at")
        .groupBy("industry", time_bucket_index("received_at", gap).alias("slot"))
        .agg(
            F.min("received_at").alias("first_ts"),
            F.max("received_at").alias("last_ts"),
        )
    )


def silences(fragments: DataFrame, gap: timedelta) -> DataFrame:
    """Find each industry's intervals longer than ``gap`` with no arrivals.

    ``silent_until`` is null if the interval is still open as of the latest arrival across all
    messages.
    """
    latest_arrival = fragments.agg(F.max("last_ts")).scalar()
    industry_window = Window.partitionBy("industry").orderBy("slot")
    idle_intervals = (
        fragments.filter(F.col("industry").isNotNull())
        .groupBy("industry", "slot")
        .agg(*_merged_span())
        .select(
            "industry",
            F.col("last_ts").alias("silent_from"),
            F.lead("first_ts").over(industry_window).alias("silent_until"),
        )
    )
    idle_seconds = seconds_between(
        "silent_from", F.coalesce("silent_until", latest_arrival)
    )
    return idle_intervals.filter(idle_seconds > gap.total_seconds())


def _merged_span():
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
