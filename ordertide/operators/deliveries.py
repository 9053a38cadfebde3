"""Change tracking across deliveries, which are full snapshots of the customer file.

Window partitions here hold one customer's versions, so they have at most one row per delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.customers import (
    build_customer_profiles,
    build_industry_bridge,
    parse_industries,
    collect_sorted_industries,
)
from ordertide.operators.joins import lookup
from ordertide.operators.ranking import neighbours


def build_delivery_calendar(deliveries: DataFrame) -> DataFrame:
    """Return one row per ``delivered_at``, with the adjacent times ``previous_at`` and ``next_at``."""
    delivery_times = neighbours(deliveries.select("delivered_at").distinct())
    return delivery_times.select("current.*", "previous.*", "next.*").toDF(
        "delivered_at", "previous_at", "next_at"
    )


def get_latest_delivery(deliveries: DataFrame) -> DataFrame:
    """Return the rows of the latest delivery."""
    max_delivered_at = deliveries.agg(F.max("delivered_at")).scalar()
    return deliveries.filter(F.col("delivered_at") == max_delivered_at)


def delivery_as_of_arrival(delivery_micros: Sequence[int]) -> Column:
    """Return the latest of ``delivery_micros`` at or before ``received_at``, as a timestamp."""
    prior_micros = F.filter(
        _bigint_array_literal(delivery_micros),
        lambda micros: micros <= F.unix_micros("received_at"),
    )
    return F.timestamp_micros(F.array_max(prior_micros))


def deliveries_after_arrival(delivery_micros: Sequence[int], until: Column) -> Column:
    """Return the delivery timestamps after ``received_at`` and at or before ``until``."""
    timestamps = F.transform(
        _bigint_array_literal(delivery_micros),
        lambda micros: F.timestamp_micros(micros),
    )
    return F.filter(timestamps, lambda ts: (ts > F.col("received_at")) & (ts <= until))


def diff_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the customers ``added``, ``removed`` or ``changed`` in each delivery after the first."""
    versions = build_customer_profiles(deliveries, ["delivered_at"]).join(
        build_delivery_calendar(deliveries), "delivered_at"
    )
    window = Window.partitionBy("customer_id").orderBy("delivered_at")
    profile = F.struct("company_name", "industries")
    in_previous = F.lag("delivered_at").over(window) == F.col("previous_at")
    is_retained = F.lead("delivered_at").over(window).eqNullSafe(F.col("next_at"))
    transitions = versions.withColumns(
        {
            "old": F.when(in_previous, F.lag(profile).over(window)),
            "new": profile,
            "stays": is_retained,
        }
    )

    def build_event(time_col: str, old: Column, new: Column) -> Column:
        return F.struct(
            F.col(time_col).alias("delivered_at"), old.alias("old"), new.alias("new")
        )

    upsert_event = build_event("delivered_at", F.col("old"), F.col("new"))
    delete_event = build_event("next_at", F.col("new"), F.lit(None))
    events = F.array(
        F.when(F.col("previous_at").isNotNull(), upsert_event),
        F.when(~F.col("stays"), delete_event),
    )
    old_industries, new_industries = (
        F.coalesce(f"{side}.industries", F.array()) for side in ("old", "new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    same_name = F.col("old.company_name").eqNullSafe(F.col("new.company_name"))
    return (
        transitions.select("customer_id", F.inline(events))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "delivered_at",
            "customer_id",
            change_type.alias("change"),
            F.array_except(new_industries, old_industries).alias("gained"),
            F.array_except(old_industries, new_industries).alias("lost"),
            ((change_type == "changed") & ~same_name).alias("renamed"),
        )
    )


def build_industry_intervals(deliveries: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per run of consecutive deliveries with a customer-industry pair.

    ``valid_to`` is the first delivery after the run, or null if the interval is still open.
    """
    key_cols = ["customer_id", "industry"]
    window = Window.partitionBy(*key_cols).orderBy("delivered_at")
    is_consecutive = F.lag("next_at").over(window).eqNullSafe(F.col("delivered_at"))
    return (
        build_industry_bridge(deliveries, ["delivered_at"])
        .join(build_delivery_calendar(deliveries), "delivered_at")
        .withColumn("started", F.when(~is_consecutive, F.col("delivered_at")))
        .withColumn("valid_from", F.max("started").over(window))
        .groupBy(*key_cols, "valid_from")
        .agg(F.max_by("next_at", "delivered_at").alias("valid_to"))
    )


def enrich_as_of_order(
    orders: DataFrame, initial_snapshot: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join each order to its customer's industries as of its ``timestamp``, one row per industry.

    ``valid_from`` and ``valid_to`` are as in ``build_industry_intervals``, except that ``valid_from``
    is null for intervals starting in ``initial_snapshot``, which applies until the first delivery.
    An order without a timestamp or an industry keeps one row. Each customer's intervals are
    collected into one array to avoid fan-out in the join.
    """
    sentinel_start = F.timestamp_micros(F.lit(-(2**62)))
    intervals = build_industry_intervals(
        deliveries.unionByName(
            initial_snapshot.withColumn("delivered_at", sentinel_start)
        )
    )
    interval_struct = F.struct(
        "industry",
        F.nullif("valid_from", sentinel_start).alias("valid_from"),
        "valid_to",
    )
    customer_intervals = intervals.groupBy("customer_id").agg(
        F.collect_list(interval_struct).alias("intervals")
    )
    order_time = F.col("timestamp")

    def is_effective(interval: Column) -> Column:
        return (order_time >= F.coalesce(interval.valid_from, sentinel_start)) & (
            interval.valid_to.isNull() | (order_time < interval.valid_to)
        )

    joined = lookup(orders, customer_intervals, "customer_id", "left")
    return joined.select(
        *orders.columns, F.inline_outer(F.filter("intervals", is_effective))
    )


def check_delivery_health(
    deliveries: DataFrame, shrink_threshold_percent: int = 90
) -> DataFrame:
    """Report duplicates, conflicts, missing industries and customer count drops per delivery."""
    has_id = F.col("customer_id").isNotNull()
    per_customer = (
        deliveries.groupBy(
            "delivered_at", "customer_id", "company_name", "specialized_industries"
        )
        .count()
        .groupBy("delivered_at", "customer_id")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("variants"),
            F.count_if(F.size(parse_industries()) > 0).alias("with_industry"),
        )
    )
    metrics = per_customer.groupBy("delivered_at").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(has_id, 0).otherwise(F.col("rows"))).alias("null_id_rows"),
        F.sum(F.col("rows") - F.col("variants")).alias("repeated_rows"),
        F.count("customer_id").alias("customers"),
        F.count_if(has_id & (F.col("variants") > 1)).alias("conflicting_customers"),
        F.count_if(has_id & (F.col("with_industry") == 0)).alias(
            "customers_without_industry"
        ),
    )
    has_shrunk = (
        F.col("current.customers") * 100
        < F.col("previous.customers") * shrink_threshold_percent
    )
    return neighbours(metrics).select(
        "current.*", F.coalesce(has_shrunk, F.lit(False)).alias("shrunk")
    )


def merge_latest_versions(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge delivery rows into each customer's latest version, ``first_seen`` and ``last_seen``.

    The merge is idempotent and independent of row order, and a delivery may be split across
    several batches.
    """
    updates = deliveries.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "company_name",
        parse_industries().alias("industries"),
        F.col("delivered_at").alias("first_seen"),
        F.col("delivered_at").alias("last_seen"),
    )
    first_seen = F.min("first_seen").alias("first_seen")
    latest = F.max(F.struct("last_seen", "company_name", "industries")).alias("latest")
    return (
        existing.unionByName(updates)
        .withColumn("industry", F.explode_outer("industries"))
        .groupBy("customer_id", "last_seen")
        .agg(
            F.max("company_name").alias("company_name"),
            collect_sorted_industries(),
            first_seen,
        )
        .groupBy("customer_id")
        .agg(latest, first_seen)
        .select("customer_id", "first_seen", "latest.*")
    )


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<bigint>")
