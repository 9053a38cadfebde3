"""Data quality checks on stored orders, for issues that distort reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    seconds_between,
    time_bucket_index,
)
from ordertide.functions.numbers import is_finite, safe_ratio, amounts_match
from ordertide.operators.joins import lookup
from ordertide.operators.orders import (
    basket_product_ids,
    deduplicate_orders,
    lines_total,
    get_paid_orders,
)
from ordertide.operators.ranking import with_previous_row, with_running_totals
from ordertide.sources.scratch import keeps_only_result, materialize
from ordertide.operators.rollups import order_totals


def audit_amounts(history: DataFrame) -> DataFrame:
    """Return orders whose amount does not match their line total or cannot be reconciled."""
    has_incomplete_line = F.exists(
        "order_lines", lambda line: line.volume.isNull() | ~is_finite(line.price)
    )
    line_issue = F.when(_has_no_lines(), "no_lines").when(
        has_incomplete_line, "incomplete_line"
    )
    finding = line_issue.when(~is_finite("amount"), "no_amount").when(
        ~amounts_match("amount", lines_total()), "mismatch"
    )
    audited = history.withColumns(
        {"finding": finding, "line_total": F.when(line_issue.isNull(), lines_total())}
    )
    flagged = audited.filter(F.col("finding").isNotNull())
    return deduplicate_orders(flagged, "finding", "amount", "line_total")


@keeps_only_result
def validate_orders(
    history: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders that fail schema or referential integrity checks, with all ``broken_rules``."""
    row_rules = {
        "no_customer": F.col("customer_id").isNull(),
        "no_timestamp": F.col("timestamp").isNull(),
        "bad_amount": ~is_finite("amount") | (F.col("amount") < 0),
        "no_lines": _has_no_lines(),
        "incomplete_line": F.exists(
            "order_lines",
            lambda line: line.product_id.isNull()
            | line.volume.isNull()
            | line.price.isNull(),
        ),
    }
    checks = {rule: F.bool_or(failed) for rule, failed in row_rules.items()}
    checks["repeated"] = F.count("*") > 1
    failed_rules = F.array_compact(
        F.array(*(F.when(failed, rule) for rule, failed in checks.items()))
    )
    orders = history.groupBy(
        "order_id", "customer_id", basket_product_ids().alias("basket")
    )
    orders = materialize(orders.agg(failed_rules.alias("rules")))
    schema_violations = orders.select("order_id", F.explode("rules").alias("rule"))

    def check_foreign_key(
        entity: str, foreign_key: Column, dimension: DataFrame
    ) -> DataFrame:
        join_key = f"{entity}_id"
        references = orders.select("order_id", foreign_key.alias(join_key)).dropna()
        unmatched = lookup(
            references, dimension.select(join_key).distinct(), join_key, "left_anti"
        )
        return unmatched.select("order_id", F.lit(f"unknown_{entity}").alias("rule"))

    return (
        schema_violations.union(
            check_foreign_key("customer", F.col("customer_id"), customers)
        )
        .union(check_foreign_key("product", F.explode("basket"), products))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("rule")).alias("broken_rules"))
    )


def find_suspected_duplicates(
    history: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return orders placed at most ``max_gap`` after another with the same customer and amount.

    Uses a distributed global sort to avoid skew when many orders share a customer and amount.
    """
    orders = get_paid_orders(history).select(
        "customer_id", "amount", "timestamp", "order_id"
    )
    previous = F.col("previous")
    matches_previous = (previous.customer_id == F.col("customer_id")) & (
        previous.amount == F.col("amount")
    )
    gap = seconds_between(previous.timestamp, "timestamp")
    return (
        with_previous_row(orders)
        .filter(matches_previous & (gap <= max_gap.total_seconds()))
        .select(
            "order_id",
            previous.order_id.alias("previous_order_id"),
            "customer_id",
            "amount",
            gap.alias("gap_seconds"),
        )
    )


def find_outlier_orders(
    history: DataFrame,
    lookback: timedelta = 720 * HOUR,
    factor: float = 5.0,
    min_past_orders: int = 5,
) -> DataFrame:
    """Return orders above ``factor`` times the customer's mean over the preceding ``lookback``.

    A sliding window per customer would put all of the largest customer's orders in one task.
    Instead, time is split into buckets of length ``lookback``. An order's lookback window then spans
    a prefix of its own bucket and a suffix of the previous one. Both are running totals, which can
    be computed across partitions.
    """
    orders = get_paid_orders(history)
    is_current = F.col("age") == 0
    is_carried_over = F.col("age") == 1
    metric_cols = {
        f"{prefix}_{metric}": F.when(condition, F.col(metric))
        for prefix, condition in (("own", is_current), ("carried", is_carried_over))
        for metric in ("order_count", "amount_total")
    }
    timestamp_totals = (
        orders.groupBy("customer_id", "timestamp")
        .agg(*order_totals(), F.max("amount").alias("largest"))
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("block", time_bucket_index("timestamp", lookback) + F.col("age"))
        .withColumn(
            "into_block", F.pmod(F.unix_micros("timestamp"), to_micros(lookback))
        )
        .withColumns(metric_cols)
        .drop("order_count", "amount_total")
    )
    past_count, past_total = (
        F.col(f"own_{metric}_before") + F.col(f"carried_{metric}_after")
        for metric in ("order_count", "amount_total")
    )
    flagged = (
        with_running_totals(
            timestamp_totals,
            ["customer_id", "block"],
            ["into_block", "age"],
            [*metric_cols],
        )
        .withColumns(
            {"past_count": past_count, "past_avg": safe_ratio(past_total, past_count)}
        )
        .filter(
            is_current
            & (past_count >= min_past_orders)
            & (F.col("largest") > factor * F.col("past_avg"))
        )
        .select("customer_id", "timestamp", "past_count", "past_avg")
    )
    return (
        lookup(orders, flagged, ["customer_id", "timestamp"])
        .filter(F.col("amount") > factor * F.col("past_avg"))
        .select(
            "order_id", "customer_id", "timestamp", "amount", "past_count", "past_avg"
        )
    )


def _has_no_lines() -> Column:
    return F.col("order_lines").isNull() | (F.size("order_lines") == 0)
