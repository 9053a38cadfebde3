"""Rollups by industry and period. Means are not additive, so rollups store counts and sums.

Each operator first pre-aggregates orders to one row per industry and day or hour, so all later
steps scale with the number of periods rather than the number of orders.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import (
    DAY,
    HOUR,
    ReportWindows,
    start_of_day,
    ceil_time_bucket_index,
    placed_between,
    time_bucket_index,
    time_bucket_start,
    utc,
    utc_date,
)
from ordertide.functions.numbers import safe_ratio, sum_where
from ordertide.operators.enrichment import match_orders, explode_industries
from ordertide.operators.movers import order_by_difference, filter_reportable
from ordertide.operators.orders import deduplicate_orders
from ordertide.operators.ranking import get_top_n_per_group
from ordertide.schemas import HEADER_COLUMNS, MOVER_COLUMNS
from ordertide.sources.scratch import pin


def order_totals() -> list[Column]:
    """Return aggregate expressions for the ``order_count`` and ``amount_total`` of orders."""
    return [F.count("*").alias("order_count"), F.sum("amount").alias("amount_total")]


def merged_totals() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated ``order_count`` and ``amount_total``."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("amount_total").alias("amount_total"),
    ]


def merged_mean() -> Column:
    """Return an aggregate expression for the mean order amount of pre-aggregated rows."""
    return F.sum("amount_total") / F.sum("order_count")


def build_daily_rollup(enriched: DataFrame) -> DataFrame:
    """Compute ``order_count`` and ``amount_total`` per date and industry."""
    return filter_reportable(enriched).groupBy("date", "industry").agg(*order_totals())


def compute_baseline_from_rollup(
    rollup: DataFrame, enriched: DataFrame, windows: ReportWindows
) -> DataFrame:
    """Compute each industry's historical mean, scanning orders only for the current partial day."""
    today = windows.as_of.date()
    complete_days = rollup.filter(
        F.col("date").between(windows.history_start.date(), today - DAY)
    )
    partial_day = build_daily_rollup(
        enriched.filter(placed_between(start_of_day(today), windows.as_of))
    )
    return (
        complete_days.select(partial_day.columns)
        .union(partial_day)
        .groupBy("industry")
        .agg(
            F.sum("order_count").alias("order_count"), merged_mean().alias("amount_avg")
        )
    )


def compute_rolling_baseline(
    rollup: DataFrame, start_date: date, end_date: date, lookback_days: int = 30
) -> DataFrame:
    """Compute each date's mean and the rolling mean over it and the preceding ``lookback_days``."""
    is_current_day = F.col("age") == 0
    day_count = sum_where(is_current_day, "order_count")
    return (
        explode_rolling_window(
            rollup.filter(
                F.col("date").between(start_date - lookback_days * DAY, end_date)
            ),
            0,
            lookback_days,
        )
        .filter(F.col("date").between(start_date, end_date))
        .groupBy("date", "industry")
        .agg(
            F.sum("order_count").alias("window_count"),
            merged_mean().alias("window_avg"),
            day_count.alias("day_count"),
            safe_ratio(sum_where(is_current_day, "amount_total"), day_count).alias(
                "day_avg"
            ),
        )
    )


def explode_rolling_window(daily: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """Replicate each daily row to every date where its ``age`` is ``min_age`` to ``max_age`` days."""
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(min_age), F.lit(max_age)))
    )
    return exploded.withColumn("date", F.date_add("date", "age"))


def replay_hourly_top_movers(
    enriched: DataFrame,
    first_windows: ReportWindows,
    last_as_of: datetime,
    top_n: int = 3,
) -> DataFrame:
    """Compute top movers on each hour from ``first_windows.as_of`` to ``last_as_of`` in one scan."""
    # An order placed exactly on the hour counts in that hour's report, so it is grouped separately.
    hourly_totals = pin(
        filter_reportable(enriched)
        .filter(placed_between(first_windows.start, last_as_of))
        .groupBy(
            "industry",
            "date",
            time_bucket_index("timestamp", HOUR).alias("hour"),
            ceil_time_bucket_index("timestamp", HOUR).alias("first_report"),
        )
        .agg(*order_totals())
    )

    # A report's history is its partial day plus prior full days, shared by all reports on that date.
    report_hours = F.sequence(
        "first_report", F.col("hour") + max(first_windows.recent_hours, 23)
    )
    is_recent = F.col("report") <= F.col("hour") + first_windows.recent_hours
    is_same_date = utc_date("as_of") == F.col("date")
    recent_avg = safe_ratio(
        sum_where(is_recent, "amount_total"), sum_where(is_recent, "order_count")
    )
    report_stats = (
        hourly_totals.withColumn("report", F.explode(report_hours))
        .withColumn("as_of", time_bucket_start("report", HOUR))
        .filter(F.col("as_of").between(first_windows.as_of, utc(last_as_of)))
        .groupBy("industry", "as_of")
        .agg(
            recent_avg.alias("recent_avg"),
            sum_where(is_same_date, "order_count").alias("count_so_far"),
            sum_where(is_same_date, "amount_total").alias("total_so_far"),
        )
        .withColumn("date", utc_date("as_of"))
    )
    prior_days = explode_rolling_window(
        hourly_totals, 1, first_windows.history_days
    ).groupBy("industry", "date")
    history_avg = safe_ratio(
        F.expr("amount_total + total_so_far"), F.expr("order_count + count_so_far")
    )
    reports = (
        report_stats.join(
            prior_days.agg(*merged_totals()), ["industry", "date"], "left"
        )
        .fillna(0, ["order_count", "amount_total"])
        .withColumn("history_avg", history_avg)
        .withColumn("difference", F.abs(F.col("recent_avg") - F.col("history_avg")))
        .filter(F.col("difference").isNotNull())
    )
    return get_top_n_per_group(reports, "as_of", order_by_difference(), top_n).select(
        "as_of", *MOVER_COLUMNS
    )


def split_turnover(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute daily turnover per industry, in full and split evenly across each order's industries.

    Unmatched orders are grouped under a null industry, so ``split_total`` sums to the daily total.
    """
    orders = deduplicate_orders(
        filter_reportable(history), "customer_id", "amount", "date"
    )
    share = F.col("amount") / F.greatest(F.size("industries"), F.lit(1))
    allocated = match_orders(orders, profiles).withColumn("share", share)
    return (
        explode_industries(allocated, keep_unmatched=True)
        .groupBy("date", "industry")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("full_total"),
            F.sum("share").alias("split_total"),
        )
    )


def compute_calendar_totals(enriched: DataFrame) -> DataFrame:
    """Compute order counts, distinct customers and turnover by day, week and month.

    Rows with a null industry are grand totals, in which each order is counted once.
    """
    orders = (
        filter_reportable(enriched)
        .filter(F.col("order_id").isNotNull())
        .groupBy(*HEADER_COLUMNS, "date")
        .agg(F.collect_set("industry").alias("industries"))
    )
    daily_customer_totals = (
        orders.withColumn(
            "industry", F.explode(F.concat("industries", F.array(F.lit(None))))
        )
        .groupBy("date", "industry", "customer_id")
        .agg(*order_totals())
    )
    period_starts = F.create_map(
        *(F.lit("day"), F.col("date")),
        *(F.lit("week"), F.trunc("date", "week")),
        *(F.lit("month"), F.trunc("date", "month")),
    )
    order_count, amount_total = merged_totals()
    return (
        daily_customer_totals.select(
            "*", F.explode(period_starts).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start", "industry")
        .agg(
            order_count,
            F.count_distinct("customer_id").alias("customer_count"),
            amount_total,
        )
    )
