"""The main report: compare each industry's recent orders with its historical baseline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import WEEK, ReportWindows, placed_between
from ordertide.functions.numbers import (
    round_for_ranking,
    is_finite,
    safe_ratio,
    sum_where,
)
from ordertide.operators.ranking import get_top_n_per_group
from ordertide.schemas import MOVER_COLUMNS
from ordertide.sources.scratch import pin


def filter_reportable(enriched: DataFrame) -> DataFrame:
    """Keep the rows used in reports: those with a finite amount and a non-null timestamp."""
    return enriched.filter(is_finite("amount") & F.col("timestamp").isNotNull())


def amount_if(condition: Column) -> Column:
    """Return ``amount`` if ``condition`` holds, else null, to aggregate several periods in one scan."""
    return F.when(condition, F.col("amount"))


def compute_average_between(
    enriched: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute each industry's order count and mean amount from ``start`` to ``end``, inclusive."""
    return (
        filter_reportable(enriched)
        .filter(placed_between(start, end))
        .groupBy("industry")
        .agg(F.count("*").alias("order_count"), F.avg("amount").alias("amount_avg"))
    )


def compute_history_average(enriched: DataFrame, windows: ReportWindows) -> DataFrame:
    return compute_average_between(enriched, windows.history_start, windows.as_of)


def compute_recent_average(enriched: DataFrame, windows: ReportWindows) -> DataFrame:
    return compute_average_between(enriched, windows.recent_start, windows.as_of)


def compute_mean_change(enriched: DataFrame, windows: ReportWindows) -> DataFrame:
    """Compare recent and historical mean amounts, including industries with no recent orders."""
    history_amount = amount_if(windows.in_history())
    recent_amount = amount_if(windows.in_recent())
    change = F.col("recent_avg") - F.col("history_avg")
    return (
        _group_by_industry(enriched, windows)
        .agg(
            F.count(history_amount).alias("history_count"),
            F.avg(history_amount).alias("history_avg"),
            F.count(recent_amount).alias("recent_count"),
            F.avg(recent_amount).alias("recent_avg"),
        )
        .withColumns(
            {
                "change": change,
                "difference": F.abs(change),
                "relative_change": safe_ratio(change, "history_avg"),
            }
        )
    )


def order_by_difference() -> list[Column]:
    """Return the sort order for all industry rankings: difference descending, then name."""
    return [round_for_ranking("difference").desc(), F.col("industry")]


def get_top_changes(changes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` industries with the largest non-null ``difference``."""
    return (
        changes.filter(F.col("difference").isNotNull())
        .orderBy(*order_by_difference())
        .limit(top_n)
    )


def get_top_movers(
    enriched: DataFrame, windows: ReportWindows, top_n: int = 3
) -> DataFrame:
    """Return the industries whose recent mean amount differs most from their historical mean."""
    return get_top_changes(compute_mean_change(enriched, windows), top_n).select(
        *MOVER_COLUMNS
    )


def build_industry_overview(
    enriched: DataFrame, windows: ReportWindows, top_n: int = 3
) -> DataFrame:
    """Return each industry's order counts by source and ``difference``, ranking the top movers."""
    is_live = F.col("message_id").isNotNull()
    history_amount = amount_if(windows.in_history())
    recent_amount = amount_if(windows.in_recent())
    overview = enriched.groupBy("industry").agg(
        F.count_if(~is_live).alias("file_orders"),
        F.count_if(is_live).alias("live_orders"),
        F.abs(F.avg(recent_amount) - F.avg(history_amount)).alias("difference"),
    )
    top_industries = [
        row.industry for row in get_top_movers(enriched, windows, top_n).collect()
    ]
    position = F.array_position(
        F.lit(top_industries).cast("array<string>"), F.col("industry")
    )
    return overview.withColumn("rank", F.nullif(position, F.lit(0)).cast("int"))


def compare_to_baseline(recent: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare recent and baseline ``amount_avg`` for the industries present in both."""
    history_means = baseline.select(
        "industry", F.col("amount_avg").alias("history_avg")
    )
    recent_means = recent.withColumnRenamed("amount_avg", "recent_avg").drop(
        "order_count"
    )
    difference = F.abs(F.col("recent_avg") - F.col("history_avg"))
    return history_means.join(recent_means, "industry").withColumn(
        "difference", difference
    )


def get_turnover_movers(
    enriched: DataFrame, windows: ReportWindows, top_n: int = 3
) -> DataFrame:
    """Return the industries whose recent turnover differs most from their per-period average."""
    baseline_turnover = F.sum(amount_if(windows.in_history())) / windows.history_length
    totals = _group_by_industry(enriched, windows).agg(
        baseline_turnover.alias("daily_avg"),
        F.sum(amount_if(windows.in_recent())).alias("recent_total"),
    )
    difference = F.abs(F.col("recent_total") - F.col("daily_avg"))
    return get_top_changes(totals.withColumn("difference", difference), top_n)


def compute_change_significance(
    enriched: DataFrame, windows: ReportWindows, critical_z: float = 3.0
) -> DataFrame:
    """Compute each industry's z-score: its change in standard errors of the recent mean."""
    history_amount = amount_if(windows.in_history())
    recent_amount = amount_if(windows.in_recent())
    scaled_change = (F.avg(recent_amount) - F.avg(history_amount)) * F.sqrt(
        F.count(recent_amount)
    )
    is_significant = F.coalesce(F.abs("z_score") >= critical_z, F.lit(False))
    return (
        _group_by_industry(enriched, windows)
        .agg(
            F.count(recent_amount).alias("recent_count"),
            stable_stddev_pop(history_amount).alias("history_stddev"),
            safe_ratio(scaled_change, stable_stddev_pop(history_amount)).alias(
                "z_score"
            ),
        )
        .filter("recent_count > 0")
        .withColumn("significant", is_significant)
    )


def stable_stddev_pop(column: Column | str) -> Column:
    """Aggregate to the population standard deviation, which is exactly 0 if all values are equal."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.stddev_pop(column))


def compute_same_weekday_change(
    enriched: DataFrame, windows: ReportWindows, num_weeks: int = 4
) -> DataFrame:
    """Compare recent turnover with the same period's mean over the previous ``num_weeks`` weeks."""
    recent_period, *prior_periods = (
        placed_between(
            windows.recent_start - weeks_ago * WEEK, windows.as_of - weeks_ago * WEEK
        )
        for weeks_ago in range(num_weeks + 1)
    )
    in_any_period = recent_period
    for period in prior_periods:
        in_any_period |= period
    baseline_turnover = (
        sum(sum_where(period, "amount") for period in prior_periods) / num_weeks
    )
    return (
        filter_reportable(enriched)
        .filter(in_any_period)
        .groupBy("industry")
        .agg(
            sum_where(recent_period, "amount").alias("recent_total"),
            baseline_turnover.alias("usual_total"),
        )
        .withColumn("ratio", safe_ratio("recent_total", "usual_total"))
    )


def compute_customer_contributions(
    enriched: DataFrame,
    windows: ReportWindows,
    num_industries: int = 3,
    num_customers: int = 10,
) -> DataFrame:
    """Return the customers that contribute most to the change in each top-moving industry.

    A customer's ``contribution`` is its portion of the industry's recent mean minus its portion of
    the historical mean, so the contributions of all customers sum to the change.
    """
    aggregations = {}
    for period, in_period in (
        ("history", windows.in_history()),
        ("recent", windows.in_recent()),
    ):
        aggregations[f"{period}_count"] = F.count_if(in_period)
        aggregations[f"{period}_total"] = sum_where(in_period, "amount")
    customer_totals = pin(
        _group_by_industry(enriched, windows, "customer_id").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )

    history_avg, recent_avg = (
        safe_ratio(F.sum(f"{period}_total"), F.sum(f"{period}_count"))
        for period in ("history", "recent")
    )
    changes = customer_totals.groupBy("industry").agg(
        F.sum("history_count").alias("history_rows"),
        F.sum("recent_count").alias("recent_rows"),
        F.abs(recent_avg - history_avg).alias("difference"),
    )
    contribution = safe_ratio("recent_total", "recent_rows") - safe_ratio(
        "history_total", "history_rows"
    )
    contributions = customer_totals.join(
        F.broadcast(get_top_changes(changes, num_industries)), "industry"
    ).select(
        "industry",
        "customer_id",
        "history_count",
        "recent_count",
        contribution.alias("contribution"),
    )
    order_by = [round_for_ranking(F.abs("contribution")).desc(), "customer_id"]
    return get_top_n_per_group(contributions, "industry", order_by, num_customers).drop(
        "rank"
    )


def _group_by_industry(enriched: DataFrame, windows: ReportWindows, *extra_keys: str):
    return (
        filter_reportable(enriched)
        .filter(windows.in_either())
        .groupBy("industry", *extra_keys)
    )
