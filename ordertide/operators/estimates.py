"""Approximate aggregations from sketches and samples, each with a stated error."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.clock import ReportWindows
from ordertide.functions.draws import random_exponential
from ordertide.operators.movers import amount_if, filter_reportable
from ordertide.operators.ranking import get_top_n_per_group
from ordertide.operators.rollups import explode_rolling_window

DEFAULT_PERCENTILES = (5, 25, 50, 75, 95, 99)


def build_customer_sketches(enriched: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the active customers per date and industry.

    At the default precision a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), precision)
    dated_orders = enriched.filter(F.col("date").isNotNull())
    return dated_orders.groupBy("date", "industry").agg(sketch.alias("sketch"))


def estimate_active_customers(
    sketches: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Estimate daily and rolling distinct customer counts for each date with a sketch.

    The rolling window covers the date itself and the preceding ``lookback_days``.
    """
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        explode_rolling_window(sketches, 0, lookback_days)
        .groupBy("date", "industry")
        .agg(
            F.max(daily_estimate).alias("day_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("window_customers"),
        )
        .filter(F.col("day_customers").isNotNull())
    )


def estimate_amount_quantiles(
    enriched: DataFrame,
    windows: ReportWindows,
    percentiles: tuple[int, ...] = DEFAULT_PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate amount percentiles per industry and period, with rank error at most 1/accuracy."""
    amounts = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    amount_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    return (
        _explode_periods(enriched, windows)
        .groupBy("industry", "period")
        .agg(F.count("*").alias("row_count"), amounts.alias("amounts"))
        .select("*", F.explode(amount_by_percentile).alias("percent", "amount"))
        .select("industry", "period", "percent", "row_count", "amount")
    )


def estimate_change_from_sample(
    enriched: DataFrame, windows: ReportWindows, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each industry's change in mean amount from up to ``size`` sampled rows per period.

    Sampling is uniform: each row gets an exponential random key, and the ``size`` smallest keys in
    each stratum are selected. Rows have no unique id, so keys for the m rows with the same amount
    are generated as order statistics, the j-th exceeding the previous one by Exp(1)/(m-j+1). This
    gives the same distribution and does not depend on row order. Only groups whose minimum key is
    among the ``size`` smallest need to be expanded.
    """
    amount_groups = (
        _explode_periods(enriched, windows)
        .groupBy("industry", "period", "amount")
        .count()
        .select(F.struct("industry", "period").alias("stratum"), "amount", "count")
    )
    key_increment = random_exponential(seed, "race", "stratum", "amount", "member") / (
        F.col("count") - F.col("member") + 1
    )
    min_keys = amount_groups.withColumn("member", F.lit(1).cast("bigint")).withColumn(
        "finish", key_increment
    )
    group_window = Window.partitionBy("stratum", "amount").orderBy("member")
    candidates = (
        get_top_n_per_group(min_keys, "stratum", ["finish", "amount"], size)
        .withColumn(
            "member", F.explode(F.sequence(F.lit(1), F.least("count", F.lit(size))))
        )
        .withColumn("finish", F.sum(key_increment).over(group_window))
    )
    history_amount, recent_amount = (
        amount_if(F.col("stratum.period") == period) for period in ("history", "recent")
    )
    return (
        get_top_n_per_group(candidates, "stratum", ["finish", "amount"], size)
        .groupBy("stratum.industry")
        .agg(
            F.count(history_amount).alias("history_sampled"),
            F.count(recent_amount).alias("recent_sampled"),
            F.avg(history_amount).alias("history_avg"),
            F.avg(recent_amount).alias("recent_avg"),
            F.abs(F.avg(recent_amount) - F.avg(history_amount)).alias("difference"),
        )
        .filter("recent_sampled > 0")
    )


def merge_frequent_customers(
    summary: DataFrame, orders: DataFrame, max_counters: int
) -> DataFrame:
    """Merge orders into a Misra-Gries summary: one row with ``total_orders`` and ``counters``.

    After any number of merges, a counter underestimates the customer's true count by at most
    ``total_orders / (max_counters + 1)`` (Agarwal et al., "Mergeable Summaries", 2012).
    """
    counts = (
        summary.select(F.inline("counters"))
        .unionByName(orders.select("customer_id", F.lit(1).alias("orders")))
        .groupBy("customer_id")
        .agg(F.sum("orders").alias("orders"))
    )
    top_customers = (
        counts.orderBy(F.desc("orders"), "customer_id")
        .limit(max_counters + 1)
        .agg(F.collect_list(F.struct("customer_id", "orders")).alias("leaders"))
        .withColumn("full", F.size("leaders") > max_counters)
        .withColumn(
            "cut", F.when(F.col("full"), F.array_min("leaders.orders")).otherwise(0)
        )
    )
    decremented = F.transform(
        "leaders", lambda c: c.withField("orders", c.orders - F.col("cut"))
    )
    subtotals = summary.select("total_orders").union(orders.agg(F.count("*")))
    total = subtotals.agg(F.sum("total_orders"))
    return top_customers.select(
        total.scalar().alias("total_orders"),
        F.filter(decremented, lambda counter: counter.orders > 0).alias("counters"),
    )


def get_frequent_customers(summary: DataFrame, min_share: float) -> DataFrame:
    """Return customers whose counter, a lower bound, is at least ``min_share`` of all orders."""
    return (
        summary.select("total_orders", F.inline("counters"))
        .filter(F.col("orders") >= F.col("total_orders") * min_share)
        .select("customer_id", F.col("orders").alias("order_estimate"), "total_orders")
    )


def _explode_periods(enriched: DataFrame, windows: ReportWindows) -> DataFrame:
    """Emit each reportable row once for each ``period`` that it falls into."""
    periods = F.array(
        F.when(windows.in_history(), "history"), F.when(windows.in_recent(), "recent")
    )
    return (
        filter_reportable(enriched)
        .filter(windows.in_either())
        .select("industry", "amount", F.explode(periods).alias("period"))
        .filter(F.col("period").isNotNull())
    )
