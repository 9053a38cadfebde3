"""Customer overlap, concentration and retention metrics by industry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.clock import ReportWindows
from ordertide.functions.numbers import ROUNDING_TOLERANCE, is_finite
from ordertide.operators.joins import lookup, repartition_for_fanout
from ordertide.operators.movers import filter_reportable
from ordertide.operators.orders import deduplicate_orders
from ordertide.operators.ranking import with_running_totals


def compute_industry_overlap(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute shared customers, shared turnover and Jaccard similarity for overlapping industries.

    Customers with the same set of industries are aggregated before pairs are generated, and only
    pairs that share a customer are generated.
    """
    customer_turnover = (
        deduplicate_orders(history.filter(is_finite("amount")), "customer_id", "amount")
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("turnover"))
    )
    industry_sets = (
        profiles.filter(F.size("industries") > 1)
        .join(customer_turnover, "customer_id", "left")
        .groupBy("industries")
        .agg(F.count("*").alias("customers"), F.sum("turnover").alias("turnover"))
    )
    remaining_industries = F.slice(
        "industries", F.col("place") + 2, F.size("industries")
    )
    pairs = (
        repartition_for_fanout(
            industry_sets.select(
                "*", F.posexplode("industries").alias("place", "industry_a")
            )
        )
        .withColumn("industry_b", F.explode(remaining_industries))
        .groupBy("industry_a", "industry_b")
        .agg(
            F.sum("customers").alias("shared_customers"),
            F.coalesce(F.sum("turnover"), F.lit(0.0)).alias("shared_turnover"),
        )
    )
    industry_sizes = (
        profiles.select(F.explode("industries").alias("industry"))
        .groupBy("industry")
        .count()
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            industry_sizes.toDF(f"industry_{side}", f"size_{side}"),
            f"industry_{side}",
        )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_customers")
    jaccard = (F.col("shared_customers") / union_size).alias("jaccard")
    return pairs.select(
        "industry_a", "industry_b", "shared_customers", jaccard, "shared_turnover"
    )


def compute_customer_concentration(
    enriched: DataFrame, windows: ReportWindows, percent: int = 80
) -> DataFrame:
    """Measure how concentrated each industry's historical turnover is in its largest customers.

    Returns the largest share, the Herfindahl index (``squared_shares``) and the minimum number of
    customers that account for ``percent`` of turnover. Only positive amounts are included.
    """
    customer_turnover = (
        filter_reportable(enriched)
        .filter(windows.in_history() & (F.col("amount") > 0))
        .groupBy("industry", "customer_id")
        .agg(F.sum("amount").alias("turnover"))
    )
    order_by = [F.desc("turnover"), "customer_id"]
    share = F.col("turnover") / F.col("turnover_overall")
    within_cutoff = (
        F.col("turnover_before") / F.col("turnover_overall")
        < percent / 100 - ROUNDING_TOLERANCE
    )
    return (
        with_running_totals(customer_turnover, ["industry"], order_by, ["turnover"])
        .groupBy("industry")
        .agg(
            F.count("*").alias("customer_count"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("squared_shares"),
            F.count_if(within_cutoff).alias(f"customers_for_{percent}"),
        )
    )


def compute_weekly_customer_flow(enriched: DataFrame) -> DataFrame:
    """Count active, new, retained, reactivated and churned customers per industry and week."""
    activity = (
        enriched.filter(F.col("timestamp").isNotNull())
        .select("industry", "customer_id", F.trunc("date", "week").alias("week_start"))
        .distinct()
    )
    # In both windows, each partition holds at most one row per week.
    customer_window = Window.partitionBy("industry", "customer_id").orderBy(
        "week_start"
    )
    industry_window = Window.partitionBy("industry").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(customer_window))
    weekly_counts = (
        activity.withColumn("pause", gap_days)
        .groupBy("industry", "week_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("pause").isNull()).alias("first_time"),
            F.count_if(F.col("pause") == 7).alias("retained"),
            F.count_if(F.col("pause") > 7).alias("returned"),
        )
    )
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(industry_window)) == 7
    )
    previous_active = F.when(
        is_consecutive, F.lag("active").over(industry_window)
    ).otherwise(0)
    return weekly_counts.withColumn("lost", previous_active - F.col("retained"))
