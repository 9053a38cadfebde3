"""Per-industry amount statistics that are robust to outliers and gradual drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.clock import ReportWindows
from ordertide.functions.numbers import ROUNDING_TOLERANCE
from ordertide.operators.movers import filter_reportable, stable_stddev_pop
from ordertide.operators.ranking import with_running_totals
from ordertide.sources.scratch import (
    IterationCheckpointer,
    keeps_only_result,
    materialize,
)

_MAX_BROADCAST_INDUSTRIES = 100_000


def compute_median_change(enriched: DataFrame, windows: ReportWindows) -> DataFrame:
    """Compare the exact historical and recent median amounts of industries with recent orders.

    Orders are pre-aggregated by amount, and the median is located with running totals over
    partitions of the distinct amounts, so no task holds all of an industry's amounts.
    """
    amount_counts = (
        filter_reportable(enriched)
        .filter(windows.in_either())
        .groupBy("industry", "amount")
        .agg(
            F.count_if(windows.in_history()).alias("history"),
            F.count_if(windows.in_recent()).alias("recent"),
        )
    )

    def median(period: str) -> Column:
        """Average the amounts that have at most half of the period's rows on either side."""
        frequency, preceding, total = (
            F.col(period + suffix) for suffix in ("", "_before", "_overall")
        )
        is_middle = (
            (frequency > 0)
            & (2 * preceding <= total)
            & (2 * (preceding + frequency) >= total)
        )
        return F.avg(F.when(is_middle, F.col("amount"))).alias(f"{period}_median")

    return (
        with_running_totals(
            amount_counts, ["industry"], ["amount"], ["history", "recent"]
        )
        .groupBy("industry")
        .agg(median("history"), median("recent"))
        .filter(F.col("recent_median").isNotNull())
        .withColumn("change", F.col("recent_median") - F.col("history_median"))
    )


@keeps_only_result
def clipped_average(
    enriched: DataFrame, windows: ReportWindows, deviations: float = 4.0
) -> DataFrame:
    """Compute each industry's historical mean after iterative sigma clipping.

    Amounts more than ``deviations`` standard deviations from the mean are dropped until no outliers
    remain. The retained amounts always form a contiguous range, so the state is one row per
    industry, and each iteration scans the distinct amounts once.
    """
    if deviations <= 1:
        raise ValueError("deviations must be above 1, or every amount could be dropped")
    history = filter_reportable(enriched).filter(windows.in_history())
    amount_counts = materialize(history.groupBy("industry", "amount").count())

    checkpointer = IterationCheckpointer("clipping")
    state = checkpointer.advance(
        history.groupBy("industry").agg(
            F.count("*").alias("start_count"),
            # Center the sum of squares on the median, which is close to the final mean. Centering
            # on 0 or the initial mean risks catastrophic cancellation in the variance.
            F.percentile_approx("amount", 0.5, 100).alias("centre"),
            F.lit(0).alias("rounds"),
            F.count("*").alias("kept_count"),
            F.avg("amount").alias("clipped_avg"),
            F.stddev_pop("amount").alias("deviation"),
            F.min("amount").alias("least"),
            F.max("amount").alias("greatest"),
        )
    )

    def is_outlier(col_name: str) -> Column:
        threshold = deviations * (1 + ROUNDING_TOLERANCE) * F.col("deviation")
        return F.abs(F.col(col_name) - F.col("clipped_avg")) > threshold

    has_variance = F.col("least") < F.col("greatest")
    has_outliers = has_variance & (is_outlier("least") | is_outlier("greatest"))
    is_inlier = F.col("amount").between(
        F.col("least"), F.col("greatest")
    ) & ~is_outlier("amount")
    offset = F.col("amount") - F.col("centre")
    mean_offset = F.sum(F.col("count") * offset) / F.sum("count")
    variance = (
        F.sum(F.col("count") * offset * offset) / F.sum("count")
        - mean_offset * mean_offset
    )
    group_cols = [
        "industry",
        "start_count",
        "centre",
        (F.col("rounds") + 1).alias("rounds"),
    ]
    agg_exprs = [
        F.sum("count").alias("kept_count"),
        (F.col("centre") + mean_offset).alias("clipped_avg"),
        F.sqrt(variance).alias("deviation"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    ]
    while num_unconverged := state.filter(has_outliers).count():
        join_hint = (
            "broadcast" if num_unconverged <= _MAX_BROADCAST_INDUSTRIES else "merge"
        )
        inliers = amount_counts.join(
            state.filter(has_outliers).hint(join_hint), "industry"
        ).filter(is_inlier)
        clipped = inliers.groupBy(*group_cols).agg(*agg_exprs)
        state = checkpointer.advance(
            state.filter(~has_outliers).unionByName(clipped).hint("rebalance")
        )
    return state.select(
        "industry", "start_count", "kept_count", "clipped_avg", "rounds"
    )


def compute_drift_alarms(
    enriched: DataFrame,
    baseline_start: date,
    monitoring_start: date,
    slack: float = 0.5,
    threshold: float = 5.0,
) -> DataFrame:
    """Detect drift in each industry's daily mean amount with a two-sided CUSUM chart.

    The baseline mean and standard deviation come from ``[baseline_start, monitoring_start)``.
    Each later date adds its z-score in excess of ``slack`` to ``rise`` or ``fall``, both floored
    at 0. ``alarm`` is set while either exceeds ``threshold``.
    """
    monitored_date = F.when(F.col("date") >= monitoring_start, F.col("date")).alias(
        "date"
    )
    period_stats = (
        filter_reportable(enriched)
        .filter(F.col("date") >= baseline_start)
        .groupBy("industry", monitored_date)
        .agg(
            F.count("*").alias("rows"),
            F.avg("amount").alias("mean"),
            stable_stddev_pop("amount").alias("deviation"),
        )
    )
    # Window partitions stay small: each industry now has one row per date.
    industry_window = Window.partitionBy("industry")
    baseline_mean, baseline_stddev = (
        F.max(F.when(F.col("date").isNull(), F.col(stat_col))).over(industry_window)
        for stat_col in ("mean", "deviation")
    )
    z_score = F.try_divide(
        (F.col("mean") - baseline_mean) * F.sqrt("rows"), baseline_stddev
    )
    scores = period_stats.select("industry", "date", z_score.alias("z")).dropna()

    def cusum(sign: int) -> Column:
        """Compute the zero-floored cumulative sum as the running sum minus its running minimum."""
        running_sum = F.sum(sign * F.col("z") - slack).over(
            industry_window.orderBy("date")
        )
        return running_sum - F.least(
            F.min(running_sum).over(industry_window.orderBy("date")), F.lit(0.0)
        )

    cusum_stats = scores.withColumns({"rise": cusum(1), "fall": cusum(-1)})
    return cusum_stats.withColumn("alarm", F.greatest("rise", "fall") > threshold)
