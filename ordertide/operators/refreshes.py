"""Point-in-time metrics at regular refresh times (ticks), using only the data available then."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import (
    to_micros,
    ceil_time_bucket_index,
    time_bucket_index,
    time_bucket_start,
)
from ordertide.operators.rollups import merged_mean, merged_totals, order_totals

_BLOCK_BITS = 5


def build_tick_spans(
    enriched: DataFrame, interval: timedelta, window_length: timedelta
) -> DataFrame:
    """Aggregate orders by industry and the ``first`` and ``last`` tick that include them.

    An order is included once it has been placed and received, until it is older than
    ``window_length``. An order with a null ``received_at`` is treated as always available.
    """
    first_tick = F.greatest(
        ceil_time_bucket_index("received_at", interval),
        ceil_time_bucket_index("timestamp", interval),
    )
    last_tick = time_bucket_index(
        F.timestamp_micros(F.unix_micros("timestamp") + to_micros(window_length)),
        interval,
    )
    spans = enriched.groupBy(
        "industry", first_tick.alias("first"), last_tick.alias("last")
    )
    return spans.agg(*order_totals()).filter(F.col("first") <= F.col("last"))


def compute_means_per_tick(
    spans: DataFrame, first_tick: int, last_tick: int
) -> DataFrame:
    """Compute each industry's ``amount_avg`` at every tick from ``first_tick`` to ``last_tick``.

    A span may cover hundreds of ticks, so spans are first split into blocks, where most cover the
    same range and can be pre-aggregated. Unlike a running total, this never subtracts, so a very
    large amount cannot cause precision loss in the means after it leaves the window.
    """
    start = F.greatest("first", F.lit(first_tick))
    end = F.least("last", F.lit(last_tick))
    blocks = F.sequence(
        F.shiftright(start, _BLOCK_BITS), F.shiftright(end, _BLOCK_BITS)
    )
    block_start = F.shiftleft("block", _BLOCK_BITS)
    tick_bounds = F.greatest(start, block_start).alias("first"), F.least(
        end, block_start + 2**_BLOCK_BITS - 1
    ).alias("last")
    return (
        spans.filter(start <= end)
        .withColumn("block", F.explode(blocks))
        .groupBy("industry", *tick_bounds)
        .agg(*merged_totals())
        .withColumn("tick", F.explode(F.sequence("first", "last")))
        .groupBy("tick", "industry")
        .agg(merged_mean().alias("amount_avg"))
    )


def compute_rank_changes(reports: DataFrame, interval: timedelta) -> DataFrame:
    """Return rank changes between reports one ``interval`` apart, treating missing ones as empty."""
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    is_current = F.col("age") == 0
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "rose")
        .when(rank > previous_rank, "fell")
    )
    refreshed_at = time_bucket_start(
        time_bucket_index("as_of", interval) + F.col("age"), interval
    )
    return (
        reports.filter(rank.isNotNull())
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(refreshed_at.alias("refreshed_at"), "industry")
        .agg(
            F.max(F.when(~is_current, rank)).alias("previous_rank"),
            F.max(F.when(is_current, rank)).alias("rank"),
            F.max(F.when(is_current, F.col("difference"))).alias("difference"),
        )
        .withColumn("movement", movement)
        .filter(F.col("movement").isNotNull())
    )
