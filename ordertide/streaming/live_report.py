"""Near-real-time report of the top movers."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide import schemas
from ordertide.functions.clock import (
    MINUTE,
    ReportWindows,
    ceil_time_bucket_index,
    now,
    time_bucket_index,
    time_bucket_start,
)
from ordertide.jobs.reporting import read_latest_baseline
from ordertide.operators.decoding import decode_valid_orders
from ordertide.operators.enrichment import explode_industries
from ordertide.operators.movers import compare_to_baseline, get_top_changes
from ordertide.operators.rollups import merged_mean, order_totals
from ordertide.sources.database import Target, open_snapshot_target
from ordertide.sources.tables import DatedTable
from ordertide.streaming.profiles import CustomerLookup, as_customer_lookup
from ordertide.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    for_each_batch,
    force_empty_batches,
)

LIVE_REPORT_SCHEMA = f"{schemas.MOVER}, as_of timestamp"

_TOTALS_SCHEMA = "industry string, order_count bigint, amount_total double"


def start_live_report(
    messages: DataFrame,
    customers: CustomerLookup | DataFrame,
    baselines: Target,
    report: Target,
    checkpoint: str,
    clock: Callable[[], datetime] = now,
    recent_hours: int = 24,
    count: int = 3,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """On every trigger, overwrite ``report`` with the top movers against the latest baseline.

    The as-of time is ``clock`` truncated to the minute. Each batch appends totals by minute and
    industry to a summary table, so a refresh reads per-minute aggregates instead of raw orders.
    Empty batches also refresh the report, so it empties during an outage instead of going stale.
    """
    spark, customers = messages.sparkSession, as_customer_lookup(customers)
    schema = f"batch bigint, timestamp timestamp, {_TOTALS_SCHEMA}, date date"
    minute_totals = DatedTable(spark, f"{checkpoint}/minutes", schema, summary=True)
    target = open_snapshot_target(spark, report, LIVE_REPORT_SCHEMA)
    # Both window bounds are inclusive, so orders exactly on a minute boundary keep their timestamp,
    # while all others are bucketed to the midpoint of their minute.
    half_minute_index = time_bucket_index("timestamp", MINUTE) + ceil_time_bucket_index(
        "timestamp", MINUTE
    )
    bucket_timestamp = time_bucket_start(half_minute_index, MINUTE / 2).alias(
        "timestamp"
    )

    def refresh_report(batch: MicroBatch) -> None:
        windows = ReportWindows(
            clock().replace(second=0, microsecond=0), recent_hours=recent_hours
        )
        recent_orders = decode_valid_orders(batch.rows).filter(
            F.col("timestamp") >= windows.recent_start
        )
        enriched_df = explode_industries(customers.match(batch, recent_orders))
        batch_totals = enriched_df.groupBy("date", bucket_timestamp, "industry").agg(
            *order_totals()
        )
        batch.append_totals(minute_totals, batch_totals, ["timestamp", "industry"])

        recent_means = (
            minute_totals.read(windows.recent_dates)
            .filter(windows.in_recent())
            .groupBy("industry")
            .agg(merged_mean().alias("amount_avg"))
        )
        baseline = read_latest_baseline(spark, baselines, windows.as_of)
        top_movers = get_top_changes(compare_to_baseline(recent_means, baseline), count)
        target.replace(top_movers.withColumn("as_of", F.lit(windows.as_of)))

    return for_each_batch(
        force_empty_batches(messages), refresh_report, f"{checkpoint}/stream", interval
    )
