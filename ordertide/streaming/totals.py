"""Running event-time aggregates that are updated no matter how late an order arrives.

None of these streams sets a watermark, so no order is ever dropped. They keep one row per period
(hour or day) and industry or product, so their size grows with time rather than order volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide import schemas
from ordertide.functions.clock import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from ordertide.jobs.reporting import ROLLUP_SCHEMA
from ordertide.operators.decoding import decode_valid_orders
from ordertide.operators.enrichment import explode_industries
from ordertide.operators.orders import explode_sellable_lines
from ordertide.operators.rollups import (
    build_daily_rollup,
    merged_mean,
    merged_totals,
    order_totals,
)
from ordertide.sources.scratch import cached
from ordertide.sources.tables import DatedTable
from ordertide.streaming.profiles import CustomerLookup, as_customer_lookup
from ordertide.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    for_each_batch,
)

_METRICS_SCHEMA = (
    "industry string, order_count bigint, amount_total double, amount_avg double"
)


def open_hourly_table(spark: SparkSession, path: str) -> DatedTable:
    schema = f"hour_start timestamp, {_METRICS_SCHEMA}, batch bigint, date date"
    return DatedTable(spark, path, schema, summary=True)


def open_sliding_table(spark: SparkSession, path: str) -> DatedTable:
    schema = f"window_end timestamp, {_METRICS_SCHEMA}, batch bigint, date date"
    return DatedTable(spark, path, schema, summary=True)


def open_rollup_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the daily rollup, which tracks each row's streamed order count and latest batch."""
    return DatedTable(
        spark, path, f"{ROLLUP_SCHEMA}, added_count bigint, batch bigint", summary=True
    )


def open_demand_table(spark: SparkSession, path: str) -> DatedTable:
    schema = "date date, product_id string, line_count bigint, volume bigint, turnover double"
    return DatedTable(spark, path, schema)


def compute_hourly_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate by ``hour`` index and industry, as input to hourly, sliding and daily metrics."""
    hour = time_bucket_index("timestamp", HOUR).alias("hour")
    return enriched.groupBy(hour, "industry").agg(*order_totals())


def merge_hourly_totals(
    batch: MicroBatch, table: DatedTable, hourly_totals: DataFrame
) -> None:
    _merge_period_totals(batch, table, hourly_totals, "hour_start")


def merge_sliding_window_totals(
    batch: MicroBatch,
    table: DatedTable,
    hourly_totals: DataFrame,
    window_hours: int = 24,
) -> None:
    """Add each hour's totals to every sliding window of ``window_hours`` that contains it."""
    window_ends = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + window_hours))
    _merge_period_totals(
        batch, table, hourly_totals.withColumn("hour", window_ends), "window_end"
    )


def merge_daily_rollup(
    batch: MicroBatch, table: DatedTable, hourly_totals: DataFrame
) -> None:
    dated_totals = hourly_totals.withColumns(
        {
            "date": utc_date(time_bucket_start("hour", HOUR)),
            "added_count": F.col("order_count"),
        }
    )
    aggregations = [
        *merged_totals(),
        F.sum("added_count").alias("added_count"),
        F.max("batch").alias("batch"),
    ]
    batch.merge_once(
        table,
        dated_totals,
        lambda df: df.groupBy("date", "industry").agg(*aggregations),
    )


def start_hourly_totals(
    messages: DataFrame,
    customers: CustomerLookup | DataFrame,
    output: str,
    rejected_output: str,
    checkpoint: str,
    max_delay: timedelta = 2 * HOUR,
    max_lead: timedelta = 5 * MINUTE,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain hourly totals per industry, storing late and future-dated orders separately.

    Each order's event time is compared with its own arrival time. A watermark would compare it with
    other orders, so one future-dated order could cause all on-time orders to be dropped.
    """
    spark, customers = messages.sparkSession, as_customer_lookup(customers)
    arrival_schema = "message_id bigint, received_at timestamp, received_date date"
    schema = f"{arrival_schema}, {schemas.REJECTED_ORDER}"
    table = open_hourly_table(spark, output)
    rejected_table = DatedTable(spark, rejected_output, schema, "received_date")
    delay = seconds_between("timestamp", "received_at")
    is_late = delay > max_delay.total_seconds()
    is_future_dated = -delay > max_lead.total_seconds()
    reason = F.when(is_late, "late").when(is_future_dated, "ahead")

    def process_batch(batch: MicroBatch) -> None:
        classified = decode_valid_orders(batch.rows).withColumns(
            {"reason": reason, "received_date": utc_date("received_at")}
        )
        with cached(classified.select(rejected_table.columns)) as orders:
            on_time = customers.match(batch, orders.filter("reason is null"))
            merge_hourly_totals(
                batch, table, compute_hourly_totals(explode_industries(on_time))
            )
            batch.append_once(
                rejected_table, orders.filter("reason is not null"), ["message_id"]
            )

    return for_each_batch(messages, process_batch, checkpoint, interval)


def start_sliding_average(
    messages: DataFrame,
    customers: CustomerLookup | DataFrame,
    output: str,
    checkpoint: str,
    window_hours: int = 24,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each industry's mean amount over a window of ``window_hours`` that slides hourly."""
    table, customers = open_sliding_table(
        messages.sparkSession, output
    ), as_customer_lookup(customers)

    def process_batch(batch: MicroBatch) -> None:
        merge_sliding_window_totals(
            batch, table, _aggregate_hourly_totals(batch, customers), window_hours
        )

    return for_each_batch(messages, process_batch, checkpoint, interval)


def seed_rollup_repair(enriched: DataFrame, output: str) -> None:
    """Write the initial daily rollup for ``start_rollup_repair``, skipping existing rows."""
    tracking_defaults = {
        "added_count": F.lit(0).cast("bigint"),
        "batch": F.lit(None).cast("bigint"),
    }
    rollup = build_daily_rollup(enriched).withColumns(tracking_defaults)
    open_rollup_table(enriched.sparkSession, output).append_missing(
        rollup, ["date", "industry"]
    )


def start_rollup_repair(
    messages: DataFrame,
    customers: CustomerLookup | DataFrame,
    output: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Merge incoming orders into the rollup by event date, rewriting only affected partitions."""
    table, customers = open_rollup_table(
        messages.sparkSession, output
    ), as_customer_lookup(customers)

    def process_batch(batch: MicroBatch) -> None:
        merge_daily_rollup(batch, table, _aggregate_hourly_totals(batch, customers))

    return for_each_batch(messages, process_batch, checkpoint, interval)


def start_product_demand(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain line count, volume and turnover per date and product."""
    table = open_demand_table(messages.sparkSession, output)
    demand = (
        explode_sellable_lines(decode_valid_orders(messages))
        .groupBy("date", "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
    )

    def upsert_batch(batch: MicroBatch) -> None:
        """Upsert the totals that changed. A replay writes the same values, so it is idempotent."""
        with cached(batch.rows) as updates:
            table.upsert(updates, ["date", "product_id"])

    return for_each_batch(demand, upsert_batch, checkpoint, interval, "update")


def _aggregate_hourly_totals(batch: MicroBatch, customers: CustomerLookup) -> DataFrame:
    return compute_hourly_totals(
        explode_industries(customers.match(batch, decode_valid_orders(batch.rows)))
    )


def _merge_period_totals(
    batch: MicroBatch, table: DatedTable, hourly_totals: DataFrame, time_column: str
) -> None:
    """Merge totals into ``table``, storing the start of each ``hour`` in ``time_column``."""
    aggregations = [
        *merged_totals(),
        merged_mean().alias("amount_avg"),
        F.max("batch").alias("batch"),
    ]
    start = time_bucket_start("hour", HOUR)
    group_keys = ["date", time_column, "industry"]
    dated_totals = hourly_totals.withColumns(
        {time_column: start, "date": utc_date(start)}
    )
    batch.merge_once(
        table, dated_totals, lambda df: df.groupBy(group_keys).agg(*aggregations)
    )
