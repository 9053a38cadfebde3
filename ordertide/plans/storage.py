"""Queries that load, build, export and maintain order tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.clock import HOUR, time_bucket_index
from ordertide.functions.numbers import is_finite, sum_where
from ordertide.jobs import loading, maintenance, publishing, reporting
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.decoding import decode_orders
from ordertide.operators.deliveries import get_latest_delivery
from ordertide.operators.orders import assemble_orders
from ordertide.operators.products import build_product_catalogue
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import LIVE_SINCE, REPORT_WINDOWS, QueryRun
from ordertide.schemas import ENRICHED_COLUMNS, ORDER_COLUMNS
from ordertide.sources.messages import MessageFolder
from ordertide.sources.tables import mark_as_historical, open_order_table


def load_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON Lines history into a typed, deduplicated table of nested orders."""
    run = QueryRun(spark, data_dir)
    return loading.load_orders(
        run.table("history_jsonl"), run.path("orders"), run.path("rejects")
    )


LOAD_ORDER_HISTORY_SQL = f"""
WITH {sql.HISTORY_LINES}
SELECT order_id, customer_id, order_lines, amount, timestamp, date,
       count(*) OVER (PARTITION BY order_id) AS copies
FROM accepted QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)
"""


def register_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the external order table, discover new partitions, and summarize each date."""
    run = QueryRun(spark, data_dir)
    orders = mark_as_historical(run.table("industry_orders"))
    table = open_order_table(spark, run.path("orders"))
    table_name = f"orders_{run.id}"
    is_before_live = F.coalesce(F.col("timestamp") < LIVE_SINCE, F.lit(False))
    table.append(orders.filter(is_before_live))
    maintenance.register_orders(spark, table_name, table.path)
    table.append(orders.filter(~is_before_live))
    return maintenance.describe_dates(reporting.read_orders(spark, table_name))


REGISTER_ORDERS_TABLE_SQL = f"""
WITH {sql.ENRICHED}
SELECT date, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT industry) AS industry_count, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts
FROM enriched GROUP BY date
"""


def compact_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files left by appends in each date partition, and deduplicate rows."""
    run = QueryRun(spark, data_dir)
    orders = mark_as_historical(run.table("industry_orders"))
    table = open_order_table(spark, run.path("orders"))
    # Write all rows in three appends, one per 8-hour bucket of the day.
    bucket = F.coalesce(F.pmod(time_bucket_index("timestamp", 8 * HOUR), 3), F.lit(0))
    for bucket_index in range(3):
        table.append(orders.filter(bucket == bucket_index))
    maintenance.compact_orders(spark, table.path)
    return table.read().select(*ENRICHED_COLUMNS)


COMPACT_ORDERS_TABLE_SQL = f"""
WITH {sql.ENRICHED}
SELECT DISTINCT * FROM enriched WHERE order_id IS NOT NULL
UNION ALL FROM enriched WHERE order_id IS NULL
"""


def archive_expired_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions older than the report window, and return totals for both tables."""
    run = QueryRun(spark, data_dir)
    table = run.stored_orders()
    archive = maintenance.archive_table(spark, run.path("archive"))
    maintenance.archive_orders(
        spark, table.path, archive.path, REPORT_WINDOWS.as_of.date()
    )
    retained, archived = (
        source.read().select(
            F.lit(location).alias("location"), "date", "industry", "amount"
        )
        for location, source in (("table", table), ("archive", archive))
    )
    total = sum_where(is_finite("amount"), F.col("amount")).alias("amount_total")
    by_location = retained.union(archived).groupBy("location", "date", "industry")
    return by_location.agg(F.count("*").alias("row_count"), total)


ARCHIVE_EXPIRED_ORDERS_SQL = f"""
WITH {sql.ENRICHED}
SELECT if(date < '2024-05-01', 'archive', 'table') AS location, date, industry,
       count(*) AS row_count, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount_total
FROM enriched GROUP BY ALL
"""


def restate_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored orders with the latest delivery's industries, and return the changed rows."""
    run = QueryRun(spark, data_dir)
    latest_profiles = build_customer_profiles(
        get_latest_delivery(run.table("customer_deliveries"))
    )
    return maintenance.restate_orders(
        latest_profiles, run.stored_orders().path, run.path("changes")
    )


RESTATE_ENRICHED_ORDERS_SQL = f"""
WITH {sql.ENRICHED}, {sql.VERSIONS},
newest AS (
    SELECT customer_id, unnest(industries) AS industry FROM versions
    WHERE delivered_at = (SELECT max(delivered_at) FROM delivered)
),
held AS (SELECT * EXCLUDE (date) FROM enriched SEMI JOIN newest USING (customer_id)),
wanted AS (
    SELECT order_id, customer_id, amount, timestamp, newest.industry
    FROM enriched JOIN newest USING (customer_id)
)
SELECT *, 'insert' AS action FROM (FROM wanted EXCEPT FROM held)
UNION ALL SELECT *, 'delete' FROM (FROM held EXCEPT FROM wanted)
"""


def assemble_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested orders from draft headers and lines, priced from the product catalogue."""
    run = QueryRun(spark, data_dir)
    prices = build_product_catalogue(run.table("products"))
    return assemble_orders(run.table("draft_headers"), run.table("draft_lines"), prices)


ASSEMBLE_PRICED_ORDERS_SQL = f"""
WITH {sql.CATALOGUE},
nested AS (
    SELECT order_id, list(struct_pack(product_id, volume, price) ORDER BY line_no) AS order_lines,
           sum(volume * price) AS amount
    FROM (SELECT DISTINCT * FROM draft_lines) LEFT JOIN catalogue USING (product_id)
    GROUP BY order_id
)
SELECT order_id, customer_id, coalesce(order_lines, []) AS order_lines,
       coalesce(amount, 0) AS amount, make_timestamp(epoch_us(order_ts)) AS timestamp
FROM (SELECT DISTINCT * FROM draft_headers) LEFT JOIN nested USING (order_id)
"""


def generate_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one month of deterministic orders for the listed customers and products."""
    run = QueryRun(spark, data_dir)
    csv_sources = run.csv_file("customer_list"), run.csv_file("products")
    date_range = date(2022, 1, 1), date(2022, 1, 31)
    orders = publishing.generate_history(
        spark, *csv_sources, *date_range, run.path("history")
    )
    return orders.select(*ORDER_COLUMNS)


def export_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored orders as JSON Lines and read them back in a lossless round trip."""
    run = QueryRun(spark, data_dir)
    exported = publishing.export_history(run.table("order_history"), run.path("export"))
    return exported.select(*ORDER_COLUMNS)


EXPORT_ORDER_HISTORY_SQL = f"WITH {sql.HISTORY} SELECT * EXCLUDE (date) FROM history"


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored orders as live messages, and return them as decoded by a consumer."""
    run = QueryRun(spark, data_dir)
    sink = MessageFolder(run.path("sink"))
    publishing.publish_orders(run.table("order_history"), sink)
    return decode_orders(sink.read(spark)).select(
        "order_id",
        "customer_id",
        F.array_size("order_lines").alias("line_count"),
        "amount",
        "timestamp",
        F.col("payload").cast("string").alias("message"),
    )


def replay_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw history files to the stream in time order, and return each line's outcome."""
    run = QueryRun(spark, data_dir)
    sink = MessageFolder(run.path("sink"))
    outcomes = publishing.replay_history(
        spark, run.table("history_jsonl"), sink, run.path("rejects")
    )
    published = decode_orders(sink.read(spark)).select(
        F.lit("published").alias("outcome"),
        "order_id",
        F.col("payload").cast("string").alias("message"),
    )
    return outcomes.join(published, ["outcome", "order_id"], "left").select(
        *outcomes.columns, "message"
    )
