"""Order ingestion queries: load raw messages and history files into enriched, deduplicated tables."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.loading import backfill
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.deliveries import enrich_as_of_order, get_latest_delivery
from ordertide.operators.enrichment import match_orders, explode_industries
from ordertide.operators.orders import deduplicate_orders
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import REPORT_WINDOWS, QueryRun
from ordertide.schemas import CUSTOMER_COLUMNS, ENRICHED_COLUMNS, HEADER_COLUMNS
from ordertide.sources.files import write_lines
from ordertide.sources.tables import open_order_table
from ordertide.streaming import enrichment, upserts
from ordertide.streaming.customers import PendingOrderBuffer
from ordertide.streaming.warehouse import Warehouse


def enrich_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the order stream with industries and write it to the date-partitioned order table."""
    run = _enrich_messages(spark, data_dir)
    return open_order_table(spark, run.path("orders")).read().select(*ENRICHED_COLUMNS)


ENRICH_ORDER_STREAM_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT order_id, customer_id, amount, timestamp, date, industry
FROM accepted JOIN bridge USING (customer_id)
"""


def quarantine_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched stream messages with their quarantine reason, so none is silently dropped."""
    run = _enrich_messages(spark, data_dir)
    quarantine = enrichment.open_quarantine_table(spark, run.path("quarantine"))
    return quarantine.read().select("message_id", "reason", *HEADER_COLUMNS)


QUARANTINE_UNMATCHED_ORDERS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT message_id,
       CASE WHEN order_id IS NULL THEN 'malformed'
            WHEN industries IS NULL THEN 'unknown_customer' ELSE 'no_industry' END AS reason,
       order_id, customer_id, amount, timestamp
FROM order_messages LEFT JOIN accepted USING (message_id) LEFT JOIN profiles USING (customer_id)
WHERE coalesce(len(industries), 0) = 0
"""


def requeue_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move quarantined orders to the order table if the latest delivery provides their industries."""
    run = _enrich_messages(spark, data_dir)
    latest_profiles = build_customer_profiles(
        get_latest_delivery(run.table("customer_deliveries"))
    )
    requeued = enrichment.requeue(
        latest_profiles, run.path("orders"), run.path("quarantine")
    )
    return requeued.select("message_id", *ENRICHED_COLUMNS)


REQUEUE_QUARANTINED_ORDERS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}, {sql.VERSIONS}
SELECT message_id, order_id, customer_id, amount, timestamp, date, unnest(industries) AS industry
FROM accepted ANTI JOIN bridge USING (customer_id) JOIN versions USING (customer_id)
WHERE delivered_at = (SELECT max(delivered_at) FROM delivered)
"""


def enrich_with_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed order using the latest customer delivery as of its arrival time."""
    run = QueryRun(spark, data_dir)
    locations = (
        run.deliveries,
        run.path("orders"),
        run.path("quarantine"),
        run.checkpoint,
    )
    run.replay(
        lambda feed: enrichment.start_refreshed_enrichment(
            feed, *locations, interval=None
        ),
        deliveries=True,
    )
    return enrichment.open_refreshed_order_table(spark, run.path("orders")).read()


ENRICH_WITH_CUSTOMER_REFRESH_SQL = f"""
WITH {sql.MESSAGES}, {sql.VERSIONS}
SELECT message_id, order_id, customer_id, amount, timestamp, date,
       unnest(industries) AS industry, delivered_at
FROM accepted ASOF JOIN calendar ON received_at >= delivered_at
JOIN versions USING (delivered_at, customer_id)
"""


def orders_to_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate historical and live orders into one table and report the top three movers."""
    run = QueryRun(spark, data_dir)
    warehouse = Warehouse(spark, run.path("warehouse"))
    history = run.table("order_history")
    messages = run.feed.stream(spark)
    return warehouse.update(history, messages, run.profiles(), REPORT_WINDOWS)


ORDERS_TO_TOP_MOVERS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}, {sql.HISTORY},
winners AS (
    SELECT DISTINCT ON (order_id) * FROM (
        SELECT order_id, customer_id, amount, timestamp, message_id FROM accepted
        UNION ALL
        SELECT order_id, customer_id, amount, timestamp, NULL FROM history
        WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(amount)
    ) ORDER BY message_id NULLS FIRST
)
SELECT industry, avg(amount) AS history_avg, avg(amount) FILTER {sql.IN_RECENT} AS recent_avg,
       abs(recent_avg - history_avg) AS difference
FROM winners JOIN bridge USING (customer_id) WHERE {sql.IN_HISTORY}
GROUP BY industry HAVING recent_avg IS NOT NULL
ORDER BY round(difference, 9) DESC, industry LIMIT 3
"""


def bootstrap_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the warehouse from raw customer and history files and the feed; rank industries."""
    run = QueryRun(spark, data_dir)
    for table_name in ("customer_csv", "history_jsonl"):
        write_lines(run.table(table_name), run.path(table_name))
    input_paths = run.path("customer_csv"), run.path("history_jsonl")
    return Warehouse(spark, run.path("warehouse")).bootstrap(
        *input_paths, run.feed.stream(spark), REPORT_WINDOWS
    )


BOOTSTRAP_FROM_RAW_FILES_SQL = f"""
WITH {sql.csv_records_sql("customer_csv", CUSTOMER_COLUMNS)},
bridge AS (
    SELECT customer_id, unnest({sql.INDUSTRY_LIST}) AS industry FROM records GROUP BY customer_id
),
versions AS (
    (WITH {sql.HISTORY_LINES}
     SELECT order_id, customer_id, amount, timestamp, false AS live, line_id AS id FROM accepted)
    UNION ALL
    (WITH {sql.MESSAGES}
     SELECT order_id, customer_id, amount, timestamp, true, message_id FROM accepted)
),
winners AS (FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY live, id) = 1),
figures AS (
    SELECT industry, count(*) FILTER (NOT live) AS file_orders,
           count(*) FILTER (live) AS live_orders,
           abs(avg(amount) FILTER {sql.IN_RECENT} - avg(amount) FILTER {sql.IN_HISTORY})
           AS difference
    FROM winners JOIN bridge USING (customer_id) GROUP BY industry
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY round(difference, 9) DESC, industry) AS place FROM figures
)
SELECT * EXCLUDE (place), if(place <= 3 AND difference IS NOT NULL, place, NULL)::int AS rank
FROM placed
"""


def enrich_history_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich historical orders with industries as of order time, including validity intervals."""
    run = QueryRun(spark, data_dir)
    orders = deduplicate_orders(run.table("order_history"), *HEADER_COLUMNS[1:], "date")
    return enrich_as_of_order(
        orders, run.table("customer_list"), run.table("customer_deliveries")
    )


ENRICH_HISTORY_POINT_IN_TIME_SQL = f"""
WITH {sql.HISTORY}, {sql.ERAS},
runs AS (
    SELECT customer_id, industry, min(since) AS since, max(until) AS until
    FROM (SELECT *, era - row_number() OVER (PARTITION BY customer_id, industry ORDER BY era) AS run
          FROM held)
    GROUP BY customer_id, industry, run
)
SELECT order_id, history.customer_id, amount, timestamp, date, industry,
       if(isfinite(since), since, NULL) AS valid_from, if(isfinite(until), until, NULL) AS valid_to
FROM history
LEFT JOIN runs
  ON runs.customer_id = history.customer_id AND since <= timestamp AND timestamp < until
"""


def backfill_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and enrich orders from raw history files into the date-partitioned order table."""
    run = QueryRun(spark, data_dir)
    history_lines = run.table("history_jsonl")
    customer_file = run.csv_file("customer_list")
    return backfill(
        spark, history_lines, customer_file, run.path("orders"), run.path("aside")
    )


BACKFILL_ORDER_HISTORY_SQL = f"""
WITH {sql.HISTORY_LINES}, {sql.PROFILES}
SELECT order_id, customer_id, amount, timestamp, date, industry
FROM (SELECT DISTINCT ON (order_id) * FROM accepted ORDER BY line_id)
JOIN bridge USING (customer_id)
"""


def parse_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every streamed message into a typed, nested order, keeping all parseable fields."""
    run = QueryRun(spark, data_dir)
    messages = run.feed.stream(spark)
    output_path = run.path("decoded")
    enrichment.start_decoding(
        messages, output_path, run.checkpoint, interval=None
    ).awaitTermination()
    return spark.read.schema(enrichment.DECODED_MESSAGE_SCHEMA).parquet(output_path)


PARSE_ORDER_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT message_id, order_id, customer_id, order_lines, amount, timestamp, date FROM decoded
"""


def enrich_orders_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stored orders to their customers' industries, keeping unmatched orders."""
    run = QueryRun(spark, data_dir)
    orders = deduplicate_orders(run.table("order_history"), *HEADER_COLUMNS[1:], "date")
    enriched = explode_industries(
        match_orders(orders, run.profiles()), keep_unmatched=True
    )
    return enriched.select(*ENRICHED_COLUMNS, "status")


ENRICH_ORDERS_KEEP_UNMATCHED_SQL = f"""
WITH {sql.HISTORY}, {sql.PROFILES}
SELECT order_id, customer_id, amount, timestamp, date, industry,
       CASE WHEN industry IS NOT NULL THEN 'matched'
            WHEN industries IS NULL THEN 'unknown_customer' ELSE 'no_industry' END AS status
FROM history LEFT JOIN profiles USING (customer_id) LEFT JOIN bridge USING (customer_id)
"""


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered orders in the stream, regardless of how late duplicates arrive."""
    run = QueryRun(spark, data_dir)
    output_path = run.path("orders")
    run.replay(
        lambda feed: upserts.start_deduplication(
            feed, output_path, run.checkpoint, None
        )
    )
    orders = upserts.unique_order_table(spark, output_path).read()
    return orders.select("order_id", "message_id", *HEADER_COLUMNS[1:])


STREAM_DEDUPE_ORDERS_SQL = f"""
WITH {sql.MESSAGES}
SELECT DISTINCT ON (order_id) order_id, message_id, customer_id, amount, timestamp
FROM accepted ORDER BY message_id
"""


def merge_live_orders_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed orders into stored history, keeping only the latest version of each order."""
    run = QueryRun(spark, data_dir)
    output_path = run.path("orders")
    upserts.seed_order_merge(run.table("order_history"), output_path)
    run.replay(
        lambda feed: upserts.start_order_merge(feed, output_path, run.checkpoint, None)
    )
    return upserts.unique_order_table(spark, output_path).read()


MERGE_LIVE_ORDERS_INTO_HISTORY_SQL = f"""
WITH {sql.MESSAGES}, {sql.HISTORY}
SELECT DISTINCT ON (order_id) * FROM (
    SELECT order_id, customer_id, amount, timestamp, date, message_id FROM accepted
    UNION ALL
    SELECT order_id, customer_id, amount, timestamp, date, NULL FROM history
) ORDER BY message_id DESC NULLS LAST
"""


def stream_retry_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer unmatched orders for 48 hours and retry the industry lookup on each new delivery."""
    run = QueryRun(spark, data_dir)
    buffer = PendingOrderBuffer(spark, run.path("waiting"))
    run.replay(lambda feed: buffer.start(feed, run.deliveries, None), deliveries=True)
    return buffer.read().drop("received_at")


STREAM_RETRY_UNMATCHED_ORDERS_SQL = f"""
WITH {sql.MESSAGES}, {sql.VERSIONS},
placed AS (FROM versions WHERE len(industries) > 0),
waiting AS (
    SELECT accepted.* FROM accepted ASOF LEFT JOIN calendar ON received_at >= delivered_at
    ANTI JOIN placed USING (delivered_at, customer_id)
)
SELECT message_id, order_id, waiting.customer_id, amount, min(delivered_at) AS matched_at,
       coalesce(arg_min(industries, delivered_at), []) AS industries
FROM waiting LEFT JOIN placed ON placed.customer_id = waiting.customer_id
 AND delivered_at > received_at AND delivered_at <= received_at + INTERVAL 48 HOUR
GROUP BY ALL
"""


def _enrich_messages(spark: SparkSession, data_dir: str) -> QueryRun:
    run = QueryRun(spark, data_dir)
    customer_file = run.csv_file("customer_list")
    paths = customer_file, run.path("orders"), run.path("quarantine"), run.checkpoint
    run.replay(
        lambda _: enrichment.start_enrichment(spark, run.feed, *paths, interval=None)
    )
    return run
