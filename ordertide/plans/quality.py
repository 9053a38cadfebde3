"""Data quality checks for the order history and the order stream."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import audits, intake
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import LIVE_SINCE, QueryRun


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount differs from the sum of their lines or cannot be verified."""
    return audits.audit_amounts(QueryRun(spark, data_dir).table("order_history"))


ORDER_AMOUNT_AUDIT_SQL = f"""
WITH {sql.HISTORY},
totals AS (
    SELECT order_id, bool_and(volume IS NOT NULL AND coalesce(isfinite(price), false)) AS complete,
           sum(volume * price) AS total
    FROM lines GROUP BY order_id
)
SELECT order_id,
       CASE WHEN complete IS NULL THEN 'no_lines' WHEN NOT complete THEN 'incomplete_line'
            WHEN NOT coalesce(isfinite(amount), false) THEN 'no_amount'
            WHEN abs(amount - total) > 0.005 THEN 'mismatch' END AS finding,
       amount, CASE WHEN complete THEN total END AS line_total
FROM history LEFT JOIN totals USING (order_id) WHERE finding IS NOT NULL
"""


def order_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored orders against the schema and reference tables, listing all violations."""
    run = QueryRun(spark, data_dir)
    reference_tables = run.table("customer_list"), run.table("products")
    return audits.validate_orders(run.table("order_history"), *reference_tables)


ORDER_HISTORY_VALIDATION_SQL = f"""
WITH {sql.HISTORY}
SELECT order_id, list(rule ORDER BY rule) AS broken_rules FROM (
    SELECT order_id, 'repeated' AS rule FROM order_history GROUP BY order_id HAVING count(*) > 1
    UNION SELECT order_id, 'no_customer' FROM history WHERE customer_id IS NULL
    UNION SELECT order_id, 'unknown_customer' FROM history
          ANTI JOIN customer_list USING (customer_id) WHERE customer_id IS NOT NULL
    UNION SELECT order_id, 'no_timestamp' FROM history WHERE timestamp IS NULL
    UNION SELECT order_id, 'bad_amount' FROM history
          WHERE amount IS NULL OR NOT isfinite(amount) OR amount < 0
    UNION SELECT order_id, 'no_lines' FROM history WHERE coalesce(len(order_lines), 0) = 0
    UNION SELECT order_id, 'incomplete_line' FROM lines
          WHERE product_id IS NULL OR volume IS NULL OR price IS NULL
    UNION SELECT order_id, 'unknown_product' FROM lines
          ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
) GROUP BY order_id
"""


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders submitted under different IDs within ten minutes."""
    return audits.find_suspected_duplicates(
        QueryRun(spark, data_dir).table("order_history")
    )


SUSPECTED_DOUBLE_ORDERS_SQL = f"""
WITH {sql.HISTORY}
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, amount,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER alike)) / 1e6 AS gap_seconds
FROM paid WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY timestamp, order_id)
QUALIFY gap_seconds <= 600
"""


def unusual_orders_for_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders above 5x their customer's 30-day mean, the usual cause of spurious top movers."""
    return audits.find_outlier_orders(QueryRun(spark, data_dir).table("order_history"))


UNUSUAL_ORDERS_FOR_CUSTOMER_SQL = f"""
WITH {sql.HISTORY}
SELECT order_id, customer_id, timestamp, amount, count(*) OVER past AS past_count,
       avg(amount) OVER past AS past_avg
FROM paid
WINDOW past AS (PARTITION BY customer_id ORDER BY timestamp
                RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY past_count >= 5 AND amount > 5 * past_avg
"""


def order_intake_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages per day by outcome: enriched, or excluded with a reason."""
    run = QueryRun(spark, data_dir)
    return intake.summarize_intake(run.table("order_messages"), run.profiles())


ORDER_INTAKE_LEDGER_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT arrival::date AS date, count(*) AS messages, count(*) - count(order_id) AS malformed,
       count(order_id) FILTER (industries IS NULL) AS unknown_customer,
       count(*) FILTER (len(industries) = 0) AS no_industry,
       count(*) FILTER (len(industries) > 0) AS matched,
       coalesce(sum(len(industries)), 0)::bigint AS enriched_rows,
       coalesce(sum(amount) FILTER (len(industries) > 0), 0) AS matched_amount,
       coalesce(sum(amount) FILTER (coalesce(len(industries), 0) = 0), 0) AS unmatched_amount
FROM (SELECT message_id, received_at AS arrival FROM decoded)
LEFT JOIN accepted USING (message_id) LEFT JOIN profiles USING (customer_id) GROUP BY arrival::date
"""


def unknown_customer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the unreported turnover of each unknown customer ID and suggest a matching known ID."""
    run = QueryRun(spark, data_dir)
    return intake.find_unknown_customers(run.table("order_messages"), run.profiles())


UNKNOWN_CUSTOMER_SUGGESTIONS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT customer_id, count(*) AS order_count, sum(amount) AS amount_total,
       (SELECT min(p.customer_id) FROM profiles p
        WHERE upper(ltrim(trim(p.customer_id, ' '), '0'))
            = upper(ltrim(trim(accepted.customer_id, ' '), '0'))
        HAVING count(*) = 1) AS suggested_id
FROM accepted ANTI JOIN profiles USING (customer_id) GROUP BY customer_id
"""


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order arrival delays to determine how long reports must accept late data."""
    return intake.profile_lateness(QueryRun(spark, data_dir).table("order_messages"))


MESSAGE_LATENESS_PROFILE_SQL = f"""
WITH {sql.MESSAGES}
SELECT date, CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'minute'
                  WHEN delay < 3600 THEN 'hour' WHEN delay < 86400 THEN 'day'
                  ELSE 'older' END AS band,
       count(*) AS message_count, max(delay) AS max_delay,
       count(*) FILTER (timestamp < date) AS past_date_count
FROM (SELECT received_at::date AS date, timestamp,
             (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay FROM accepted)
GROUP BY ALL
"""


def late_order_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late orders arriving after midnight revise previously reported daily metrics."""
    run = QueryRun(spark, data_dir)
    return intake.compute_report_revisions(run.table("order_messages"), run.profiles())


LATE_ORDER_REPORT_REVISIONS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT date, industry, count(*) FILTER (NOT late) AS reported_count,
       avg(amount) FILTER (NOT late) AS reported_avg, count(*) AS final_count,
       avg(amount) AS final_avg
FROM (SELECT *, received_at::date > date AS late FROM accepted) JOIN bridge USING (customer_id)
GROUP BY date, industry HAVING bool_or(late)
"""


def reconcile_history_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile history with the stream, marking orders as matching, mismatched or missing."""
    run = QueryRun(spark, data_dir)
    return intake.reconcile_orders(
        run.table("order_history"), run.table("order_messages"), LIVE_SINCE
    )


RECONCILE_HISTORY_WITH_STREAM_SQL = f"""
WITH {sql.MESSAGES}, {sql.HISTORY}
SELECT order_id,
       CASE WHEN h.order_id IS NULL THEN 'live_only' WHEN m.order_id IS NULL THEN 'history_only'
            WHEN h.customer_id = m.customer_id AND h.timestamp = m.timestamp
             AND abs(h.amount - m.amount) <= 0.005 THEN 'same' ELSE 'differs' END AS status,
       h.amount AS history_amount, m.amount AS live_amount
FROM history h
FULL JOIN (SELECT DISTINCT ON (order_id) * FROM accepted ORDER BY message_id) m USING (order_id)
WHERE m.order_id IS NOT NULL OR h.timestamp >= '2024-05-25'
"""


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producer schema drift by profiling the JSON fields and types received each day."""
    return intake.profile_schema_drift(
        QueryRun(spark, data_dir).table("order_messages")
    )


MESSAGE_FIELD_DRIFT_SQL = f"""
WITH {sql.MESSAGES},
fields AS (
    SELECT received_at::date AS date, key AS field, last(type ORDER BY id) AS found
    FROM documents, json_each(doc) GROUP BY message_id, received_at, key
)
SELECT date, field,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(found) END
           AS json_type,
       count(*) AS message_count,
       field || ' ' || json_type IN ('order_id string', 'customer_id string', 'timestamp string',
                                     'amount number', 'order_lines array', 'order_lines null')
           AS expected
FROM fields GROUP BY 1, 2, 3
"""
