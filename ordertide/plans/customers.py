"""Customer dimension queries: loading, upserts, change history and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.loading import load_customers, merge_customers
from ordertide.operators import customers, deliveries
from ordertide.operators.orders import get_distinct_purchases
from ordertide.operators.similarity import similar_ranges
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import QueryRun
from ordertide.schemas import CUSTOMER_COLUMNS
from ordertide.streaming.customers import (
    read_current_customers,
    start_current_customers,
)


def customer_industry_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the customers' delimited industry lists into one row per customer and industry."""
    return customers.build_industry_bridge(
        QueryRun(spark, data_dir).table("customer_list")
    )


CUSTOMER_INDUSTRY_BRIDGE_SQL = f"WITH {sql.PROFILES} SELECT * FROM bridge"


def load_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a raw customer CSV delivery as one row per customer, quarantining invalid lines."""
    run = QueryRun(spark, data_dir)
    return load_customers(
        run.table("customer_csv"), run.path("customers"), run.path("rejects")
    )


LOAD_CUSTOMER_TABLE_SQL = f"""
WITH {sql.csv_records_sql("customer_csv", CUSTOMER_COLUMNS)}
SELECT customer_id, last(company_name ORDER BY line_id) AS company_name,
       {sql.INDUSTRY_LIST} AS industries, count(*) AS source_lines
FROM records WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def merge_customer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest delivery into the customer table, inserting, updating and retiring rows."""
    run = QueryRun(spark, data_dir)
    target_path = run.path("customers")
    merge_customers(run.table("customer_list"), target_path)
    return merge_customers(
        deliveries.get_latest_delivery(run.table("customer_deliveries")), target_path
    )


MERGE_CUSTOMER_DELIVERY_SQL = f"""
WITH {sql.PROFILES}, {sql.VERSIONS},
newest AS (FROM versions WHERE delivered_at = (SELECT max(delivered_at) FROM delivered))
SELECT customer_id, n.company_name, n.industries,
       CASE WHEN p.industries IS NULL THEN 'inserted'
            WHEN p.industries = n.industries AND p.company_name IS NOT DISTINCT FROM n.company_name
            THEN 'unchanged' ELSE 'updated' END AS action
FROM newest n LEFT JOIN profiles p USING (customer_id)
UNION ALL SELECT *, 'retired' FROM profiles ANTI JOIN newest USING (customer_id)
"""


def stream_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a lookup table of each customer's latest version from the delivery stream."""
    run = QueryRun(spark, data_dir)
    output_path = run.path("customers")
    checkpoint = run.checkpoint
    run.replay(
        lambda _: start_current_customers(
            run.deliveries.stream(spark), output_path, checkpoint, None
        ),
        deliveries=True,
    )
    return read_current_customers(spark, output_path)


STREAM_CURRENT_CUSTOMERS_SQL = f"""
WITH {sql.VERSIONS}
SELECT customer_id, last(company_name ORDER BY delivered_at) AS company_name,
       last(industries ORDER BY delivered_at) AS industries, min(delivered_at) AS first_seen,
       max(delivered_at) AS last_seen, last_seen = max(last_seen) OVER () AS active
FROM versions GROUP BY customer_id
"""


def customer_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from full snapshots: additions, removals, name and industry changes."""
    return deliveries.diff_deliveries(
        QueryRun(spark, data_dir).table("customer_deliveries")
    )


CUSTOMER_DELIVERY_CHANGES_SQL = f"""
WITH {sql.VERSIONS},
dated AS (FROM versions JOIN calendar USING (delivered_at))
SELECT delivered_at, customer_id,
       CASE WHEN a.industries IS NULL THEN 'added' WHEN b.industries IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       [i FOR i IN coalesce(b.industries, []) IF NOT list_contains(coalesce(a.industries, []), i)]
           AS gained,
       [i FOR i IN coalesce(a.industries, []) IF NOT list_contains(coalesce(b.industries, []), i)]
           AS lost,
       change = 'changed' AND a.company_name IS DISTINCT FROM b.company_name AS renamed
FROM (SELECT * REPLACE (next_at AS delivered_at) FROM dated WHERE next_at IS NOT NULL) a
FULL JOIN (FROM dated WHERE previous_at IS NOT NULL) b USING (delivered_at, customer_id)
WHERE a.industries IS DISTINCT FROM b.industries OR a.company_name IS DISTINCT FROM b.company_name
"""


def customer_industry_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity intervals per customer and industry for point-in-time lookups."""
    return deliveries.build_industry_intervals(
        QueryRun(spark, data_dir).table("customer_deliveries")
    )


CUSTOMER_INDUSTRY_INTERVALS_SQL = f"""
WITH {sql.VERSIONS},
pairs AS (
    SELECT customer_id, unnest(industries) AS industry, delivered_at, next_at, number
    FROM versions
    JOIN (SELECT *, row_number() OVER (ORDER BY delivered_at) AS number FROM calendar)
    USING (delivered_at)
)
SELECT customer_id, industry, min(delivered_at) AS valid_from,
       last(next_at ORDER BY delivered_at) AS valid_to
FROM (SELECT *, number - row_number() OVER (PARTITION BY customer_id, industry ORDER BY number)
             AS run FROM pairs)
GROUP BY customer_id, industry, run
"""


def customer_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for duplicates, conflicts, missing industries and possible truncation."""
    return deliveries.check_delivery_health(
        QueryRun(spark, data_dir).table("customer_deliveries")
    )


CUSTOMER_DELIVERY_HEALTH_SQL = f"""
WITH {sql.VERSIONS},
variants AS (
    SELECT *, count(*) OVER (PARTITION BY delivered_at, customer_id) AS variants
    FROM (SELECT *, count(*) AS copies FROM delivered GROUP BY ALL)
)
SELECT delivered_at, sum(copies)::bigint AS row_count,
       sum(if(customer_id IS NULL, copies, 0))::bigint AS null_id_rows,
       row_count - count(*) AS repeated_rows, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (variants > 1) AS conflicting_customers,
       count(DISTINCT customer_id) FILTER (len(industries) = 0) AS customers_without_industry,
       coalesce(customers < 0.9 * lag(customers) OVER (ORDER BY delivered_at), false) AS shrunk
FROM variants LEFT JOIN versions USING (delivered_at, customer_id) GROUP BY delivered_at
"""


def industry_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the customers' industry labels against the vocabulary and suggest corrections."""
    run = QueryRun(spark, data_dir)
    return customers.check_labels(run.table("customer_list"), run.table("industries"))


def duplicate_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs by company, linking shared names and renames across all deliveries."""
    run = QueryRun(spark, data_dir)
    delivery_records = run.table("customer_deliveries").drop("delivered_at")
    return customers.company_groups(
        run.table("customer_list").unionByName(delivery_records)
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with similar product sets, which may indicate duplicate accounts."""
    return similar_ranges(
        get_distinct_purchases(QueryRun(spark, data_dir).table("order_history"))
    )
