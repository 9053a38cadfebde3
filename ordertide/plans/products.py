"""Product queries: price list ingestion and order line analytics."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.clock import utc
from ordertide.jobs.loading import load_products, upsert_products
from ordertide.operators import products
from ordertide.operators.baskets import frequent_sets
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import REPORT_WINDOWS, QueryRun
from ordertide.schemas import PRODUCT_COLUMNS


def load_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a raw price list, cast its prices and upsert it into the product table."""
    run = QueryRun(spark, data_dir)
    upsert_products(run.table("products"), run.path("products"))
    return load_products(
        run.table("product_csv"), run.path("products"), run.path("rejects")
    )


LOAD_PRODUCT_TABLE_SQL = rf"""
WITH {sql.csv_records_sql("product_csv", PRODUCT_COLUMNS)}, {sql.CATALOGUE},
loaded AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, try_cast(price AS double) AS price
    FROM records
    WHERE product_id IS NOT NULL AND regexp_full_match(records.price, ' *\d+(\.\d+)? *')
    ORDER BY line_id DESC
)
SELECT n.*, CASE WHEN c.product_id IS NULL THEN 'inserted'
                 WHEN c.price = n.price AND c.product_name IS NOT DISTINCT FROM n.product_name
                 THEN 'unchanged' ELSE 'updated' END AS action
FROM loaded n LEFT JOIN catalogue c ON c.product_id = n.product_id
UNION ALL SELECT *, 'kept' FROM catalogue ANTI JOIN loaded USING (product_id)
"""


def top_products_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by turnover for each industry."""
    run = QueryRun(spark, data_dir)
    return products.get_top_products(
        run.table("order_history"), run.profiles(), run.table("products")
    )


TOP_PRODUCTS_PER_INDUSTRY_SQL = f"""
WITH {sql.HISTORY}, {sql.PROFILES}, {sql.CATALOGUE},
totals AS (
    SELECT industry, product_id, sum(volume)::bigint AS volume, sum(volume * price) AS turnover,
           count(DISTINCT order_id) AS order_count
    FROM sold JOIN bridge USING (customer_id) GROUP BY ALL
)
SELECT industry, row_number() OVER (
           PARTITION BY industry ORDER BY round(turnover, 2) DESC, product_id)::int AS rank,
       product_id, product_name, volume, turnover, order_count
FROM totals LEFT JOIN catalogue USING (product_id) QUALIFY rank <= 10
"""


def top_product_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's five products with 24-hour turnover furthest from their daily mean."""
    run = QueryRun(spark, data_dir)
    return products.get_product_movers(
        run.table("order_history"), run.profiles(), REPORT_WINDOWS
    )


TOP_PRODUCT_MOVERS_SQL = f"""
WITH {sql.HISTORY}, {sql.PROFILES}
SELECT industry, product_id, sum(volume * price) / 30.5 AS daily_avg,
       sum(if({sql.IN_RECENT}, volume * price, 0)) AS recent_total,
       recent_total - daily_avg AS change
FROM sold JOIN bridge USING (customer_id) WHERE {sql.IN_HISTORY} GROUP BY industry, product_id
QUALIFY row_number() OVER (PARTITION BY industry ORDER BY round(abs(change), 9) DESC, product_id)
        <= 5
"""


def industry_price_volume_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the April-to-May turnover change into price, volume and assortment effects."""
    run = QueryRun(spark, data_dir)
    month_bounds = utc("2024-04-01"), utc("2024-05-01"), utc("2024-06-01")
    return products.compute_price_volume_index(
        run.table("order_history"), run.profiles(), *month_bounds
    )


INDUSTRY_PRICE_VOLUME_INDEX_SQL = f"""
WITH {sql.HISTORY}, {sql.PROFILES},
monthly AS (
    SELECT strftime(timestamp, '%Y-%m') AS period, industry, product_id, sum(volume) AS units,
           sum(volume * price) AS money
    FROM sold JOIN bridge USING (customer_id) WHERE volume > 0 AND price > 0 GROUP BY ALL
)
SELECT industry,
       sum(b.money) FILTER (a.units > 0) / sum(b.units * a.money / a.units) AS price_index,
       sum(b.units * a.money / a.units) / sum(a.money) FILTER (b.units > 0) AS volume_index,
       sum(if(a.units IS NULL, b.money, 0)) AS new_turnover,
       sum(if(b.units IS NULL, a.money, 0)) AS lost_turnover
FROM (FROM monthly WHERE period = '2024-04') a
FULL JOIN (FROM monthly WHERE period = '2024-05') b USING (industry, product_id) GROUP BY industry
"""


def line_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with list prices, including unlisted and unsold products."""
    run = QueryRun(spark, data_dir)
    return products.compute_price_deviation(
        run.table("order_history"), run.table("products")
    )


LINE_PRICE_DEVIATION_SQL = f"""
WITH {sql.HISTORY}, {sql.CATALOGUE}
SELECT product_id, catalogue.price AS list_price, count(volume) AS line_count,
       coalesce(sum(volume * sold.price), 0) AS paid_total,
       CASE WHEN catalogue.price IS NOT NULL
            THEN count(*) FILTER (abs(sold.price - catalogue.price) > 0.005) END AS off_list_lines,
       coalesce(sum(volume), 0) * catalogue.price AS list_total
FROM sold FULL JOIN catalogue USING (product_id) GROUP BY product_id, catalogue.price
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products with at least 0.5% support."""
    return frequent_sets(QueryRun(spark, data_dir).table("order_history"))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {sql.HISTORY},
items AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
baskets AS (SELECT count(DISTINCT order_id) FROM items),
found AS (
    SELECT DISTINCT order_id, []::varchar[] AS product_ids FROM items
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) FROM found JOIN items USING (order_id)
    WHERE len(product_ids) < 4 AND coalesce(product_id > product_ids[-1], true)
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
            >= greatest(5, (FROM baskets) / 200)
)
SELECT product_ids, count(*) AS order_count, count(*) / (FROM baskets) AS support
FROM found WHERE len(product_ids) > 1 GROUP BY product_ids
"""
