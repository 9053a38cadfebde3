"""Queries that assess the significance, robustness and drivers of industry trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.reporting import store_customer_sketches
from ordertide.operators import estimates, industries, movers, robust
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import REPORT_WINDOWS, QueryRun


def industry_median_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recent and history windows by exact median to limit the effect of outliers."""
    return robust.compute_median_change(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


INDUSTRY_MEDIAN_CHANGE_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, median(amount) AS history_median,
       median(amount) FILTER {sql.IN_RECENT} AS recent_median,
       recent_median - history_median AS change
FROM counted WHERE {sql.IN_HISTORY} GROUP BY industry HAVING recent_median IS NOT NULL
"""


def industry_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each industry's change and flag statistically significant ones."""
    return movers.compute_change_significance(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


INDUSTRY_CHANGE_SIGNIFICANCE_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, count(*) FILTER {sql.IN_RECENT} AS recent_count,
       if(min(amount) = max(amount), 0, stddev_pop(amount)) AS history_stddev,
       (avg(amount) FILTER {sql.IN_RECENT} - avg(amount)) * sqrt(recent_count)
           / nullif(history_stddev, 0) AS z_score,
       coalesce(abs(z_score) >= 3, false) AS significant
FROM counted WHERE {sql.IN_HISTORY} GROUP BY industry HAVING recent_count > 0
"""


def same_weekday_industry_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last 24 hours' turnover with the same hours in the previous four weeks."""
    return movers.compute_same_weekday_change(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


SAME_WEEKDAY_INDUSTRY_CHANGE_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, sum(if(back = 0, amount, 0)) AS recent_total,
       sum(if(back > 0, amount, 0)) / 4 AS usual_total,
       CASE WHEN usual_total > 0 THEN recent_total / usual_total END AS ratio
FROM counted JOIN range(5) shifts(back)
  ON timestamp + to_weeks(back::int) BETWEEN {sql.NOW} - INTERVAL 24 HOUR AND {sql.NOW}
GROUP BY industry
"""


def clipped_industry_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust 30-day mean by iteratively removing outliers until none remain."""
    return robust.clipped_average(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


def industry_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained drift from the March baseline using a CUSUM of daily deviations."""
    orders = QueryRun(spark, data_dir).table("industry_orders")
    return robust.compute_drift_alarms(orders, date(2024, 3, 1), date(2024, 4, 1))


INDUSTRY_DRIFT_ALARMS_SQL = f"""
WITH RECURSIVE {sql.ENRICHED},
march AS (
    SELECT industry, avg(amount) AS mean, stddev_pop(amount) AS deviation FROM counted
    WHERE date BETWEEN '2024-03-01' AND '2024-03-31'
    GROUP BY industry HAVING min(amount) < max(amount)
),
scores AS (
    SELECT industry, date, (avg(amount) - mean) * sqrt(count(*)) / deviation AS z,
           row_number() OVER (PARTITION BY industry ORDER BY date) AS step
    FROM counted JOIN march USING (industry) WHERE date >= '2024-04-01'
    GROUP BY industry, date, mean, deviation
),
walk AS (
    SELECT industry, 0::bigint AS step, 0::double AS rise, 0::double AS fall FROM march
    UNION ALL
    SELECT walk.industry, scores.step, greatest(0, rise + z - 0.5), greatest(0, fall - z - 0.5)
    FROM walk JOIN scores ON scores.industry = walk.industry AND scores.step = walk.step + 1
)
SELECT industry, date, z, rise, fall, rise > 5 OR fall > 5 AS alarm
FROM scores JOIN walk USING (industry, step)
"""


def top_mover_customer_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers contributing most to the change in each of the top three movers."""
    return movers.compute_customer_contributions(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


TOP_MOVER_CUSTOMER_DRIVERS_SQL = f"""
WITH {sql.ENRICHED},
marked AS (SELECT *, {sql.IN_RECENT} AS recent FROM counted WHERE {sql.IN_HISTORY}),
leaders AS (
    SELECT industry, count(*) AS all_rows, count(*) FILTER (recent) AS recent_rows FROM marked
    GROUP BY industry HAVING recent_rows > 0
    ORDER BY round(abs(avg(amount) FILTER (recent) - avg(amount)), 9) DESC, industry LIMIT 3
)
SELECT industry, customer_id, count(*) AS history_count, count(*) FILTER (recent) AS recent_count,
       sum(if(recent, amount, 0)) / recent_rows - sum(amount) / all_rows AS contribution
FROM marked JOIN leaders USING (industry) GROUP BY industry, customer_id, all_rows, recent_rows
QUALIFY row_number() OVER (
    PARTITION BY industry ORDER BY round(abs(contribution), 9) DESC, customer_id) <= 10
"""


def industry_customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the customer concentration of each industry's 30-day turnover."""
    return industries.compute_customer_concentration(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


INDUSTRY_CUSTOMER_CONCENTRATION_SQL = f"""
WITH {sql.ENRICHED},
parts AS (
    SELECT industry, sum(amount) / sum(sum(amount)) OVER (PARTITION BY industry) AS part
    FROM counted WHERE {sql.IN_HISTORY} AND amount > 0 GROUP BY industry, customer_id
)
SELECT industry, count(*) AS customer_count, max(part) AS top_share,
       sum(part * part) AS squared_shares,
       count(*) FILTER (round(reached, 12) < 0.8) + 1 AS customers_for_80
FROM (SELECT *, sum(part) OVER (PARTITION BY industry ORDER BY part DESC ROWS UNBOUNDED PRECEDING)
             AS reached FROM parts)
GROUP BY industry
"""


def industry_weekly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per industry and week."""
    return industries.compute_weekly_customer_flow(
        QueryRun(spark, data_dir).table("industry_orders")
    )


INDUSTRY_WEEKLY_CUSTOMER_FLOW_SQL = f"""
WITH {sql.ENRICHED},
weekly AS (
    SELECT industry, date_trunc('week', date)::date AS week_start,
           list(DISTINCT customer_id) AS buyers
    FROM enriched WHERE date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT this.*,
           coalesce(flatten(list(past.buyers) FILTER (past.week_start = this.week_start - 7)), [])
               AS last_week,
           coalesce(flatten(list(past.buyers)), []) AS ever
    FROM weekly this
    LEFT JOIN weekly past ON past.industry = this.industry AND past.week_start < this.week_start
    GROUP BY ALL
)
SELECT industry, week_start, len(buyers) AS active,
       active - len(list_intersect(buyers, ever)) AS first_time,
       len(list_intersect(buyers, last_week)) AS retained,
       active - first_time - retained AS returned, len(last_week) - retained AS lost
FROM compared
"""


def industry_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure shared customers and turnover per industry pair to explain correlated trends."""
    run = QueryRun(spark, data_dir)
    return industries.compute_industry_overlap(
        run.table("order_history"), run.profiles()
    )


INDUSTRY_OVERLAP_SQL = f"""
WITH {sql.HISTORY}, {sql.PROFILES},
sized AS (SELECT *, count(*) OVER (PARTITION BY industry) AS size FROM bridge)
SELECT a.industry AS industry_a, b.industry AS industry_b, count(*) AS shared_customers,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       coalesce(sum(turnover), 0) AS shared_turnover
FROM sized a JOIN sized b USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(amount) AS turnover FROM history WHERE isfinite(amount)
           GROUP BY customer_id) USING (customer_id)
WHERE a.industry < b.industry GROUP BY a.industry, b.industry, a.size, b.size
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry's daily and 30-day distinct customers from stored sketches."""
    run = QueryRun(spark, data_dir)
    sketches = store_customer_sketches(
        run.table("industry_orders"), run.path("sketches")
    )
    return estimates.estimate_active_customers(sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry's order amount quantiles in the recent and history windows."""
    return estimates.estimate_amount_quantiles(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


def sampled_industry_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry's change from a random sample of up to 1,000 orders per window."""
    return estimates.estimate_change_from_sample(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )
