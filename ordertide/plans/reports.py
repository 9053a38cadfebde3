"""The batch top-movers report, its component metrics and the scheduled jobs that store them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.clock import DAY, ReportWindows, date_range, start_of_day, utc
from ordertide.jobs import reporting
from ordertide.operators import movers, rollups
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import REPORT_WINDOWS, QueryRun


def top_industry_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three industries whose 24-hour mean amount differs most from their 30-day mean."""
    order_table = QueryRun(spark, data_dir).stored_orders()
    report = reporting.report_top_movers(spark, order_table.path, REPORT_WINDOWS.as_of)
    return report.select("industry", "difference")


TOP_INDUSTRY_MOVERS_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, abs(past.mean - recent.mean) AS difference
FROM (SELECT industry, avg(amount) AS mean FROM counted WHERE {sql.IN_HISTORY} GROUP BY 1) past
JOIN (SELECT industry, avg(amount) AS mean FROM counted WHERE {sql.IN_RECENT} GROUP BY 1) recent
USING (industry) ORDER BY round(difference, 9) DESC, industry LIMIT 3
"""


def industry_average_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's mean order amount since midnight 30 days ago."""
    return movers.compute_history_average(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


INDUSTRY_AVERAGE_30_DAYS_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, count(*) AS order_count, avg(amount) AS amount_avg
FROM counted WHERE {sql.IN_HISTORY} GROUP BY industry
"""


def industry_average_24_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's mean order amount over the last 24 hours."""
    return movers.compute_recent_average(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


INDUSTRY_AVERAGE_24_HOURS_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, count(*) AS order_count, avg(amount) AS amount_avg
FROM counted WHERE {sql.IN_RECENT} GROUP BY industry
"""


def industry_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed and relative change in each industry's mean, including inactive ones."""
    return movers.compute_mean_change(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


INDUSTRY_CHANGE_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, count(*) AS history_count, avg(amount) AS history_avg,
       count(*) FILTER {sql.IN_RECENT} AS recent_count,
       avg(amount) FILTER {sql.IN_RECENT} AS recent_avg,
       recent_avg - history_avg AS change, abs(change) AS difference,
       CASE WHEN history_avg > 0 THEN change / history_avg END AS relative_change
FROM counted WHERE {sql.IN_HISTORY} GROUP BY industry
"""


def top_movers_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three industries whose 24-hour turnover differs most from their daily mean."""
    return movers.get_turnover_movers(
        QueryRun(spark, data_dir).table("industry_orders"), REPORT_WINDOWS
    )


TOP_MOVERS_BY_TURNOVER_SQL = f"""
WITH {sql.ENRICHED}
SELECT industry, sum(amount) / 30.5 AS daily_avg,
       sum(amount) FILTER {sql.IN_RECENT} AS recent_total,
       abs(recent_total - daily_avg) AS difference
FROM counted WHERE {sql.IN_HISTORY} GROUP BY industry HAVING recent_total IS NOT NULL
ORDER BY round(difference, 9) DESC, industry LIMIT 3
"""


def daily_industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a count and sum per date and industry, so any date range's mean can be derived."""
    run = QueryRun(spark, data_dir)
    return reporting.store_rollup(run.table("industry_orders"), run.path("rollup"))


DAILY_INDUSTRY_ROLLUP_SQL = f"""
WITH {sql.ENRICHED}
SELECT date, industry, count(*) AS order_count, sum(amount) AS amount_total
FROM counted GROUP BY ALL
"""


def upsert_industry_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 30-day baselines for three days; the last day's noon run replaces its midnight run."""
    run = QueryRun(spark, data_dir)
    orders = run.table("industry_orders")
    noon = REPORT_WINDOWS.as_of
    for as_of in (noon - 2 * DAY, noon - DAY, start_of_day(noon.date()), noon):
        baselines = reporting.store_baseline(orders, as_of, run.path("baselines"))
    return baselines


UPSERT_INDUSTRY_BASELINE_SQL = f"""
WITH {sql.ENRICHED}
SELECT as_of::date AS as_of_date, industry, as_of, count(*) AS order_count,
       avg(amount) AS amount_avg
FROM generate_series(timestamp '2024-05-29 12:00', {sql.NOW}, INTERVAL 1 DAY) runs(as_of)
JOIN counted ON timestamp BETWEEN as_of::date - 30 AND as_of GROUP BY ALL
"""


def daily_dashboard_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job for three days, storing each day's baseline and top three movers."""
    run = QueryRun(spark, data_dir)
    orders = run.table("industry_orders")
    baseline_path = run.path("baselines")
    for days_ago in (2, 1, 0):
        windows = ReportWindows(REPORT_WINDOWS.as_of - days_ago * DAY)
        reporting.store_baseline(orders, windows.as_of, baseline_path)
        reports = reporting.store_daily_report(
            orders, windows, baseline_path, run.path("reports")
        )
    return reports


def _build_reports_sql(first_as_of: str, interval: str) -> str:
    return f"""
WITH {sql.ENRICHED},
reports AS (
    SELECT as_of, industry, avg(amount) AS history_avg,
           avg(amount) FILTER (timestamp >= as_of - INTERVAL 24 HOUR) AS recent_avg,
           abs(recent_avg - history_avg) AS difference
    FROM generate_series(timestamp '{first_as_of}', {sql.NOW}, INTERVAL {interval}) runs(as_of)
    JOIN counted ON timestamp BETWEEN as_of::date - 30 AND as_of
    GROUP BY as_of, industry HAVING recent_avg IS NOT NULL
),
ranked AS (
    SELECT row_number() OVER (PARTITION BY as_of ORDER BY round(difference, 9) DESC, industry)::int
           AS rank, *
    FROM reports QUALIFY rank <= 3
)"""


DAILY_DASHBOARD_TOP_MOVERS_SQL = f"""{_build_reports_sql("2024-05-29 12:00", "1 DAY")}
SELECT as_of::date AS report_date, * EXCLUDE (as_of) FROM ranked
"""


def top_movers_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movers, reading history from the daily rollup instead of the orders."""
    run = QueryRun(spark, data_dir)
    orders = run.table("industry_orders")
    rollup_path = run.path("rollup")
    completed_days = date_range(
        REPORT_WINDOWS.history_start.date(), REPORT_WINDOWS.as_of.date() - DAY
    )
    reporting.store_rollup(orders, rollup_path, completed_days)
    return reporting.report_from_rollup(orders, rollup_path, REPORT_WINDOWS)


TOP_MOVERS_FROM_ROLLUP_SQL = f"""{_build_reports_sql("2024-05-31 12:00", "1 DAY")}
SELECT * EXCLUDE (rank, as_of) FROM ranked
"""


def top_movers_hourly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three movers as of every hour over two months, to backfill a dashboard."""
    orders = QueryRun(spark, data_dir).table("industry_orders")
    return rollups.replay_hourly_top_movers(
        orders, ReportWindows(utc("2024-04-01")), REPORT_WINDOWS.as_of
    )


TOP_MOVERS_HOURLY_REPLAY_SQL = f"""{_build_reports_sql("2024-04-01", "1 HOUR")}
SELECT * EXCLUDE (rank) FROM ranked
"""


def rolling_industry_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's rolling 30-day mean and daily mean for every historical date."""
    rollup = rollups.build_daily_rollup(
        QueryRun(spark, data_dir).table("industry_orders")
    )
    return rollups.compute_rolling_baseline(
        rollup, date(2024, 3, 1), REPORT_WINDOWS.as_of.date()
    )


ROLLING_INDUSTRY_BASELINE_SQL = f"""
WITH {sql.ENRICHED}
SELECT today::date AS date, industry, count(*) AS window_count, avg(amount) AS window_avg,
       count(*) FILTER (counted.date = today) AS day_count,
       avg(amount) FILTER (counted.date = today) AS day_avg
FROM generate_series(date '2024-03-01', date '2024-05-31', INTERVAL 1 DAY) calendar(today)
JOIN counted ON counted.date BETWEEN today::date - 30 AND today::date GROUP BY today, industry
"""


def split_industry_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily industry turnover, in full and allocated evenly to avoid double counting."""
    run = QueryRun(spark, data_dir)
    return rollups.split_turnover(run.table("order_history"), run.profiles())


SPLIT_INDUSTRY_TURNOVER_SQL = f"""
WITH {sql.HISTORY}, {sql.PROFILES}
SELECT date, industry, count(*) AS order_count, sum(amount) AS full_total,
       sum(amount / parts) AS split_total
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS parts
      FROM history LEFT JOIN bridge USING (customer_id))
WHERE isfinite(amount) AND date IS NOT NULL GROUP BY ALL
"""


def industry_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by day, week and month, per industry and overall, counting each order once."""
    return rollups.compute_calendar_totals(
        QueryRun(spark, data_dir).table("industry_orders")
    )


INDUSTRY_CALENDAR_TOTALS_SQL = f"""
WITH {sql.ENRICHED}
SELECT grain, date_trunc(grain, date)::date AS period_start, industry, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount) AS amount_total
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain
      FROM (FROM counted UNION SELECT * REPLACE (NULL AS industry) FROM counted))
WHERE order_id IS NOT NULL GROUP BY ALL
"""
