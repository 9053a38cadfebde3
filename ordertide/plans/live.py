"""Streaming metrics and alerts computed from the order stream."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.clock import DAY, start_of_day, utc
from ordertide.jobs.reporting import store_baseline
from ordertide.operators.products import with_product_names
from ordertide.plans import shared_sql as sql
from ordertide.plans.run import LIVE_SINCE, REPORT_WINDOWS, QueryRun
from ordertide.sources.database import open_snapshot_target
from ordertide.streaming import live_report, monitors, totals
from ordertide.streaming.dashboard import Dashboard
from ordertide.streaming.profiles import PointInTimeCustomerLookup

# The dashboard keeps refreshing for a few days after the last message arrives.
DASHBOARD_UNTIL = utc("2024-06-04")


def live_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top three movers by comparing the stream's last 24 hours to a stored baseline."""
    run = QueryRun(spark, data_dir)
    baseline_path = run.path("baselines")
    report_path = run.path("report")
    store_baseline(
        run.table("industry_orders"),
        start_of_day(REPORT_WINDOWS.as_of.date()),
        baseline_path,
    )
    run.replay(
        lambda stream: live_report.start_live_report(
            stream,
            run.profiles(),
            baseline_path,
            report_path,
            run.checkpoint,
            clock=lambda: REPORT_WINDOWS.as_of,
            interval=None,
        )
    )
    return (
        open_snapshot_target(spark, report_path, live_report.LIVE_REPORT_SCHEMA)
        .read()
        .drop("as_of")
    )


LIVE_TOP_MOVERS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}, {sql.ENRICHED}
SELECT industry, history_avg, recent_avg, abs(recent_avg - history_avg) AS difference
FROM (SELECT industry, avg(amount) AS history_avg FROM counted
      WHERE timestamp BETWEEN '2024-05-01' AND '2024-05-31' GROUP BY industry)
JOIN (SELECT industry, avg(amount) AS recent_avg FROM accepted JOIN bridge USING (customer_id)
      WHERE {sql.IN_RECENT} GROUP BY industry)
USING (industry) ORDER BY round(difference, 9) DESC, industry LIMIT 3
"""


def scheduled_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the baseline daily and store the top three every two minutes, even when idle."""
    return _run_dashboard(spark, data_dir).reports.read().drop("date")


# Each order is added to a running total when it enters the window and subtracted when it expires.
_STANDINGS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}, {sql.ENRICHED},
known AS (
    SELECT industry, amount, timestamp, timestamp AS counts_from FROM counted
    UNION ALL
    SELECT industry, amount, timestamp, greatest(timestamp, received_at)
    FROM accepted JOIN bridge USING (customer_id)
),
refreshes(refreshed_at) AS (
    FROM generate_series(timestamp '2024-05-25', timestamp '2024-06-04', INTERVAL 2 MINUTE)
),
baselines AS (
    SELECT refreshed_at::date AS date, industry, avg(amount) AS history_avg
    FROM refreshes
    JOIN known ON counts_from <= refreshed_at AND timestamp >= refreshed_at - INTERVAL 30 DAY
    WHERE refreshed_at = refreshed_at::date GROUP BY ALL
),
stays AS (
    SELECT *, timestamp + INTERVAL 24 HOUR + INTERVAL 1 MICROSECOND AS stops FROM known
    WHERE counts_from < stops
),
running AS (
    SELECT industry, moment, sum(sum(step)) OVER timeline AS orders,
           sum(sum(step * amount::decimal(30, 12))) OVER timeline AS total
    FROM (SELECT industry, amount, counts_from AS moment, 1::tinyint AS step FROM stays
          UNION ALL SELECT industry, amount, stops, -1::tinyint FROM stays)
    GROUP BY industry, moment WINDOW timeline AS (PARTITION BY industry ORDER BY moment)
),
changes AS (
    SELECT refreshed_at, due.industry, history_avg, total::double / orders AS recent_avg,
           abs(recent_avg - history_avg) AS difference
    FROM (FROM refreshes JOIN baselines ON date = refreshed_at::date) due
    ASOF JOIN running ON due.industry = running.industry AND refreshed_at >= moment
    WHERE orders > 0
),
standings AS (
    SELECT *, row_number() OVER (
        PARTITION BY refreshed_at ORDER BY round(difference, 9) DESC, industry)::int AS rank
    FROM changes QUALIFY rank <= 3
)"""

SCHEDULED_TOP_MOVERS_SQL = f"""{_STANDINGS_SQL}
SELECT refreshed_at AS as_of, rank, industry, history_avg, recent_avg, difference
FROM refreshes LEFT JOIN standings USING (refreshed_at)
"""


def stream_top_movers_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event when an industry enters, leaves or changes rank in the stored top three."""
    return _run_dashboard(spark, data_dir).notices.read().drop("date")


STREAM_TOP_MOVERS_CHANGE_FEED_SQL = f"""{_STANDINGS_SQL}
SELECT refreshed_at, industry,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'rose' ELSE 'fell' END AS movement,
       previous_rank, rank, difference
FROM standings
FULL JOIN (SELECT refreshed_at + INTERVAL 2 MINUTE AS refreshed_at, industry, rank AS previous_rank
           FROM standings) USING (refreshed_at, industry)
WHERE rank IS DISTINCT FROM previous_rank AND refreshed_at IN (FROM refreshes)
"""


def repair_late_rollup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update only the dates of an existing rollup affected by late or new streamed orders."""
    run = QueryRun(spark, data_dir)
    output_path = run.path("rollup")
    totals.seed_rollup_repair(run.table("industry_orders"), output_path)
    run.replay(
        lambda stream: totals.start_rollup_repair(
            stream, run.profiles(), output_path, run.checkpoint, None
        )
    )
    return totals.open_rollup_table(spark, output_path).read().drop("batch")


REPAIR_LATE_ROLLUP_DAYS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}, {sql.ENRICHED}
SELECT date, industry, count(*) AS order_count, sum(amount) AS amount_total,
       count(message_id) AS added_count
FROM (SELECT date, industry, amount, message_id FROM accepted JOIN bridge USING (customer_id)
      UNION ALL SELECT date, industry, amount, NULL FROM counted)
GROUP BY ALL
"""


def stream_hourly_industry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals per industry, quarantining too-late and future-dated orders."""
    run = QueryRun(spark, data_dir)
    output_path = run.path("hours")
    quarantine_path = run.path("untimely")
    run.replay(
        lambda stream: totals.start_hourly_totals(
            stream,
            run.profiles(),
            output_path,
            quarantine_path,
            run.checkpoint,
            interval=None,
        )
    )
    return totals.open_hourly_table(spark, output_path).read().drop("batch", "date")


STREAM_HOURLY_INDUSTRY_TOTALS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT date_trunc('hour', timestamp) AS hour_start, industry, count(*) AS order_count,
       sum(amount) AS amount_total, avg(amount) AS amount_avg
FROM accepted JOIN bridge USING (customer_id)
WHERE timestamp BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
GROUP BY ALL
"""


def stream_sliding_industry_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each industry's 24-hour mean amount, sliding hourly and including late orders."""
    run = QueryRun(spark, data_dir)
    output_path = run.path("windows")
    run.replay(
        lambda stream: totals.start_sliding_average(
            stream, run.profiles(), output_path, run.checkpoint, interval=None
        )
    )
    return (
        totals.open_sliding_table(spark, output_path)
        .read()
        .drop("amount_total", "batch", "date")
    )


STREAM_SLIDING_INDUSTRY_AVERAGE_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT date_trunc('hour', timestamp) + to_hours(ahead) AS window_end, industry,
       count(*) AS order_count, avg(amount) AS amount_avg
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM accepted) JOIN bridge USING (customer_id)
GROUP BY ALL
"""


def stream_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed order lines into daily volume and turnover per product."""
    run = QueryRun(spark, data_dir)
    output_path = run.path("demand")
    run.replay(
        lambda stream: totals.start_product_demand(
            stream, output_path, run.checkpoint, None
        )
    )
    demand = with_product_names(
        totals.open_demand_table(spark, output_path).read(), run.table("products")
    )
    return demand.select(
        "date", "product_id", "product_name", "line_count", "volume", "turnover"
    )


STREAM_PRODUCT_DEMAND_SQL = f"""
WITH {sql.MESSAGES}, {sql.CATALOGUE}
SELECT date, product_id, product_name, count(*) AS line_count, sum(line.volume)::bigint AS volume,
       sum(line.volume * line.price) AS turnover
FROM (SELECT date, unnest(order_lines, recursive := true) FROM accepted) line
LEFT JOIN catalogue USING (product_id)
WHERE product_id IS NOT NULL AND line.volume IS NOT NULL AND line.price IS NOT NULL GROUP BY ALL
"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's streamed orders so that a split purchase counts as one."""
    run = QueryRun(spark, data_dir)
    session_log = monitors.SessionLog(spark, run.path("sessions"))
    run.replay(lambda stream: session_log.start(stream, interval=None))
    return session_log.read()


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH {sql.MESSAGES},
starts AS (
    SELECT customer_id, timestamp AS first_ts FROM accepted
    QUALIFY coalesce(timestamp - lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp)
                     > INTERVAL 30 MINUTE, true)
)
SELECT starts.customer_id, first_ts, max(timestamp) AS last_ts, count(*) AS order_count,
       sum(amount) AS amount_total
FROM accepted
ASOF JOIN starts ON accepted.customer_id = starts.customer_id AND timestamp >= first_ts
GROUP BY ALL
"""


def stream_large_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on streamed orders far above their industry's mean in the 30 days before the stream."""
    run = QueryRun(spark, data_dir)
    thresholds = _build_alert_thresholds(run)
    output_path = run.path("alerts")
    run.replay(
        lambda stream: monitors.start_large_order_alerts(
            stream,
            run.profiles(),
            thresholds,
            output_path,
            run.checkpoint,
            interval=None,
        )
    )
    return (
        monitors.open_alert_table(spark, output_path).read().drop("timestamp", "date")
    )


STREAM_LARGE_ORDER_ALERTS_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}, {sql.ENRICHED}
SELECT message_id, industry, order_id, customer_id, amount, threshold
FROM accepted JOIN bridge USING (customer_id)
JOIN (SELECT industry, avg(amount) + 4 * stddev_pop(amount) AS threshold FROM counted
      WHERE date BETWEEN '2024-04-25' AND '2024-05-24' GROUP BY industry) USING (industry)
WHERE amount > threshold
"""


def stream_industry_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect order gaps of over an hour per industry, since an outage looks like a sales drop."""
    run = QueryRun(spark, data_dir)
    inactivity_log = monitors.InactivityLog(spark, run.path("silences"))
    run.replay(
        lambda stream: inactivity_log.start(stream, run.profiles(), interval=None)
    )
    return inactivity_log.read()


STREAM_INDUSTRY_SILENCES_SQL = f"""
WITH {sql.MESSAGES}, {sql.PROFILES}
SELECT industry, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY industry ORDER BY received_at) AS silent_until
FROM accepted JOIN bridge USING (customer_id) GROUP BY industry, received_at
QUALIFY coalesce(silent_until, (SELECT max(received_at) FROM decoded))
        > silent_from + INTERVAL 60 MINUTE
"""


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter customers with a fixed-size sketch, at a 0.5% stream share threshold."""
    run = QueryRun(spark, data_dir)
    tracker = monitors.HeavyHitterTracker(spark, run.path("heavy"))
    run.replay(lambda stream: tracker.start(stream, interval=None))
    return tracker.read()


def monitor_industries_with_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all live industry metrics in one job, refreshing customers on each delivery."""
    run = QueryRun(spark, data_dir)
    monitor = monitors.IndustryMonitor(spark, run.path("monitor"))
    thresholds = _build_alert_thresholds(run)
    customer_lookup = PointInTimeCustomerLookup(
        run.deliveries, run.table("customer_list")
    )
    run.replay(
        lambda stream: monitor.start(stream, customer_lookup, thresholds, None),
        deliveries=True,
    )
    return monitor.read()


MONITOR_INDUSTRIES_WITH_REFRESH_SQL = f"""
WITH {sql.MESSAGES}, {sql.ERAS}, {sql.ENRICHED},
thresholds AS (
    SELECT industry, avg(amount) + 4 * stddev_pop(amount) AS threshold FROM counted
    WHERE date BETWEEN '2024-04-25' AND '2024-05-24' GROUP BY industry
),
hours AS (
    SELECT date_trunc('hour', timestamp) AS hour_start, industry, count(*) AS order_count,
           sum(amount) AS amount_total, count(*) FILTER (amount > threshold) AS alert_count
    FROM accepted JOIN held USING (customer_id) LEFT JOIN thresholds USING (industry)
    WHERE since <= received_at AND received_at < until GROUP BY ALL
)
SELECT * EXCLUDE (alert_count),
       sum(amount_total) OVER last_day / sum(order_count) OVER last_day AS sliding_avg, alert_count
FROM hours
WINDOW last_day AS (PARTITION BY industry ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
"""


def _build_alert_thresholds(run: QueryRun) -> DataFrame:
    return monitors.compute_alert_thresholds(
        run.table("industry_orders"), LIVE_SINCE - 30 * DAY, LIVE_SINCE
    )


def _run_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    run = QueryRun(spark, data_dir)
    dashboard = Dashboard(spark, run.path("dashboard"), LIVE_SINCE)
    dashboard.seed(run.table("industry_orders"))
    run.replay(
        lambda stream: dashboard.start(
            stream, run.profiles(), lambda: DASHBOARD_UNTIL, None
        )
    )
    return dashboard
