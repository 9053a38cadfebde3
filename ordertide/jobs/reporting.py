"""Scheduled reports: the daily rollup, the baseline and the dashboard's top movers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import ReportWindows, now
from ordertide.jobs.maintenance import refresh_orders
from ordertide.operators import movers
from ordertide.operators.estimates import build_customer_sketches
from ordertide.operators.ranking import get_top_n_per_group
from ordertide.operators.rollups import build_daily_rollup, compute_baseline_from_rollup
from ordertide.sources import folders
from ordertide.sources.database import Target, open_dated_target
from ordertide.sources.tables import Dates, open_existing_order_table

ROLLUP_SCHEMA = "date date, industry string, order_count bigint, amount_total double"
BASELINE_SCHEMA = "as_of_date date, industry string, as_of timestamp, order_count bigint, amount_avg double"
DAILY_REPORT_SCHEMA = f"report_date date, rank int, {schemas.MOVER}"


def read_orders(
    spark: SparkSession, source: str, dates: Dates | None = None
) -> DataFrame:
    """Read enriched orders from a folder or, if ``source`` is not a path, a registered table."""
    if "/" in source or folders.exists(spark, source):
        return open_existing_order_table(spark, source).read(dates)
    orders = refresh_orders(spark, source, dates)
    return orders if dates is None else orders.filter(F.col("date").isin(list(dates)))


def report_top_movers(
    spark: SparkSession,
    source: str,
    as_of: datetime | None = None,
    history_days: int = 30,
    recent_hours: int = 24,
    count: int = 3,
) -> DataFrame:
    """Return the top-moving industries at ``as_of`` (default: now) from a table or folder."""
    windows = ReportWindows(as_of or now(), history_days, recent_hours)
    return movers.get_top_movers(
        read_orders(spark, source, windows.dates), windows, count
    )


def store_rollup(
    enriched: DataFrame, target: Target, dates: Dates | None = None
) -> DataFrame:
    """Recompute the daily rollup for ``dates`` (default: all with orders) and return the table."""
    table = open_dated_target(enriched.sparkSession, target, ROLLUP_SCHEMA)
    if dates is not None:
        enriched = enriched.filter(F.col("date").isin(list(dates)))
    table.replace_dates(build_daily_rollup(enriched), dates or ())
    return table.read()


def report_from_rollup(
    enriched: DataFrame, rollup: Target, windows: ReportWindows, count: int = 3
) -> DataFrame:
    """Compute exact top movers from the stored rollup, reading 2 order partitions instead of 31."""
    stored = open_dated_target(enriched.sparkSession, rollup, ROLLUP_SCHEMA).read(
        windows.dates
    )
    baseline = compute_baseline_from_rollup(stored, enriched, windows)
    recent = movers.compute_recent_average(enriched, windows)
    return movers.get_top_changes(movers.compare_to_baseline(recent, baseline), count)


def store_customer_sketches(enriched: DataFrame, folder: str) -> DataFrame:
    """Store a customer sketch per date and industry in ``enriched``, and return the full table."""
    table = open_dated_target(
        enriched.sparkSession, folder, "date date, industry string, sketch binary"
    )
    table.replace_dates(build_customer_sketches(enriched))
    return table.read()


def store_baseline(
    enriched: DataFrame, as_of: datetime, target: Target, history_days: int = 30
) -> DataFrame:
    """Overwrite the day's baseline (historical mean per industry) and return all baselines."""
    windows = ReportWindows(as_of, history_days)
    today = windows.as_of.date()
    as_of_columns = {"as_of_date": F.lit(today), "as_of": F.lit(windows.as_of)}
    table = _get_baseline_table(enriched.sparkSession, target)
    table.replace_dates(
        movers.compute_history_average(enriched, windows).withColumns(as_of_columns),
        [today],
    )
    return table.read()


def read_latest_baseline(
    spark: SparkSession, baselines: Target, as_of: datetime
) -> DataFrame:
    """Return the latest stored baseline at or before ``as_of``."""
    if isinstance(baselines, str) and not folders.exists(spark, baselines):
        raise FileNotFoundError(f"There are no baselines at {baselines}")
    eligible = (
        _get_baseline_table(spark, baselines).read().filter(F.col("as_of") <= as_of)
    )
    return eligible.filter(F.col("as_of") == eligible.agg(F.max("as_of")).scalar())


def store_daily_report(
    enriched: DataFrame,
    windows: ReportWindows,
    baselines: Target,
    target: Target,
    count: int = 3,
) -> DataFrame:
    """Compare recent orders to the day's stored baseline, and store the ranked top movers.

    Only orders in the recent window are read. Returns the reports for all dates. A missing
    baseline raises ``FileNotFoundError`` and leaves the stored reports unchanged.
    """
    spark = enriched.sparkSession
    today = windows.as_of.date()
    if not _get_baseline_table(spark, baselines).covers(today):
        raise FileNotFoundError(f"There is no stored baseline for {today}")
    recent = movers.compute_recent_average(enriched, windows)
    changes = movers.compare_to_baseline(
        recent, _get_baseline_table(spark, baselines).read([today])
    )
    top_movers = movers.get_top_changes(changes, count).withColumn(
        "report_date", F.lit(today)
    )
    table = open_dated_target(spark, target, DAILY_REPORT_SCHEMA, "report_date")
    ranked = get_top_n_per_group(
        top_movers, "report_date", movers.order_by_difference(), count
    )
    table.replace_dates(ranked, [today])
    return table.read()


def _get_baseline_table(spark: SparkSession, target: Target):
    return open_dated_target(spark, target, BASELINE_SCHEMA, "as_of_date")
