"""Command-line interface for running jobs from a shell, a scheduler or ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, HOUR, ReportWindows, start_of_day, now, utc
from ordertide.jobs import loading, maintenance, publishing, reporting
from ordertide.operators.customers import build_customer_profiles
from ordertide.plans.catalog import get_named_queries
from ordertide.session import build_session
from ordertide.sources.database import Database, Target
from ordertide.sources.deliveries import DeliveryFolder
from ordertide.sources.files import CsvFiles, read_customers, read_lines
from ordertide.sources.messages import Channel, open_channel
from ordertide.sources.scratch import create_scratch_folder
from ordertide.streaming import enrichment, monitors
from ordertide.streaming.dashboard import Dashboard
from ordertide.streaming.live_report import start_live_report
from ordertide.streaming.profiles import CustomerFile
from ordertide.streaming.runner import DEFAULT_INTERVAL, TriggerInterval
from ordertide.streaming.warehouse import Warehouse

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def target(text: str) -> Target:
    """Parse a target: a directory, ``jdbc:...#table`` or ``jdbc:...#table:TYPE``.

    ``TYPE`` is the SQL type used for text columns if the table has to be created.
    """
    if not text.startswith("jdbc:"):
        return text
    url, separator, table = text.rpartition("#")
    if not separator:
        raise argparse.ArgumentTypeError(
            "a database target is written as jdbc:...#table"
        )
    table, _, text_type = table.partition(":")
    return Database(url, table, text_type=text_type or Database.text_type)


def interval(text: str) -> TriggerInterval:
    return None if text == "once" else timedelta(seconds=float(text))


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# An option without a default is required.
OPTIONS = {
    "as-of": dict(
        type=utc, default=None, help="an instant, UTC unless stated; by default now"
    ),
    "baselines": dict(
        type=target, help="where the baselines are: a folder or jdbc:...#table"
    ),
    "channel": dict(help="the order feed: kafka://host:port/topic or a folder"),
    "channel-option": dict(
        type=setting,
        action="append",
        default=[],
        help="NAME=VALUE for Spark's connector",
    ),
    "checkpoint": dict(help="folder from which the stream resumes after a stop"),
    "count": dict(type=int, default=3, help="number of industries to report"),
    "customers": dict(help="customer CSV file, or a folder of them"),
    "data": dict(help="folder with one <name>.parquet per table"),
    "date": dict(
        type=date.fromisoformat, action="append", default=None, help="only this date"
    ),
    "days": dict(type=int, default=30, help="length of the history period"),
    "deliveries": dict(help="folder in which the customer deliveries are kept"),
    "file-mb": dict(type=int, default=256, help="size to aim at for each file"),
    "files": dict(help="text file, or a folder of them"),
    "first-date": dict(type=date.fromisoformat, help="first date with orders"),
    "history": dict(help="JSON Lines file of orders, or a folder of them"),
    "hours": dict(type=int, default=24, help="length of the recent period"),
    "interval": dict(
        type=interval,
        default=DEFAULT_INTERVAL,
        help="seconds between batches, or 'once' to catch up and end",
    ),
    "last-date": dict(type=date.fromisoformat, help="last date with orders"),
    "max-per-day": dict(type=int, default=None, help="most orders on one date"),
    "multi-line": dict(
        action="store_true",
        default=False,
        help="allow line breaks in quoted fields of sound files",
    ),
    "name": dict(
        choices=get_named_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
    "orders": dict(help="the order table: a folder or, for reports, a table name"),
    "output": dict(help="folder to write to"),
    "products": dict(help="product CSV file, or a folder of them"),
    "rejects": dict(
        default=None, help="folder in which to keep the lines that are no order"
    ),
    "save-to": dict(default=None, help="new folder for the whole result, as Parquet"),
    "seed": dict(type=int, default=0, help="the same seed gives the same orders"),
    "set-aside": dict(help="folder for what is rejected or changed, with the reason"),
    "since": dict(type=utc, help="the instant of the first report"),
    "start": dict(default="earliest", help="'earliest', 'latest' or an arrival time"),
    "table": dict(help="name of the table in the catalog"),
    "target": dict(
        type=target, help="where to store the result: a folder or jdbc:...#table"
    ),
}

COMMANDS: dict[Command, list[str]] = {}


def register_command(options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the listed ``OPTIONS``."""

    def decorator(func: Command) -> Command:
        COMMANDS[func] = options.split()
        return func

    return decorator


@register_command(
    "channel channel-option start customers multi-line output set-aside checkpoint interval"
)
def enrich(spark: SparkSession, args: Arguments) -> None:
    """Stream the order feed into the date-partitioned table of orders per industry."""
    paths = _get_customer_files(args), args.output, args.set_aside, args.checkpoint
    stream = enrichment.start_enrichment(
        spark, _open_channel_from_args(args), *paths, args.start, args.interval
    )
    stream.awaitTermination()


@register_command("customers multi-line output set-aside")
def requeue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move the orders that enrich set aside, and that now find an industry, to its table."""
    requeued_df = enrichment.requeue(
        _profiles(spark, args), args.output, args.set_aside
    )
    return requeued_df.groupBy("industry").count()


@register_command("customers multi-line deliveries as-of")
def deliver(spark: SparkSession, args: Arguments) -> None:
    """Keep a customer file as the delivery that is in force from an instant on."""
    customers_df = read_customers(spark, _get_customer_files(args))
    delivered_at = F.lit(args.as_of or now())
    DeliveryFolder(args.deliveries).add(
        customers_df.withColumn("delivered_at", delivered_at)
    )


@register_command(
    "channel channel-option start deliveries output set-aside checkpoint interval"
)
def enrich_by_delivery(spark: SparkSession, args: Arguments) -> None:
    """Like enrich, but from the delivery that was in force when each message arrived."""
    inputs = _open_channel_from_args(args).stream(spark, args.start), DeliveryFolder(
        args.deliveries
    )
    paths = args.output, args.set_aside, args.checkpoint
    enrichment.start_refreshed_enrichment(
        *inputs, *paths, args.interval
    ).awaitTermination()


@register_command("files customers multi-line output set-aside")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Add the orders of JSON Lines files to the table of orders per industry."""
    loading.backfill(
        spark, args.files, _get_customer_files(args), args.output, args.set_aside
    )


@register_command("orders as-of days hours count")
def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the industries whose mean order amount moved most."""
    periods = args.as_of, args.days, args.hours
    return reporting.report_top_movers(spark, args.orders, *periods, args.count)


@register_command(
    "history channel channel-option customers multi-line output as-of days hours count"
)
def update(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill, catch up with the feed and report in one go, counting each order once."""
    warehouse = Warehouse(spark, args.output)
    messages_df = _open_channel_from_args(args).stream(spark)
    profiles_df = _profiles(spark, args)
    rejects_path = f"{args.output}/rejected/history"
    with loading.orders_on_lines(
        read_lines(spark, args.history), rejects_path
    ) as history_df:
        return warehouse.update(
            history_df, messages_df, profiles_df, _get_report_windows(args), args.count
        )


@register_command("orders target date")
def rollup(spark: SparkSession, args: Arguments) -> None:
    """Store, or repair, the count and sum per date and industry."""
    orders_df = reporting.read_orders(spark, args.orders, args.date)
    reporting.store_rollup(orders_df, args.target, args.date)


@register_command("orders baselines as-of days")
def baseline(spark: SparkSession, args: Arguments) -> None:
    """Store each industry's historical mean for the day."""
    windows = ReportWindows(args.as_of or now(), args.days)
    orders_df = reporting.read_orders(spark, args.orders, windows.dates)
    reporting.store_baseline(orders_df, windows.as_of, args.baselines, args.days)


@register_command("orders baselines target as-of hours count")
def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Store the day's top movers against the day's baseline."""
    windows = ReportWindows(args.as_of or now(), recent_hours=args.hours)
    orders_df = reporting.read_orders(spark, args.orders, windows.recent_dates)
    reporting.store_daily_report(
        orders_df, windows, args.baselines, args.target, args.count
    )


@register_command(
    "channel channel-option start customers multi-line baselines target checkpoint interval"
    " hours count"
)
def live(spark: SparkSession, args: Arguments) -> None:
    """Keep the top movers up to date from the feed, against the newest baseline."""
    start_live_report(
        _open_channel_from_args(args).stream(spark, args.start),
        CustomerFile(spark, _get_customer_files(args)),
        args.baselines,
        args.target,
        args.checkpoint,
        recent_hours=args.hours,
        count=args.count,
        interval=args.interval,
    ).awaitTermination()


@register_command(
    "channel channel-option customers multi-line orders since output interval days hours count"
)
def schedule(spark: SparkSession, args: Arguments) -> None:
    """Starting from past orders, store baselines, reports and change notices by the clock."""
    report_options = dict(
        history=args.days * DAY, recent=args.hours * HOUR, count=args.count
    )
    job = Dashboard(spark, args.output, args.since, **report_options)
    job.seed(reporting.read_orders(spark, args.orders))
    customer_lookup = CustomerFile(
        spark, _get_customer_files(args), f"{args.output}/rejected"
    )
    job.start(
        _open_channel_from_args(args).stream(spark),
        customer_lookup,
        interval=args.interval,
    ).awaitTermination()


@register_command(
    "channel channel-option start customers multi-line orders as-of days output interval"
)
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep hourly, sliding and daily figures, large-order alerts and silences per industry."""
    windows = ReportWindows(args.as_of or now(), args.days)
    history_df = reporting.read_orders(spark, args.orders, windows.dates)
    thresholds = monitors.compute_alert_thresholds(
        history_df, windows.history_start, start_of_day(windows.as_of.date())
    )
    customer_lookup = CustomerFile(
        spark, _get_customer_files(args), f"{args.output}/rejected"
    )
    job = monitors.IndustryMonitor(spark, args.output)
    messages_df = _open_channel_from_args(args).stream(spark, args.start)
    job.start(
        messages_df, customer_lookup, thresholds, args.interval
    ).awaitTermination()


@register_command("files output set-aside")
def load_customers(spark: SparkSession, args: Arguments) -> None:
    """Load customer CSV files as one row per customer."""
    loading.load_customers(read_lines(spark, args.files), args.output, args.set_aside)


@register_command("files output set-aside")
def load_products(spark: SparkSession, args: Arguments) -> None:
    """Upsert product CSV files into the product table."""
    loading.load_products(read_lines(spark, args.files), args.output, args.set_aside)


@register_command("files output set-aside")
def load_orders(spark: SparkSession, args: Arguments) -> None:
    """Load JSON Lines files into a table of nested orders."""
    loading.load_orders(read_lines(spark, args.files), args.output, args.set_aside)


@register_command("orders output")
def export(spark: SparkSession, args: Arguments) -> None:
    """Write a folder of nested orders, as made by load-orders, as JSON Lines."""
    publishing.export_history(spark.read.parquet(args.orders), args.output)


@register_command(
    "customers products multi-line first-date last-date output max-per-day seed"
)
def generate(spark: SparkSession, args: Arguments) -> None:
    """Write a synthetic order history as JSON Lines."""
    csv_sources = _get_customer_files(args), CsvFiles(args.products, args.multi_line)
    dates = args.first_date, args.last_date
    publishing.generate_history(
        spark, *csv_sources, *dates, args.output, args.max_per_day, args.seed
    )


@register_command("history channel channel-option rejects")
def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send the orders of history files to the feed, each once and in the order of time."""
    rejects_path = args.rejects or create_scratch_folder(spark, "rejects").path
    outcomes_df = publishing.replay_history(
        spark, args.history, _open_channel_from_args(args), rejects_path
    )
    return outcomes_df.groupBy("outcome").count()


@register_command("orders table")
def register(spark: SparkSession, args: Arguments) -> None:
    """Define an external table over the order folder, or let it find new dates."""
    maintenance.register_orders(spark, args.table, args.orders)


@register_command("orders file-mb date")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the order folder's small files and drop rows that are stored twice."""
    maintenance.compact_orders(spark, args.orders, args.file_mb * 2**20, args.date)


@register_command("orders output as-of days")
def archive(spark: SparkSession, args: Arguments) -> None:
    """Move the dates that the report no longer needs from the order folder to an archive."""
    today = (args.as_of or now()).date()
    maintenance.archive_orders(spark, args.orders, args.output, today, args.days)


@register_command("orders customers multi-line set-aside")
def restate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move the orders in the folder to their customers' current industries."""
    changes_df = maintenance.restate_orders(
        _profiles(spark, args), args.orders, args.set_aside
    )
    return changes_df.groupBy("action").count()


@register_command("name data save-to")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of tables."""
    result_df = get_named_queries()[args.name](spark, args.data)
    if args.save_to is None:
        return result_df
    result_df.write.parquet(args.save_to)
    return spark.read.parquet(args.save_to)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordertide", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in COMMANDS.items():
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=func)
        for option in options:
            required = "default" not in OPTIONS[option]
            subparser.add_argument(f"--{option}", required=required, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result_df = args.run(build_session(f"ordertide {args.run.__name__}"), args)
    if result_df is not None:
        result_df.show(100, truncate=60)


def _open_channel_from_args(args: Arguments) -> Channel:
    return open_channel(args.channel, dict(args.channel_option))


def _get_customer_files(args: Arguments) -> CsvFiles:
    return CsvFiles(args.customers, args.multi_line)


def _profiles(spark: SparkSession, args: Arguments) -> DataFrame:
    return build_customer_profiles(read_customers(spark, _get_customer_files(args)))


def _get_report_windows(args: Arguments) -> ReportWindows:
    return ReportWindows(args.as_of or now(), args.days, args.hours)
