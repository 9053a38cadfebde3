"""End-to-end pipeline that deduplicates historical and live orders and builds the report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide import schemas
from ordertide.functions.clock import ReportWindows
from ordertide.jobs.loading import load_customers, orders_on_lines
from ordertide.operators.decoding import decode_orders, is_valid_order
from ordertide.operators.enrichment import (
    MALFORMED,
    match_orders,
    explode_industries,
    unmatched,
)
from ordertide.operators.movers import build_industry_overview, get_top_movers
from ordertide.operators.orders import deduplicate_orders
from ordertide.sources import folders
from ordertide.sources.files import read_lines
from ordertide.sources.scratch import cached
from ordertide.sources.tables import (
    DatedTable,
    SnapshotTable,
    mark_as_historical,
    open_order_table,
)
from ordertide.streaming.enrichment import open_quarantine_table, send_to_quarantine
from ordertide.streaming.profiles import CustomerLookup, as_customer_lookup
from ordertide.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    await_all,
    for_each_batch,
)
from ordertide.streaming.upserts import (
    OrderPartitionLog,
    select_best_versions,
    get_candidate_partitions,
)

_OVERVIEW_SCHEMA = "industry string, file_orders bigint, live_orders bigint, difference double, rank int"


class Warehouse:
    """Manages the warehouse tables under one folder.

    Among an order's versions, the historical one takes precedence, then the lowest message ID.

    * ``orders``: the selected version of each order, with one row per industry.
    * ``unmatched``: the selected version of each order that matched no industry.
    * ``invalid_history``, ``rejected`` and ``quarantine``: invalid rows, lines and messages.
    * ``report``: the latest top movers.
    * ``overview``: all industries, written by ``bootstrap``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.orders = open_order_table(spark, f"{folder}/orders")
        self.unmatched = DatedTable(
            spark,
            f"{folder}/unmatched",
            f"{schemas.ORDER_HEADER}, message_id bigint, reason string, month date",
            "month",
        )
        self.invalid_history = SnapshotTable(
            spark, f"{folder}/invalid_history", schemas.REJECTED_ORDER
        )
        self.quarantine = open_quarantine_table(spark, f"{folder}/quarantine")
        self.report = SnapshotTable(spark, f"{folder}/report", schemas.MOVER)
        self.overview = SnapshotTable(spark, f"{folder}/overview", _OVERVIEW_SCHEMA)
        self._backfilled = OrderPartitionLog(spark, f"{folder}/backfilled/dates")

    def update(
        self,
        history: DataFrame,
        messages: DataFrame,
        profiles: DataFrame,
        windows: ReportWindows,
        top_n: int = 3,
    ) -> DataFrame:
        """Backfill, catch up with the stream, and return the new report."""
        self.backfill(history, profiles)
        await_all(self.start_stream(messages, profiles, interval=None))
        return self.store_report(windows, top_n)

    def bootstrap(
        self,
        customer_files: str,
        history_files: str,
        messages: DataFrame,
        windows: ReportWindows,
        top_n: int = 3,
    ) -> DataFrame:
        """Run ``update`` on raw CSV and JSON Lines files and return the ``overview``.

        Malformed lines do not fail the load. Each is stored under ``rejected`` with its reason.
        """
        spark = self._spark
        rejected_path = f"{self._folder}/rejected"
        customer_lines = read_lines(spark, customer_files)
        profiles = load_customers(
            customer_lines, f"{self._folder}/customers", f"{rejected_path}/customers"
        )
        with orders_on_lines(
            read_lines(spark, history_files), f"{rejected_path}/history"
        ) as history:
            self.update(history, messages, profiles, windows, top_n)
        self.overview.replace(
            build_industry_overview(self.orders.read(), windows, top_n)
        )
        return self.overview.read()

    def backfill(self, history: DataFrame, profiles: DataFrame) -> None:
        """Load historical orders. Previously loaded input is skipped after one checksum scan."""
        headers = history.select(
            *schemas.HEADER_COLUMNS, "date", is_valid_order().alias("valid")
        )
        checksum = F.sum(F.xxhash64(*schemas.HEADER_COLUMNS).cast("decimal(38)"))
        markers_path = f"{self._folder}/backfilled/done"
        loaded_checksums = folders.list_folder(self._spark, markers_path)
        if (
            loaded_checksums
            and str(headers.agg(checksum).first()[0]) in loaded_checksums
        ):
            return

        # A retried task may be counted twice, which at worst makes the next call reload the data.
        observation = Observation()
        observed = headers.observe(observation, checksum.alias("checksum"))
        deduplicated = deduplicate_orders(
            observed, *schemas.HEADER_COLUMNS[1:], "date", per=["valid"]
        )
        with cached(mark_as_historical(deduplicated)) as orders:
            versions = orders.filter("valid").drop("valid")
            self._backfilled.add(versions)
            # Spark optimizes away a plan that turns out to be empty, along with its observation.
            input_checksum = str(
                None if orders.isEmpty() else observation.get["checksum"]
            )
            invalid = orders.filter("not valid").hint("rebalance")
            self.invalid_history.replace(invalid.withColumn("reason", F.lit(MALFORMED)))
            self._absorb(versions, partial(match_orders, profiles=profiles))
        if input_checksum not in loaded_checksums:
            folders.write_text_file(self._spark, f"{markers_path}/{input_checksum}")

    def start_stream(
        self,
        messages: DataFrame,
        customers: CustomerLookup | DataFrame,
        interval: TriggerInterval = DEFAULT_INTERVAL,
    ) -> list[StreamingQuery]:
        """Start the order upsert query and a stateless query that quarantines invalid messages."""
        customers = as_customer_lookup(customers)

        def upsert_batch(batch: MicroBatch) -> None:
            with cached(batch.rows) as versions:
                match = partial(customers.match, batch)
                self._absorb(versions, match, get_candidate_partitions(batch, versions))

        def quarantine_invalid(batch: MicroBatch) -> None:
            invalid = decode_orders(batch.rows).filter(~is_valid_order())
            send_to_quarantine(
                batch, invalid.withColumn("reason", F.lit(MALFORMED)), self.quarantine
            )

        versions = select_best_versions(messages, F.col("message_id"), self._backfilled)
        return [
            for_each_batch(
                versions,
                upsert_batch,
                f"{self._folder}/checkpoints/orders",
                interval,
                "update",
            ),
            for_each_batch(
                messages,
                quarantine_invalid,
                f"{self._folder}/checkpoints/quarantine",
                interval,
            ),
        ]

    def store_report(self, windows: ReportWindows, top_n: int = 3) -> DataFrame:
        self.report.replace(
            get_top_movers(self.orders.read(windows.dates), windows, top_n)
        )
        return self.report.read()

    def _absorb(
        self,
        versions: DataFrame,
        match: Callable[[DataFrame], DataFrame],
        partitions: DataFrame | None = None,
    ) -> None:
        """Upsert ``versions`` (one per order), unless a stored version takes precedence.

        Stored versions are looked up in ``partitions`` if given, otherwise with a full scan. An
        already stored version is selected again and only its missing rows are written, so retrying
        an interrupted call brings both tables to the same final state as an uninterrupted one.
        """
        order_ids = versions.select("order_id")
        dates = None
        months = None
        month = F.trunc("date", "month").alias("month")
        if partitions is not None:
            order_ids = partitions.select("order_id")
            dates = self.orders.dates_in(partitions)
            months = self.unmatched.dates_in(partitions.select(month))
        with (
            self.orders.matching(order_ids, dates) as stored_enriched,
            self.unmatched.matching(order_ids, months) as stored_unmatched,
        ):
            stored = stored_enriched.unionByName(
                stored_unmatched, allowMissingColumns=True
            )
            with cached(match(_drop_superseded_versions(versions, stored))) as updates:
                for table, old_rows, new_rows in (
                    (self.orders, stored_enriched, explode_industries(updates)),
                    (
                        self.unmatched,
                        stored_unmatched,
                        unmatched(updates).select("*", month),
                    ),
                ):
                    table.swap(
                        old_rows.join(updates, "order_id", "left_semi"), new_rows
                    )


def _drop_superseded_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop versions whose order is already stored with a lower message ID.

    IDs are compared inside a struct so that the null ID of a historical row sorts first.
    """
    precedence = F.struct("message_id")
    stored_versions = stored.select(
        F.col("order_id").alias("rival_id"), precedence.alias("rival")
    )
    is_superseded = (F.col("order_id") == F.col("rival_id")) & (
        F.col("rival") < precedence
    )
    return versions.join(stored_versions, is_superseded, "left_anti")
