"""Customer lookups for streams, backed by a CSV file, a delivery folder or a static table.

Each batch records which version of the customer data it uses before writing anything. A replay
reuses that version, so no order is enriched with industries from two different versions.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import EPOCH
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.deliveries import delivery_as_of_arrival
from ordertide.operators.enrichment import match_orders
from ordertide.sources.deliveries import DeliveryFolder, get_effective_delivery_times
from ordertide.sources.files import CsvSource, as_csv_files, read_customers
from ordertide.sources.folders import ManagedFolder, fingerprint
from ordertide.sources.scratch import MaterializedCache, materialize
from ordertide.sources.tables import SnapshotTable
from ordertide.streaming.runner import MicroBatch

_INDUSTRIES_SCHEMA = "customer_id string, industries array<string>"


class CustomerLookup(Protocol):
    def match(self, batch: MicroBatch, orders: DataFrame) -> DataFrame:
        """Add ``industries`` and ``status`` to the batch's orders, as ``match_orders`` does."""


class StaticCustomerLookup:
    """Looks up customers in a fixed snapshot of the profiles, materialized on first use."""

    def __init__(self, profiles: DataFrame):
        self._profiles = profiles
        self._copy = MaterializedCache("customers")

    def match(self, batch: MicroBatch, orders: DataFrame) -> DataFrame:
        snapshot = self._copy.at(
            0, lambda: self._profiles.select("customer_id", "industries")
        )
        return match_orders(orders, snapshot)


class CustomerFile:
    """Looks up customers for one stream in a CSV file or folder that may be replaced as it runs.

    The source is parsed only when it changes. Each version is copied under the stream's
    checkpoint, and lines that cannot be parsed are written to ``rejects``.
    """

    def __init__(
        self, spark: SparkSession, source: CsvSource, rejects: str | None = None
    ):
        self._spark = spark
        self._files = as_csv_files(source)
        self._rejects = rejects
        self._seen = self._copy = None

    def match(self, batch: MicroBatch, orders: DataFrame) -> DataFrame:
        folder = f"{batch.checkpoint}/customers"
        version = batch.settled("customers", lambda: self._current_version(folder))
        return match_orders(
            orders,
            self._spark.read.schema(_INDUSTRIES_SCHEMA).parquet(f"{folder}/{version}"),
        )

    def _current_version(self, folder: str) -> str:
        current_fingerprint = fingerprint(self._spark, self._files.path)
        if current_fingerprint != self._seen:
            stale_copy, self._copy = self._copy, ManagedFolder(
                self._spark, folder, "version"
            )
            profiles = build_customer_profiles(read_customers(self._spark, self._files))
            materialize(profiles.drop("company_name"), self._copy)
            if self._rejects:
                rejected = self._files.rejected_lines(self._spark)
                SnapshotTable(
                    self._spark, self._rejects, schemas.REJECTED_LINE
                ).replace(rejected)
            self._seen = current_fingerprint
            if stale_copy:
                stale_copy.remove()
        return self._copy.name


class PointInTimeCustomerLookup:
    """Looks up customers in the delivery that was effective as of each order's ``received_at``.

    The delivery is identified by the ``delivered_at`` column. Before the first delivery, the
    ``initial`` customer list applies, if given. Results do not depend on processing time. Each
    batch reads only the deliveries that were effective during its own time range.
    """

    def __init__(self, deliveries: DeliveryFolder, initial: DataFrame | None = None):
        self._deliveries = deliveries
        self._initial = initial
        self._in_force = MaterializedCache("deliveries")

    def match(self, batch: MicroBatch, orders: DataFrame) -> DataFrame:
        spark = orders.sparkSession

        def find_delivery_times() -> list[int]:
            arrival = F.unix_micros("received_at")
            first, last = batch.rows.agg(F.min(arrival), F.max(arrival)).first()
            return (
                []
                if first is None
                else get_effective_delivery_times(
                    self._deliveries.times(spark), first, last
                )
            )

        def load_profiles() -> DataFrame:
            customers = self._deliveries.read(spark, delivery_times)
            if self._initial is not None:
                customers = customers.unionByName(
                    self._initial.withColumn("delivered_at", F.lit(EPOCH))
                )
            return build_customer_profiles(customers, ["delivered_at"])

        delivery_times = batch.settled("deliveries", find_delivery_times)
        effective_delivery = F.coalesce(
            delivery_as_of_arrival(delivery_times), F.lit(EPOCH)
        )
        orders_with_delivery = orders.withColumn("delivered_at", effective_delivery)
        return match_orders(
            orders_with_delivery,
            self._in_force.at(delivery_times, load_profiles),
            ["delivered_at", "customer_id"],
        )


def as_customer_lookup(customers: CustomerLookup | DataFrame) -> CustomerLookup:
    """Wrap a DataFrame of profiles in a static lookup, or return an existing lookup unchanged."""
    return (
        StaticCustomerLookup(customers)
        if isinstance(customers, DataFrame)
        else customers
    )
