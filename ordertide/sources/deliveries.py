"""Archive of customer file deliveries, partitioned by delivery timestamp."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide import schemas
from ordertide.sources import folders
from ordertide.sources.scratch import create_empty_df

_PARTITION_PREFIX = "delivery="


@dataclass(frozen=True)
class DeliveryFolder:
    """A Parquet directory with one partition per delivery, keyed by epoch microseconds."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def add(self, deliveries: DataFrame) -> None:
        """Write customer rows, replacing the partition for each ``delivered_at`` as a unit."""
        writer = deliveries.withColumn("delivery", F.unix_micros("delivered_at")).write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("delivery").parquet(self.path)

    def times(self, spark: SparkSession) -> list[int]:
        """List all delivery timestamps in ascending order without reading any data files."""
        names = folders.list_folder(spark, self.path)
        return sorted(
            int(name[len(_PARTITION_PREFIX) :])
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )

    def read(self, spark: SparkSession, timestamps: Sequence[int]) -> DataFrame:
        """Read the partitions for the given delivery timestamps."""
        if not timestamps:
            return create_empty_df(
                spark, StructType.fromDDL(schemas.DELIVERED_CUSTOMER)
            )
        paths = [
            f"{self.path}/{_PARTITION_PREFIX}{timestamp}" for timestamp in timestamps
        ]
        return spark.read.schema(schemas.DELIVERED_CUSTOMER).parquet(*paths)

    def stream(self, spark: SparkSession) -> DataFrame:
        folders.make_folder(spark, self.path)
        reader = spark.readStream.schema(schemas.DELIVERED_CUSTOMER).options(
            **self.options
        )
        return reader.parquet(self.path, recursiveFileLookup=True)


def get_effective_delivery_times(
    timestamps: Sequence[int], start: int, end: int
) -> Sequence[int]:
    """Filter ascending ``timestamps`` to deliveries in effect at any point from start to end."""
    return timestamps[
        max(bisect_right(timestamps, start) - 1, 0) : bisect_right(timestamps, end)
    ]
