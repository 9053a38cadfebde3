"""Message channels with one JSON order per message, backed by a Kafka topic or a folder.

Both expose the columns ``message_id``, ``received_at`` and ``payload``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import to_micros, utc
from ordertide.sources import folders

# "earliest", "latest" or an arrival time. Streams with a checkpoint resume from the checkpoint.
StartingPosition = str | datetime

_PARTITION_BITS = 16


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Requires the Spark Kafka connector, which receives ``options``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self, spark: SparkSession, start: StartingPosition = "earliest"
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.subscription(start))
        return self.as_messages(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").options(**self.subscription()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``payload`` as a Kafka record with no key."""
        writer = messages.select(F.col("payload").alias("value")).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def subscription(self, start: StartingPosition = "earliest") -> dict[str, str]:
        """Return the Kafka source options for reading from ``start``."""
        options = {**self._connection(), "subscribe": self.name}
        if start in ("earliest", "latest"):
            return {**options, "startingOffsets": start}
        return {
            **options,
            "startingTimestamp": str(to_micros(utc(start)) // 1000),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving a stable ID from offset and partition."""
        message_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
        return records.select(
            message_id.alias("message_id"),
            F.col("timestamp").alias("received_at"),
            F.col("value").alias("payload"),
        )

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


@dataclass(frozen=True)
class MessageFolder:
    """An append-only Parquet folder or glob pattern. ``options`` configure Spark's file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, start: StartingPosition = "earliest"
    ) -> DataFrame:
        if start == "latest":
            raise ValueError("A folder is read from 'earliest' or from an arrival time")
        if not any(wildcard in self.path for wildcard in "*?[{"):
            folders.make_folder(spark, self.path)
        reader = spark.readStream.schema(schemas.MESSAGE).options(**self.options)
        messages = reader.parquet(self.path)
        if start == "earliest":
            return messages
        return messages.filter(F.col("received_at") >= utc(start))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGE).parquet(self.path)

    def add(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their IDs and arrival times."""
        records = messages.select("message_id", "received_at", "payload")
        records.write.mode("append").parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append each row's ``payload`` as a message with a new ID and the current timestamp."""
        spark = messages.sparkSession
        markers_path = f"{self.path}/_ids"
        folders.make_folder(spark, self.path)
        # Filter on the high-water mark from earlier calls so Parquet statistics skip older files.
        high_water_mark = max(
            map(int, folders.list_folder(spark, markers_path)), default=0
        )
        newer_messages = self.read(spark).filter(F.col("message_id") > high_water_mark)
        last_id = newer_messages.agg(F.max("message_id")).first()[0] or high_water_mark
        folders.make_folder(spark, f"{markers_path}/{last_id}")
        metadata_columns = {
            "message_id": F.monotonically_increasing_id() + (last_id + 1),
            "received_at": F.current_timestamp(),
        }
        self.add(messages.withColumns(metadata_columns))


Channel = Topic | MessageFolder


def open_channel(
    address: str | Channel, options: Mapping[str, str] | None = None
) -> Channel:
    """Open ``kafka://host:port[,host:port]/topic`` as a topic, or any other string as a folder."""
    if not isinstance(address, str):
        return address
    if not address.startswith("kafka://"):
        return MessageFolder(address, options or {})
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address!r}")
    return Topic(servers, name, options or {})
