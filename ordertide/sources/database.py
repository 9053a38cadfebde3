"""JDBC storage for the rollups and reports that dashboards query."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from ordertide.sources.tables import DatedTable, Dates, SnapshotTable


@dataclass(frozen=True)
class Database:
    """Connection settings for a database table. The JDBC driver must be on the classpath."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str = "VARCHAR(1000)"
    connections: int = 4


# A report destination: a directory path or a database table.
Target = str | Database


class DatabaseTable:
    """A JDBC table of distinct rows, overwritten in full or by date in a single transaction."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        schema: str,
        date_column: str = "date",
    ):
        self.spark = spark
        self.address = database
        self.schema = StructType.fromDDL(schema)
        self.date_column = date_column

    def read(self, dates: Dates | None = None) -> DataFrame:
        database = self.address
        df = self.spark.read.jdbc(
            database.url, database.table, properties=dict(database.properties)
        )
        return (
            df if dates is None else df.filter(df[self.date_column].isin(list(dates)))
        )

    def covers(self, day: date) -> bool:
        return not self.read([day]).isEmpty()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        with self._staged(df) as (connection, staging_table):
            self._exchange(connection, staging_table, "1 = 1")

    def replace_dates(self, df: DataFrame, dates: Dates = ()) -> None:
        """Overwrite the dates present in ``df`` and clear any others listed in ``dates``."""
        with self._staged(df) as (connection, staging_table):
            column = _quote_identifier(connection, self.date_column)
            delete_predicates = [f"{column} IN (SELECT {column} FROM {staging_table})"]
            delete_predicates += [
                f"{column} = {{d '{day.isoformat()}'}}" for day in dates
            ]
            self._exchange(connection, staging_table, " OR ".join(delete_predicates))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple]:
        """Write ``df`` from the executors to a staging table that is dropped on exit."""
        df = df.select(self.schema.fieldNames())
        staging_table = f"{self.address.table}_{uuid4().hex[:12]}"
        self._save(df.limit(0), self.address.table, "ignore")
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            self._save(df.limit(0), staging_table, "errorifexists")
            try:
                self._save(
                    df.repartition(self.address.connections), staging_table, "append"
                )
                yield connection, staging_table
            finally:
                connection.rollback()
                _commit(connection, f"DROP TABLE {staging_table}")

    def _exchange(self, connection, staging_table: str, delete_predicate: str) -> None:
        table = self.address.table
        columns = ", ".join(
            _quote_identifier(connection, name) for name in self.schema.fieldNames()
        )
        # Deduplicate, since a retried task may have staged its rows twice.
        insert_sql = f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}"
        _commit(connection, f"DELETE FROM {table} WHERE {delete_predicate}", insert_sql)

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        properties = dict(self.address.properties)
        string_columns = [
            column.name for column in self.schema if column.dataType == StringType()
        ]
        if string_columns:
            column_types = (
                f"{name} {self.address.text_type}" for name in string_columns
            )
            properties["createTableColumnTypes"] = ", ".join(column_types)
        df.write.jdbc(self.address.url, table, mode, properties)

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.address.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.address.url, properties)


def open_dated_target(
    spark: SparkSession, target: Target, schema: str, date_column: str = "date"
) -> DatedTable | DatabaseTable:
    """Open a summary table that is overwritten by date."""
    if isinstance(target, Database):
        return DatabaseTable(spark, target, schema, date_column)
    return DatedTable(spark, target, schema, date_column, summary=True)


def open_snapshot_target(
    spark: SparkSession, target: Target, schema: str
) -> SnapshotTable | DatabaseTable:
    """Open a report table that is always overwritten in full."""
    if isinstance(target, Database):
        return DatabaseTable(spark, target, schema)
    return SnapshotTable(spark, target, schema)


def _quote_identifier(connection, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    return f"{quote}{name}{quote}"


def _commit(connection, *commands: str) -> None:
    with closing(connection.createStatement()) as statement:
        for command in commands:
            statement.executeUpdate(command)
    connection.commit()
