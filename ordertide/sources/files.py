"""Read and write files exchanged with other systems: CSV reference data and JSON Lines history."""

import csv
from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import utc_date
from ordertide.functions.csv_text import csv_validation_error
from ordertide.sources.folders import list_folder

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With a null marker that never occurs, a missing field is null and a quoted empty one is "".
_QUOTED_NOT_NULL_OPTIONS = {"nullValue": "\0"}
_EXPORT_SUBFOLDER = "jsonl"
_EXPORT_FILE_PATTERNS = ("part-*.json", "_SUCCESS", "_temporary", ".*.crc")
_HISTORY_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file with a header, or a directory of such files with the same columns.

    Files are parsed line by line, so they are splittable and a malformed line affects no others.
    ``multi_line`` allows line breaks inside quoted fields instead. Use it only for well-formed
    files: each is then read by one task, and an unclosed quote consumes the rest of the file.
    """

    path: str
    multi_line: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the well-formed records, with all fields as strings."""
        if self.multi_line:
            reader = spark.read.options(
                **_CSV_DIALECT, **_QUOTED_NOT_NULL_OPTIONS, enforceSchema=False
            )
            return reader.csv(self.path, multiLine=True)
        return self._records(spark).filter(F.col("reason").isNull()).select("record.*")

    def rejected_lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name``, ``line_text`` and ``reason`` for lines that ``read`` rejects."""
        is_rejected = F.col("reason").isNotNull() & F.lit(not self.multi_line)
        return (
            self._records(spark)
            .filter(is_rejected)
            .select("file_name", "line_text", "reason")
        )

    def _records(self, spark: SparkSession) -> DataFrame:
        text = F.col("line_text")
        lines = read_lines(spark, self.path)
        lines = lines.filter(text != "")
        header = lines.filter(F.col("line_id.piece") == 0).first()
        if header is None:
            raise ValueError(f"There is no CSV header at {self.path}")
        column_names = next(csv.reader([header.line_text]))
        schema = ", ".join(
            f"`{name.replace('`', '``')}` string" for name in column_names
        )
        options = {**_CSV_DIALECT, **_QUOTED_NOT_NULL_OPTIONS}
        records = lines.withColumn("record", F.from_csv(text, schema, options))

        fields = F.array(*(F.col("record")[name] for name in column_names))
        is_header = F.sort_array(fields) == F.sort_array(F.lit(column_names))
        column_order_error = F.raise_error(
            F.concat(F.lit("The columns have another order in "), "file_name")
        )
        is_record = (
            F.when(fields == F.lit(column_names), False)
            .when(is_header, column_order_error)
            .otherwise(True)
        )
        return records.filter(is_record).withColumn(
            "reason", csv_validation_error(text, len(column_names))
        )


CsvSource = str | CsvFiles


def as_csv_files(source: CsvSource) -> CsvFiles:
    return CsvFiles(source) if isinstance(source, str) else source


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read a CSV file or directory with headers. Fields are strings unless types are inferred."""
    if infer_types:
        return spark.read.options(**_CSV_DIALECT).csv(path, inferSchema=True)
    return CsvFiles(path).read(spark)


def read_customers(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read customers from CSV with string IDs, selecting columns by name and ignoring extras."""
    return as_csv_files(source).read(spark).select(*schemas.CUSTOMER_COLUMNS)


def read_products(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read products from CSV. Non-numeric prices become null."""
    products = as_csv_files(source).read(spark).select(*schemas.PRODUCT_COLUMNS)
    return products.withColumn("price", F.col("price").try_cast("double"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write customers or products to a new directory, in the CSV dialect the readers expect."""
    df.write.options(**_CSV_DIALECT).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as rows of ``line_id``, ``file_name`` and ``line_text``.

    ``line_id`` sorts the lines by file name and then by position. It requires no shuffle, and
    large files are still read in parallel splits.
    """
    file_name = F.col("_metadata.file_path").alias("file_name")
    position = F.struct(
        file_name,
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
    )
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(
        position.alias("line_id"), file_name, F.col("value").alias("line_text")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines to a new directory, preserving their order for ``read_lines``."""
    # JSON treats tabs and line breaks alike, so substitute tabs to keep each record on one line.
    lines.orderBy("line_id").select(
        F.translate("line_text", "\r\n", "\t\t")
    ).write.text(path)


def write_history(orders: DataFrame, export_dir: str) -> None:
    """Write nested orders as JSON Lines to ``<export_dir>/jsonl``, overwriting any prior export.

    Raises ``FileExistsError`` without writing if that directory contains anything else.
    """
    path = f"{export_dir}/{_EXPORT_SUBFOLDER}"
    for name in list_folder(orders.sparkSession, path):
        if not any(fnmatch(name, pattern) for pattern in _EXPORT_FILE_PATTERNS):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an export"
            )
    writer = orders.select(*schemas.ORDER_COLUMNS).write.options(
        **_HISTORY_JSON_OPTIONS
    )
    writer.mode("overwrite").json(path)


def read_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a ``write_history`` export, failing on malformed lines instead of returning nulls.

    For external files, use ``read_lines`` and the loading jobs, which quarantine invalid lines.
    """
    reader = spark.read.schema(schemas.ORDER).options(timeZone="UTC", mode="FAILFAST")
    return reader.json(f"{export_dir}/{_EXPORT_SUBFOLDER}").withColumn(
        "date", utc_date("timestamp")
    )
