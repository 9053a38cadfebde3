"""Load raw text files into typed, deduplicated tables and quarantine invalid lines.

``lines`` has ``line_id``, ``file_name`` and ``line_text`` columns; see ``sources.files.read_lines``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.csv_text import parse_csv_fields, csv_validation_error
from ordertide.functions.numbers import is_finite
from ordertide.operators.customers import (
    build_customer_profiles,
    parse_industries,
    merge_profiles,
    collect_sorted_industries,
)
from ordertide.operators.decoding import decode_orders
from ordertide.operators.enrichment import match_orders, explode_industries, unmatched
from ordertide.operators.orders import get_first_per_key, get_last_per_key
from ordertide.operators.products import build_product_catalogue, merge_products
from ordertide.sources.files import CsvSource, as_csv_files, read_customers, read_lines
from ordertide.sources.scratch import cached
from ordertide.sources.tables import (
    DatedTable,
    SnapshotTable,
    mark_as_historical,
    open_order_table,
)

_PLAIN_PRICE_PATTERN = r"\A *[0-9]+(\.[0-9]+)? *\z"


def load_customers(lines: DataFrame, target: str, rejects: str) -> DataFrame:
    """Overwrite the target table with one row per customer and return the table.

    The company name comes from the customer's last line; industries come from all of its lines.
    """
    spark = lines.sparkSession
    table = SnapshotTable(
        spark, target, f"{schemas.CUSTOMER_PROFILE}, source_lines bigint"
    )
    with cached(_parse_csv_records(lines, schemas.CUSTOMER_COLUMNS)) as records_df:
        valid_df = _quarantine_rejects(records_df, rejects)
        table.replace(
            valid_df.select(
                "*", F.posexplode_outer(parse_industries()).alias("place", "industry")
            )
            .groupBy("customer_id")
            .agg(
                F.max_by("company_name", "line_id").alias("company_name"),
                collect_sorted_industries(),
                F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("source_lines"),
            )
        )
    return table.read()


def merge_customers(snapshot_df: DataFrame, target: str) -> DataFrame:
    """Merge a full customer snapshot and return the target table with each row's ``action``."""
    schema = f"{schemas.CUSTOMER_PROFILE}, action string"
    table = SnapshotTable(snapshot_df.sparkSession, target, schema)
    table.replace(merge_profiles(table.read(), build_customer_profiles(snapshot_df)))
    return table.read()


def upsert_products(products_df: DataFrame, target: str) -> DataFrame:
    """Upsert typed product records and return the target table with each row's ``action``."""
    table = SnapshotTable(
        products_df.sparkSession, target, f"{schemas.PRODUCT}, action string"
    )
    table.replace(merge_products(table.read(), build_product_catalogue(products_df)))
    return table.read()


def load_products(lines: DataFrame, target: str, rejects: str) -> DataFrame:
    """Upsert a price list into the product table, using the last valid line for each product."""
    is_valid_price = F.coalesce(
        F.col("price").rlike(_PLAIN_PRICE_PATTERN), F.lit(False)
    )
    records_df = _parse_csv_records(lines, schemas.PRODUCT_COLUMNS).withColumns(
        {
            "reason": F.coalesce("reason", F.when(~is_valid_price, "bad_price")),
            "price": F.col("price").try_cast("double"),
        }
    )
    with cached(records_df):
        valid_df = _quarantine_rejects(records_df, rejects)
        return upsert_products(
            get_last_per_key(valid_df, "product_id", "line_id"), target
        )


def load_orders(lines: DataFrame, target: str, rejects: str) -> DataFrame:
    """Append JSON Lines orders to a table of nested orders and return the table.

    Deduplicate by ``order_id``, keeping the first valid line and skipping existing orders.
    """
    table = DatedTable(
        lines.sparkSession, target, f"{schemas.ORDER}, date date, copies bigint"
    )
    with orders_on_lines(lines, rejects, with_lines=True) as orders_df:
        table.append_missing(orders_df, ["order_id"])
    return table.read()


def backfill(
    spark: SparkSession,
    history: str | DataFrame,
    customer_file: CsvSource,
    target: str,
    quarantine_dir: str,
) -> DataFrame:
    """Enrich orders from JSON Lines files or a DataFrame of lines and append to the order table.

    Only missing rows are inserted, and no rows are deleted. Invalid lines are written to
    ``<quarantine_dir>/lines`` and ``<quarantine_dir>/customers``, and orders without an industry to
    ``<quarantine_dir>/orders``.
    """
    table = open_order_table(spark, target)
    unmatched_table = SnapshotTable(
        spark, f"{quarantine_dir}/orders", schemas.REJECTED_ORDER
    )
    lines = read_lines(spark, history) if isinstance(history, str) else history
    profiles_df = build_customer_profiles(read_customers(spark, customer_file))
    rejected_customers_df = as_csv_files(customer_file).rejected_lines(spark)
    rejected_lines(spark, f"{quarantine_dir}/customers").replace(rejected_customers_df)
    with (
        orders_on_lines(lines, f"{quarantine_dir}/lines") as orders_df,
        cached(
            match_orders(
                mark_as_historical(orders_df.drop("line_id", "copies")), profiles_df
            )
        ) as joined_df,
    ):
        unmatched_table.replace(unmatched(joined_df))
        table.append_missing(explode_industries(joined_df), ["order_id", "industry"])
    return table.read().select(*schemas.ENRICHED_COLUMNS)


@contextmanager
def valid_lines(
    lines: DataFrame, rejects: str, with_lines: bool = False
) -> Iterator[DataFrame]:
    """Write invalid lines to ``rejects`` and yield the valid orders with their ``line_id``.

    The ``order_lines`` column is parsed only if ``with_lines`` is true.
    """
    records_df = _parse_json_records(lines)
    with cached(
        records_df if with_lines else records_df.drop("order_lines")
    ) as parsed_df:
        yield _quarantine_rejects(parsed_df, rejects)


@contextmanager
def orders_on_lines(
    lines: DataFrame, rejects: str, with_lines: bool = False
) -> Iterator[DataFrame]:
    """Yield the first valid record per ``order_id``, with its occurrence count in ``copies``."""
    with valid_lines(lines, rejects, with_lines) as valid_df:
        yield get_first_per_key(valid_df, "order_id", "line_id")


def rejected_lines(spark: SparkSession, rejects: str) -> SnapshotTable:
    """Return the table of lines rejected by the latest load, with file name and reason."""
    return SnapshotTable(spark, rejects, schemas.REJECTED_LINE)


def _parse_csv_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse and validate CSV lines, skipping empty lines and headers. The first field is the ID."""
    text = F.col("line_text")
    reason = F.coalesce(
        csv_validation_error(text, len(fields)),
        F.when(F.col(fields[0]).isNull(), "no_id"),
    )
    data_lines_df = lines.filter(~text.isin("", ",".join(fields)))
    parsed_df = data_lines_df.withColumn(
        "record", parse_csv_fields(text, fields)
    ).select("*", "record.*")
    return parsed_df.drop("record").withColumn("reason", reason)


def _parse_json_records(lines: DataFrame) -> DataFrame:
    """Parse and validate orders, keeping ``line_text`` only on rows with a rejection ``reason``."""
    first_non_null = F.coalesce(
        *(F.col(name).cast("string") for name in schemas.HEADER_COLUMNS)
    )
    reason = (
        F.when(first_non_null.isNull(), "not_an_order")
        .when(F.col("order_id").isNull(), "bad_order_id")
        .when(F.col("customer_id").isNull(), "bad_customer_id")
        .when(~is_finite("amount"), "bad_amount")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
    )
    records_df = decode_orders(lines, "line_text").withColumn("reason", reason)
    return records_df.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def _quarantine_rejects(records_df: DataFrame, rejects: str) -> DataFrame:
    """Write records with a rejection ``reason`` to ``rejects`` and return the valid records."""
    is_rejected = F.col("reason").isNotNull()
    rejected_lines(records_df.sparkSession, rejects).replace(
        records_df.filter(is_rejected).hint("rebalance")
    )
    return records_df.filter(~is_rejected).drop("file_name", "line_text", "reason")
