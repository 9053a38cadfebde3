"""Deduplicate, flatten, assemble and serialize nested orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import is_finite
from ordertide.operators.decoding import is_valid_order
from ordertide.operators.joins import lookup
from ordertide.schemas import ORDER_COLUMNS

_MESSAGE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def deduplicate_orders(
    history: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``order_id``, keeping only the key and ``columns``.

    Columns in ``per`` are added to the deduplication key. Duplicates within a partition are
    removed before the shuffle.
    """
    return history.select("order_id", *columns, *per).dropDuplicates(["order_id", *per])


def get_first_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return each key's row with the minimum ``order_by``, plus its row count as ``copies``."""
    return _deduplicate_by_key(df, key, F.min_by(_non_key_struct(df, key), order_by))


def get_last_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return each key's row with the maximum ``order_by``, plus its row count as ``copies``."""
    return _deduplicate_by_key(df, key, F.max_by(_non_key_struct(df, key), order_by))


def get_paid_orders(history: DataFrame) -> DataFrame:
    """Return deduplicated orders with a customer, a timestamp and a positive, finite amount."""
    paid_orders = history.filter(is_valid_order() & (F.col("amount") > 0))
    return deduplicate_orders(paid_orders, "customer_id", "amount", "timestamp")


def sellable_lines() -> Column:
    """Filter ``order_lines`` to those with a product id, a volume and a finite price."""
    return F.filter(
        "order_lines",
        lambda line: line.product_id.isNotNull()
        & line.volume.isNotNull()
        & is_finite(line.price),
    )


def explode_sellable_lines(orders: DataFrame) -> DataFrame:
    """Explode orders to one row per sellable line, with product id, volume, price and turnover."""
    # With a non-outer generator, Spark would evaluate the array again to filter out empty arrays.
    return (
        orders.select("*", F.inline_outer(sellable_lines()))
        .filter(F.col("product_id").isNotNull())
        .withColumn("turnover", F.col("volume") * F.col("price"))
        .drop("order_lines")
    )


def basket_product_ids() -> Column:
    """Return an order's distinct, non-null product ids in ascending order."""
    return F.sort_array(F.array_distinct(F.array_compact("order_lines.product_id")))


def get_distinct_purchases(history: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``customer_id`` and ``product_id`` pairs in the order history."""
    product_id = F.explode("order_lines.product_id").alias("product_id")
    return history.select("customer_id", product_id).dropna().distinct()


def lines_total() -> Column:
    """Sum volume times price over ``order_lines``, skipping lines where either is null."""
    return F.aggregate(
        "order_lines",
        F.lit(0.0),
        lambda total, line: total + F.coalesce(line.volume * line.price, F.lit(0.0)),
    )


def collect_order_lines(distinct: bool = False) -> Column:
    """Aggregate rows into ``order_lines`` sorted by ``line_no``, deduplicating if ``distinct``."""
    line = F.struct("product_id", "volume", "price").alias("line")
    numbered_line = F.when(F.col("line_no").isNotNull(), F.struct("line_no", line))
    collect_fn = F.collect_set if distinct else F.collect_list
    return F.sort_array(collect_fn(numbered_line))["line"].alias("order_lines")


def assemble_orders(
    headers: DataFrame, lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join prices to the lines, nest them under their headers and compute each order's amount.

    ``prices`` must have one ``price`` per ``product_id``. Duplicate rows are removed, a header
    without lines gets an empty array, and lines without a header are dropped.
    """
    orders = deduplicate_orders(headers, "customer_id", "timestamp")
    orders = orders.select("order_id", F.struct("*").alias("header"))
    priced_lines = lookup(
        lines, prices.select("product_id", "price"), "product_id", "left"
    )
    # Group by the header, not the join key, so Spark can split partitions skewed by orphan lines.
    return (
        lookup(priced_lines, orders, "order_id")
        .unionByName(orders, allowMissingColumns=True)
        .groupBy("header")
        .agg(collect_order_lines(distinct=True))
        .select("header.*", "order_lines")
        .withColumn("amount", lines_total())
        .select(*ORDER_COLUMNS)
    )


def encode_messages(history: DataFrame) -> DataFrame:
    """Serialize each valid, deduplicated order to a message ``payload``."""
    orders = deduplicate_orders(history.filter(is_valid_order()), *ORDER_COLUMNS[1:])
    return orders.select(encode_order_payload())


def encode_order_payload() -> Column:
    """Serialize an order to a UTF-8 JSON ``payload``, with its timestamp in UTC and no offset."""
    return (
        F.to_json(F.struct(*ORDER_COLUMNS), _MESSAGE_JSON_OPTIONS)
        .cast("binary")
        .alias("payload")
    )


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return F.struct(*(name for name in df.columns if name != key))


def _deduplicate_by_key(df: DataFrame, key: str, row_selector: Column) -> DataFrame:
    """Keep the row chosen by the ``row_selector`` aggregate for each key.

    Unlike a window function, an aggregation reduces skewed keys in each task before the shuffle.
    """
    deduplicated = df.groupBy(key).agg(
        row_selector.alias("winner"), F.count("*").alias("copies")
    )
    return deduplicated.select(key, "winner.*", "copies")
