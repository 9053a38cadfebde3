"""Enrich orders with their customers' industries, in both batch and streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.decoding import decode_orders, is_valid_order
from ordertide.operators.joins import lookup, join_dimension
from ordertide.schemas import HEADER_COLUMNS

MATCHED = "matched"
NO_INDUSTRY = "no_industry"
UNKNOWN_CUSTOMER = "unknown_customer"
MALFORMED = "malformed"


def match_orders(
    orders: DataFrame, profiles: DataFrame, on: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Add ``industries`` and a ``status`` to every order, without dropping or duplicating rows."""
    status = (
        F.when(F.col("industries").isNull(), UNKNOWN_CUSTOMER)
        .when(F.size("industries") == 0, NO_INDUSTRY)
        .otherwise(MATCHED)
    )
    joined = lookup(orders, profiles.select(*on, "industries"), on, "left")
    return joined.withColumn("status", status)


def match_messages(
    messages: DataFrame, match_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Decode messages and apply ``match_fn``. Invalid orders are ``malformed``, with null fields."""
    is_valid = is_valid_order()
    orders = decode_orders(messages).withColumns(
        {name: F.when(is_valid, F.col(name)) for name in (*HEADER_COLUMNS, "date")}
    )
    status = F.when(F.col("order_id").isNull(), MALFORMED).otherwise(F.col("status"))
    return match_fn(orders.drop("order_lines")).withColumn("status", status)


def is_matched() -> Column:
    return F.col("status") == MATCHED


def explode_industries(orders: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Explode ``industries`` into one row per order and industry, each with the full amount.

    With ``keep_unmatched``, an order without industries yields one row with a null ``industry``.
    """
    explode = F.explode_outer if keep_unmatched else F.explode
    return orders.withColumn("industry", explode("industries")).drop("industries")


def unmatched(orders: DataFrame) -> DataFrame:
    """Return the orders that matched no industry, with their status as the ``reason``."""
    return (
        orders.filter(~is_matched())
        .drop("industries")
        .withColumnRenamed("status", "reason")
    )


def enrich(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per order and customer industry, dropping orders without an industry."""
    industries = profiles.select("customer_id", "industries")
    if orders.isStreaming:
        return explode_industries(
            join_dimension(orders, industries, ["customer_id"], "message_id")
        )
    return explode_industries(lookup(orders, industries, "customer_id"))
