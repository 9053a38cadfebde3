"""Decode JSON text or message bytes into typed orders."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import utc_date
from ordertide.functions.json_text import (
    variant_as_number,
    variant_as_string,
    evaluate_once,
    tag_json_strings,
    parse_iso_timestamp,
    parse_json_object,
    untag_json_string,
)
from ordertide.functions.numbers import is_finite

_VARIANT_HEADER_SCHEMA = (
    "order_id: variant, customer_id: variant, amount: variant, timestamp: variant"
)
_TYPED_LINES_SCHEMA = (
    "order_lines: array<struct<product_id: variant, volume: int, price: double>>"
)
_MARKED_HEADER_SCHEMA = (
    "sorder_id: string, scustomer_id: string, samount: string, stimestamp: string"
)
_MARKED_LINE_SCHEMA = "sproduct_id string, svolume string, sprice string"


def decode_orders(df: DataFrame, source: str = "payload") -> DataFrame:
    """Parse ``source`` permissively, adding the order fields and ``date`` to each row.

    A field that is missing or of the wrong JSON type is null; all are null unless ``source`` is a
    complete JSON object in UTF-8. Order lines are parsed separately from the header, so queries
    that do not use them skip that cost.
    """
    header, derived_cols = _build_decoders(source)
    return df.select("*", header).withColumns(derived_cols)


def is_valid_order() -> Column:
    """Check that an order has an id, a customer, a finite amount and a timestamp. Never null."""
    return (
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & is_finite("amount")
    )


def decode_valid_orders(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only those that contain a valid order."""
    return decode_orders(messages).filter(is_valid_order())


def decode_utf8(source: str) -> Column:
    """Decode a binary or string column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(source).cast("string"))


@cache
def _build_decoders(source: str) -> tuple[Column, dict[str, Column]]:
    """Build the expressions for the order header and the derived columns.

    Cached because building them takes hundreds of JVM calls and streams decode every micro-batch.
    """
    text = decode_utf8(source)
    header = F.coalesce(
        evaluate_once(
            parse_json_object(text, _VARIANT_HEADER_SCHEMA), _parse_variant_header
        ),
        evaluate_once(
            parse_json_object(tag_json_strings(text), _MARKED_HEADER_SCHEMA),
            _parse_marked_header,
        ),
    )
    with_timestamp = F.transform(
        F.array(header),
        lambda order: order.withField(
            "timestamp", parse_iso_timestamp(order.timestamp)
        ),
    )
    # The generator blocks predicate pushdown, which would re-parse the JSON for each filter.
    return F.inline_outer(with_timestamp), {
        "order_lines": _parse_order_lines(text),
        "date": utc_date("timestamp"),
    }


def _parse_variant_header(order: Column) -> Column:
    header = F.struct(
        variant_as_string(order.order_id).alias("order_id"),
        variant_as_string(order.customer_id).alias("customer_id"),
        variant_as_number(order.amount).alias("amount"),
        variant_as_string(order.timestamp).alias("timestamp"),
    )
    return F.when(order.isNotNull(), header)


def _parse_marked_header(order: Column) -> Column:
    return F.struct(
        untag_json_string(order.sorder_id).alias("order_id"),
        untag_json_string(order.scustomer_id).alias("customer_id"),
        order.samount.try_cast("double").alias("amount"),
        untag_json_string(order.stimestamp).alias("timestamp"),
    )


def _parse_order_lines(text: Column) -> Column:
    """Parse order lines with a typed schema (twice as fast), falling back to per-field checks."""
    typed_lines = F.transform(
        parse_json_object(text, _TYPED_LINES_SCHEMA).order_lines,
        lambda line: line.withField("product_id", variant_as_string(line.product_id)),
    )
    tagged_lines = parse_json_object(
        tag_json_strings(text), "sorder_lines: array<string>"
    ).sorder_lines
    return F.coalesce(typed_lines, F.transform(tagged_lines, _parse_marked_line))


def _parse_marked_line(text: Column) -> Column:
    def cast_fields(line: Column) -> Column:
        return F.struct(
            untag_json_string(line.sproduct_id).alias("product_id"),
            line.svolume.try_cast("int").alias("volume"),
            line.sprice.try_cast("double").alias("price"),
        )

    return F.when(
        text.isNotNull(),
        evaluate_once(F.from_json(text, _MARKED_LINE_SCHEMA), cast_fields),
    )
