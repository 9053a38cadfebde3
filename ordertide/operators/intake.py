"""Live feed monitoring: message volume, match status, lateness, reconciliation and schema drift."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import seconds_between, utc, utc_date
from ordertide.functions.json_text import member_types
from ordertide.functions.numbers import amounts_match, sum_where
from ordertide.operators import enrichment
from ordertide.operators.decoding import decode_utf8, decode_valid_orders
from ordertide.operators.joins import lookup
from ordertide.operators.movers import amount_if
from ordertide.operators.orders import deduplicate_orders, get_first_per_key
from ordertide.operators.rollups import order_totals
from ordertide.schemas import HEADER_COLUMNS

# JSON types that producers are expected to send for each order field.
EXPECTED_TYPES = {
    "order_id": ["string"],
    "customer_id": ["string"],
    "order_lines": ["array", "null"],
    "amount": ["number"],
    "timestamp": ["string"],
}

# Lateness bands and their exclusive upper bounds in seconds.
DELAY_BANDS = {
    "early": 0,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "older": float("inf"),
}


def summarize_intake(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count messages by status and sum matched and unmatched amounts per arrival date."""
    statuses = (
        enrichment.MALFORMED,
        enrichment.UNKNOWN_CUSTOMER,
        enrichment.NO_INDUSTRY,
        enrichment.MATCHED,
    )
    is_matched = enrichment.is_matched()
    return (
        enrichment.match_messages(
            messages, lambda df: enrichment.match_orders(df, profiles)
        )
        .groupBy(utc_date("received_at").alias("date"))
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            ),
            sum_where(is_matched, F.size("industries")).alias("enriched_rows"),
            sum_where(is_matched, "amount").alias("matched_amount"),
            sum_where(~is_matched, "amount").alias("unmatched_amount"),
        )
    )


def find_unknown_customers(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return unknown customer ids from valid messages, with order totals and a suggested match.

    Systems that treat ids as numbers or fixed-width text may drop leading zeros, add padding or
    change case. ``suggested_id`` is the known id that matches after normalizing these differences,
    if there is exactly one.
    """
    normalized_id = F.upper(F.regexp_replace(F.trim("customer_id"), "^0+", "")).alias(
        "bare_id"
    )
    suggestions = profiles.groupBy(normalized_id).agg(
        F.when(F.count("*") == 1, F.min("customer_id")).alias("suggested_id")
    )
    return (
        decode_valid_orders(messages)
        .groupBy("customer_id")
        .agg(*order_totals())
        .join(profiles, "customer_id", "left_anti")
        .select("*", normalized_id)
        .transform(lookup, suggestions, "bare_id", "left")
        .drop("bare_id")
    )


def profile_lateness(messages: DataFrame) -> DataFrame:
    """Summarize valid messages by arrival date and delay band (arrival time minus order time)."""
    delay_seconds = seconds_between("timestamp", "received_at")
    band = F.coalesce(
        *(F.when(delay_seconds < limit, name) for name, limit in DELAY_BANDS.items())
    )
    received_date = utc_date("received_at")
    return (
        decode_valid_orders(messages)
        .withColumn("of_past_date", F.col("date") < received_date)
        .groupBy(received_date.alias("date"), band.alias("band"))
        .agg(
            F.count("*").alias("message_count"),
            F.max(delay_seconds).alias("max_delay"),
            F.count_if("of_past_date").alias("past_date_count"),
        )
    )


def compute_report_revisions(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare end-of-day and final metrics for each date and industry with late-arriving orders."""
    on_time_amount = amount_if(utc_date("received_at") <= F.col("date"))
    return (
        enrichment.enrich(decode_valid_orders(messages), profiles)
        .groupBy("date", "industry")
        .agg(
            F.count(on_time_amount).alias("reported_count"),
            F.avg(on_time_amount).alias("reported_avg"),
            F.count("*").alias("final_count"),
            F.avg("amount").alias("final_avg"),
        )
        .filter("final_count > reported_count")
    )


def reconcile_orders(
    history: DataFrame, messages: DataFrame, live_since: datetime
) -> DataFrame:
    """Compare each order's first valid message with its stored row.

    Stored orders from before ``live_since`` are included only if they also arrived as a message.
    """

    def nest_header(orders: DataFrame, alias: str) -> DataFrame:
        return orders.select("order_id", F.struct(*HEADER_COLUMNS[1:]).alias(alias))

    live_orders = decode_valid_orders(messages).select("message_id", *HEADER_COLUMNS)
    stored, live = F.col("stored"), F.col("live")
    headers_match = (
        (stored.customer_id == live.customer_id)
        & (stored.timestamp == live.timestamp)
        & amounts_match(stored.amount, live.amount)
    )
    status = (
        F.when(stored.isNull(), "live_only")
        .when(live.isNull(), "history_only")
        .when(headers_match, "same")
        .otherwise("differs")
    )
    return (
        nest_header(deduplicate_orders(history, *HEADER_COLUMNS[1:]), "stored")
        .join(
            nest_header(
                get_first_per_key(live_orders, "order_id", "message_id"), "live"
            ),
            "order_id",
            "full",
        )
        .filter(live.isNotNull() | (stored.timestamp >= utc(live_since)))
        .select(
            "order_id",
            status.alias("status"),
            stored.amount.alias("history_amount"),
            live.amount.alias("live_amount"),
        )
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date, top-level field and JSON type, flagging expected types."""
    is_expected = F.lit(False)
    for field, types in EXPECTED_TYPES.items():
        is_expected |= (F.col("field") == field) & F.col("json_type").isin(types)
    field_types = F.inline(member_types(decode_utf8("payload")))
    return (
        messages.select(utc_date("received_at").alias("date"), field_types)
        .groupBy("date", "field", "json_type")
        .agg(F.count("*").alias("message_count"))
        .withColumn("expected", is_expected)
    )
