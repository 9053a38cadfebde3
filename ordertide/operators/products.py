"""Maintain the product dimension and compute product metrics from order lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import MICROSECOND, ReportWindows, placed_between
from ordertide.functions.numbers import (
    round_for_ranking,
    finite_or_null,
    amounts_match,
    sum_where,
)
from ordertide.operators.customers import merge_action
from ordertide.operators.enrichment import enrich
from ordertide.operators.joins import join_dimension
from ordertide.operators.orders import (
    deduplicate_orders,
    sellable_lines,
    explode_sellable_lines,
)
from ordertide.operators.ranking import get_top_n_per_group


def build_product_catalogue(products: DataFrame) -> DataFrame:
    """Deduplicate products by id, taking the maximum name and the maximum finite price."""
    return (
        products.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            F.max(finite_or_null("price")).alias("price"),
        )
    )


def with_product_names(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name``, which is null for products missing from the catalogue."""
    return df.join(
        build_product_catalogue(products).drop("price"), "product_id", "left"
    )


def merge_products(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, recording the ``action`` taken for each product."""
    attributes = F.struct("product_name", "price")
    joined = existing.select("product_id", attributes.alias("old")).join(
        incoming.select("product_id", attributes.alias("new")), "product_id", "full"
    )
    merged = joined.select(
        "product_id",
        F.coalesce("new", "old").alias("values"),
        merge_action(when_absent="kept").alias("action"),
    )
    return merged.select("product_id", "values.*", "action")


def compute_price_deviation(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the total paid with the total at list price for each sold or catalogued product."""
    list_prices = build_product_catalogue(products).select(
        "product_id", F.col("price").alias("list_price")
    )
    lines = explode_sellable_lines(deduplicate_orders(history, "order_lines"))
    sales = (
        join_dimension(lines, list_prices, ["product_id"], "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("turnover").alias("paid_total"),
            F.count_if(~amounts_match("price", "list_price")).alias("off_list"),
            F.sum("volume").alias("volume"),
        )
    )
    return (
        list_prices.join(sales, "product_id", "full")
        .fillna(0, sales.columns[1:])
        .select(
            "product_id",
            "list_price",
            "line_count",
            "paid_total",
            F.when(F.col("list_price").isNotNull(), F.col("off_list")).alias(
                "off_list_lines"
            ),
            (F.col("volume") * F.col("list_price")).alias("list_total"),
        )
    )


def get_top_products(
    history: DataFrame, profiles: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each industry's ``top_n`` products, ranked by turnover rounded to whole cents."""
    orders = enrich(deduplicate_orders(history, "customer_id", "order_lines"), profiles)
    # Sort the lines to find each product's first occurrence in an order and avoid a distinct count.
    lines = (
        orders.select("industry", F.sort_array(sellable_lines()).alias("lines"))
        .select("*", F.posexplode_outer("lines").alias("place", "line"))
        .filter(F.col("line").isNotNull())
    )
    is_repeated_product = F.get("lines", F.col("place") - 1)["product_id"].eqNullSafe(
        F.col("line.product_id")
    )
    totals = lines.groupBy("industry", "line.product_id").agg(
        F.sum("line.volume").alias("volume"),
        F.sum(F.col("line.volume") * F.col("line.price")).alias("turnover"),
        F.count_if(~is_repeated_product).alias("order_count"),
    )
    top_products = get_top_n_per_group(
        totals, "industry", [F.round("turnover", 2).desc(), "product_id"], top_n
    )
    return with_product_names(top_products, products).select(
        "industry",
        "rank",
        "product_id",
        "product_name",
        "volume",
        "turnover",
        "order_count",
    )


def get_product_movers(
    history: DataFrame, profiles: DataFrame, windows: ReportWindows, top_n: int = 5
) -> DataFrame:
    """Return each industry's products whose recent turnover differs most from their baseline."""
    baseline_turnover = (
        sum_where(windows.in_history(), "turnover") / windows.history_length
    )
    totals = (
        _get_industry_lines(history.filter(windows.in_either()), profiles)
        .groupBy("industry", "product_id")
        .agg(
            baseline_turnover.alias("daily_avg"),
            sum_where(windows.in_recent(), "turnover").alias("recent_total"),
        )
        .withColumn("change", F.col("recent_total") - F.col("daily_avg"))
    )
    order_by = [round_for_ranking(F.abs("change")).desc(), "product_id"]
    return get_top_n_per_group(totals, "industry", order_by, top_n).drop("rank")


def compute_price_volume_index(
    history: DataFrame,
    profiles: DataFrame,
    start: datetime,
    cutoff: datetime,
    end: datetime,
) -> DataFrame:
    """Decompose each industry's change in turnover into price, volume and assortment effects.

    The base period is ``[start, cutoff)`` and the current period is ``[cutoff, end)``. For products
    sold in both, ``price_index`` is a Paasche index and ``volume_index`` a Laspeyres index, so
    multiplying them gives the turnover growth factor.
    """

    def build_period_totals(period: str, in_period: Column) -> list[Column]:
        return [
            F.sum(F.when(in_period, F.col(metric))).alias(f"{period}_{metric}")
            for metric in ("volume", "turnover")
        ]

    in_base = placed_between(start, cutoff - MICROSECOND)
    product_totals = (
        _get_industry_lines(
            history.filter(placed_between(start, end - MICROSECOND)), profiles
        )
        .filter("volume > 0 and price > 0")
        .groupBy("industry", "product_id")
        .agg(
            *build_period_totals("base", in_base),
            *build_period_totals("current", ~in_base),
        )
    )
    is_new = F.col("base_volume").isNull()
    is_lost = F.col("current_volume").isNull()
    base_turnover, current_turnover = (
        F.sum(F.when(~is_new & ~is_lost, F.col(f"{period}_turnover")))
        for period in ("base", "current")
    )
    turnover_at_base_prices = F.sum(
        F.col("current_volume") * F.col("base_turnover") / F.col("base_volume")
    )
    return product_totals.groupBy("industry").agg(
        F.try_divide(current_turnover, turnover_at_base_prices).alias("price_index"),
        F.try_divide(turnover_at_base_prices, base_turnover).alias("volume_index"),
        sum_where(is_new, "current_turnover").alias("new_turnover"),
        sum_where(is_lost, "base_turnover").alias("lost_turnover"),
    )


def _get_industry_lines(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return sellable lines per industry, joining before the explode to avoid shuffling line rows."""
    orders = deduplicate_orders(
        history, "customer_id", "order_lines", "timestamp", "date"
    )
    return explode_sellable_lines(enrich(orders, profiles))
