"""Generate synthetic order history of any size to seed a new installation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, EPOCH, to_micros
from ordertide.functions.draws import random_int_below, random_int_between, random_uuid
from ordertide.operators.joins import lookup
from ordertide.operators.orders import lines_total, collect_order_lines
from ordertide.operators.products import build_product_catalogue
from ordertide.operators.ranking import number_rows
from ordertide.schemas import ORDER_COLUMNS

# Size of the generated data: orders per day, lines per order and units per line.
DEFAULT_MAX_PER_DAY = 200
LINES_PER_ORDER = (1, 100)
VOLUME_PER_LINE = (0, 100)

_CUSTOMERS_PER_DAILY_ORDER = 10
_ORDERS_PER_TASK = 50_000


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
    max_per_day: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate random orders from the customers and priced products over an inclusive date range.

    Each date gets between ``max_per_day // 2`` and ``max_per_day`` evenly spaced orders. The limit
    defaults to a tenth of the customer count, with a minimum of 200. Values are deterministic given
    the seed, the date and the order's index within the day, so extending the range reproduces the
    orders of the original range.
    """
    spark = customers.sparkSession
    customer_ids = customers.select("customer_id").dropna().distinct()
    indexed_customers, customer_count = number_rows(
        customer_ids, ["customer_id"], "buyer"
    )
    priced_products = (
        build_product_catalogue(products).select("product_id", "price").dropna()
    )
    indexed_products, product_count = number_rows(
        priced_products, ["product_id"], "good"
    )

    if max_per_day is None:
        max_per_day = max(
            DEFAULT_MAX_PER_DAY, customer_count // _CUSTOMERS_PER_DAILY_ORDER
        )
    if max_per_day < 1:
        raise ValueError("max_per_day must be at least 1")
    num_days = (
        max((end_date - start_date).days + 1, 0)
        if customer_count and product_count
        else 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_days * max_per_day // _ORDERS_PER_TASK,
    )

    start_epoch_day = (start_date - EPOCH.date()).days
    order_slots = spark.range(
        0, num_days * max_per_day, numPartitions=num_partitions
    ).select(
        (F.floor(F.col("id") / max_per_day) + start_epoch_day).alias("day"),
        (F.col("id") % max_per_day).alias("place"),
    )
    order_key = ("day", "place")
    orders_per_day = random_int_between(
        max_per_day // 2, max_per_day, seed, "orders", "day"
    )
    offset_micros = F.round(F.col("place") * (to_micros(DAY) / orders_per_day)).cast(
        "bigint"
    )
    headers = order_slots.filter(F.col("place") < orders_per_day).select(
        random_uuid(seed, *order_key).alias("order_id"),
        F.timestamp_micros(F.col("day") * to_micros(DAY) + offset_micros).alias(
            "timestamp"
        ),
        random_int_below(max(customer_count, 1), seed, "buyer", *order_key).alias(
            "buyer"
        ),
        random_int_between(*LINES_PER_ORDER, seed, "lines", *order_key).alias(
            "line_count"
        ),
    )

    # Repartition by order_id before the explode, while the data is small. If the products can be
    # broadcast, grouping the lines back into orders then needs no shuffle.
    line_key = ("order_id", "line_no")
    lines = (
        lookup(headers, indexed_customers, "buyer")
        .repartition(num_partitions, "order_id")
        .withColumn("line_no", F.explode(F.sequence(F.lit(1), "line_count")))
        .withColumn(
            "good", random_int_below(max(product_count, 1), seed, "good", *line_key)
        )
        .withColumn(
            "volume",
            random_int_between(*VOLUME_PER_LINE, seed, "volume", *line_key).cast("int"),
        )
    )
    return (
        lines.join(indexed_products, "good")
        .groupBy("order_id", "customer_id", "timestamp")
        .agg(collect_order_lines())
        .withColumn("amount", lines_total())
        .select(*ORDER_COLUMNS)
    )
