"""Publish orders to downstream systems as history files or messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.jobs.loading import valid_lines
from ordertide.operators.generation import generate_orders
from ordertide.operators.orders import (
    deduplicate_orders,
    encode_messages,
    get_first_per_key,
    encode_order_payload,
)
from ordertide.operators.ranking import number_rows
from ordertide.schemas import ORDER_COLUMNS
from ordertide.sources.files import (
    CsvSource,
    read_customers,
    read_history,
    read_lines,
    read_products,
    write_history,
)
from ordertide.sources.messages import Channel, open_channel
from ordertide.sources.scratch import materialize


def export_history(history: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with deduplicated orders as JSON Lines, and read them back."""
    write_history(deduplicate_orders(history, *ORDER_COLUMNS[1:]), folder)
    return read_history(history.sparkSession, folder)


def generate_history(
    spark: SparkSession,
    customer_file: CsvSource,
    product_file: CsvSource,
    first_date: date,
    last_date: date,
    folder: str,
    max_per_day: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write a synthetic order history as JSON Lines, and read it back."""
    customers = read_customers(spark, customer_file)
    products = read_products(spark, product_file)
    orders = generate_orders(
        customers, products, first_date, last_date, max_per_day, seed
    )
    write_history(orders, folder)
    return read_history(spark, folder)


def publish_orders(history: DataFrame, sink: str | Channel) -> None:
    """Publish each valid order to a topic or folder as one message in the live format."""
    open_channel(sink).publish(encode_messages(history))


def replay_history(
    spark: SparkSession,
    history: str | DataFrame,
    sink: str | Channel,
    rejects_path: str,
) -> DataFrame:
    """Publish deduplicated orders in timestamp order, from JSON Lines files or their raw lines.

    The first valid line of each order is used, and invalid lines are written to ``rejects_path``.
    Returns each line's ``outcome`` and ``order_id`` and, if published, its 1-based ``position``.
    """
    lines = read_lines(spark, history) if isinstance(history, str) else history
    with valid_lines(lines, rejects_path, with_lines=True) as valid:
        orders = get_first_per_key(valid, "order_id", "line_id").select(
            "line_id", "timestamp", encode_order_payload()
        )
        numbered, _ = number_rows(orders, ["timestamp", "line_id"], "position")
        open_channel(sink).publish(numbered.orderBy("position"))
        positions = numbered.select(
            "line_id", (F.col("position") + 1).alias("position")
        )
        valid_with_positions = valid.select("line_id", "order_id").join(
            positions, "line_id", "left"
        )
        outcome = (
            F.when(F.col("order_id").isNull(), "invalid")
            .when(F.col("position").isNull(), "repeated")
            .otherwise("published")
        )
        audit_log = lines.select("line_id").join(
            valid_with_positions, "line_id", "left"
        )
        return materialize(
            audit_log.select(
                "line_id", outcome.alias("outcome"), "order_id", "position"
            )
        )
