"""Access to a directory of source tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordertide import schemas
from ordertide.functions.clock import utc_date

TABLE_SCHEMAS = {
    "order_messages": schemas.MESSAGE,
    "order_history": (
        f"order_id string, customer_id string, order_lines {schemas.ORDER_LINES}, "
        "amount double, order_ts timestamp"
    ),
    "history_jsonl": schemas.TEXT_LINE,
    "industry_orders": (
        "order_id string, customer_id string, amount double, order_ts timestamp, industry string"
    ),
    "customer_list": schemas.CUSTOMER,
    "customer_deliveries": schemas.DELIVERED_CUSTOMER,
    "customer_csv": schemas.TEXT_LINE,
    "draft_headers": "order_id string, customer_id string, order_ts timestamp",
    "draft_lines": "order_id string, line_no int, product_id string, volume int",
    "products": schemas.PRODUCT,
    "product_csv": schemas.TEXT_LINE,
    "industries": "industry string",
}


@dataclass
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table. If it has ``order_ts``, rename that to ``timestamp`` and add ``date``."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        if "order_ts" not in df.columns:
            return df
        with_date = df.withColumn("date", utc_date("order_ts"))
        return with_date.withColumnRenamed("order_ts", "timestamp")

    def stream_path(self, name: str) -> str:
        """Return a glob for streaming a table, since Spark requires a directory or a pattern."""
        return f"{self.folder}/{{{name}}}.parquet"
