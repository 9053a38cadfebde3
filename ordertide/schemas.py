"""Input and output schemas, as Spark DDL strings.

Identifiers are always strings, to preserve leading zeros and avoid relying on type inference.
"""

CUSTOMER = "customer_id string, company_name string, specialized_industries string"
CUSTOMER_COLUMNS = ("customer_id", "company_name", "specialized_industries")
DELIVERED_CUSTOMER = f"{CUSTOMER}, delivered_at timestamp"
CUSTOMER_PROFILE = "customer_id string, company_name string, industries array<string>"

PRODUCT = "product_id string, product_name string, price double"
PRODUCT_COLUMNS = ("product_id", "product_name", "price")

MESSAGE = "message_id bigint, received_at timestamp, payload binary"
TEXT_LINE = "line_id bigint, file_name string, line_text string"
REJECTED_LINE = "file_name string, line_text string, reason string"

ORDER_LINES = "array<struct<product_id: string, volume: int, price: double>>"
ORDER = (
    f"order_id string, customer_id string, order_lines {ORDER_LINES}, "
    "amount double, timestamp timestamp"
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_lines", "amount", "timestamp")

ORDER_HEADER = "order_id string, customer_id string, amount double, timestamp timestamp"
HEADER_COLUMNS = ("order_id", "customer_id", "amount", "timestamp")
REJECTED_ORDER = f"{ORDER_HEADER}, reason string"

# One row per order and customer industry, each with the full order amount.
ENRICHED_ORDER = f"{ORDER_HEADER}, date date, industry string"
ENRICHED_COLUMNS = (*HEADER_COLUMNS, "date", "industry")

MOVER = "industry string, history_avg double, recent_avg double, difference double"
MOVER_COLUMNS = ("industry", "history_avg", "recent_avg", "difference")
