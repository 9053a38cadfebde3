"""Shared CTEs for the SQL queries. All times are timezone-naive UTC timestamps."""

NOW = "timestamp '2024-05-31 12:00'"
IN_HISTORY = f"(timestamp BETWEEN timestamp '2024-05-01' AND {NOW})"
IN_RECENT = f"(timestamp BETWEEN timestamp '2024-05-30 12:00' AND {NOW})"

ENRICHED = """
enriched AS (
    SELECT order_id, customer_id, amount, make_timestamp(epoch_us(order_ts)) AS timestamp,
           make_timestamp(epoch_us(order_ts))::date AS date, industry
    FROM industry_orders
),
counted AS (FROM enriched WHERE isfinite(amount) AND timestamp IS NOT NULL)"""

HISTORY = """
history AS (
    SELECT DISTINCT ON (order_id) order_id, customer_id, order_lines, amount,
           make_timestamp(epoch_us(order_ts)) AS timestamp,
           make_timestamp(epoch_us(order_ts))::date AS date
    FROM order_history
),
paid AS (
    FROM history
    WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(amount) AND amount > 0
),
lines AS (
    SELECT order_id, customer_id, timestamp, unnest(order_lines, recursive := true) FROM history
),
sold AS (FROM lines WHERE product_id IS NOT NULL AND volume IS NOT NULL AND isfinite(price))"""

CATALOGUE = """
catalogue AS (
    SELECT product_id, max(product_name) AS product_name,
           max(price) FILTER (isfinite(price)) AS price
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id
)"""

INDUSTRY_LIST = """list_sort(list_distinct(list_filter(
    list_transform(string_split(coalesce(string_agg(specialized_industries, ';'), ''), ';'),
                   lambda piece: trim(piece, ' ')),
    lambda piece: piece <> '')))"""

PROFILES = f"""
profiles AS (
    SELECT customer_id, max(company_name) AS company_name, {INDUSTRY_LIST} AS industries
    FROM customer_list WHERE customer_id IS NOT NULL GROUP BY customer_id
),
bridge AS (SELECT customer_id, unnest(industries) AS industry FROM profiles)"""

VERSIONS = f"""
delivered AS (
    SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at)
    FROM customer_deliveries
),
calendar AS (
    SELECT delivered_at, lag(delivered_at) OVER (ORDER BY delivered_at) AS previous_at,
           lead(delivered_at) OVER (ORDER BY delivered_at) AS next_at
    FROM delivered GROUP BY delivered_at
),
versions AS (
    SELECT delivered_at, customer_id, max(company_name) AS company_name,
           {INDUSTRY_LIST} AS industries
    FROM delivered WHERE customer_id IS NOT NULL GROUP BY delivered_at, customer_id
)"""

# ``held`` maps customers to industries per numbered version, including the pre-delivery baseline.
ERAS = f"""{PROFILES}, {VERSIONS},
eras AS (
    SELECT since, lead(since, 1, timestamp 'infinity') OVER (ORDER BY since) AS until,
           row_number() OVER (ORDER BY since) AS era
    FROM (SELECT delivered_at FROM calendar UNION SELECT timestamp '-infinity') starts(since)
),
held AS (
    FROM (SELECT delivered_at AS since, customer_id, unnest(industries) AS industry FROM versions
          UNION ALL SELECT timestamp '-infinity', customer_id, industry FROM bridge)
    JOIN eras USING (since)
)"""


def _json_field_sql(json_expr: str, field_name: str, sql_type: str) -> str:
    json_types = {
        "varchar": "'VARCHAR'",
        "int": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return (
        f"CASE WHEN json_type({json_expr}, '$.{field_name}') IN ({json_types[sql_type]}) "
        f"THEN try_cast(json_extract_string({json_expr}, '$.{field_name}') AS {sql_type}) END"
    )


def _decode_orders_sql(source_query: str) -> str:
    return rf"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{{]') THEN body END AS doc
    FROM ({source_query})
),
members AS (
    SELECT *, {_json_field_sql("doc", "order_id", "varchar")} AS order_id,
           {_json_field_sql("doc", "customer_id", "varchar")} AS customer_id,
           CASE WHEN json_type(doc, '$.order_lines') = 'ARRAY' THEN list_transform(
               json_extract(doc, '$.order_lines[*]'),
               lambda line: CASE WHEN json_type(line) <> 'NULL' THEN struct_pack(
                   product_id := {_json_field_sql("line", "product_id", "varchar")},
                   volume := {_json_field_sql("line", "volume", "int")},
                   price := {_json_field_sql("line", "price", "double")}) END) END AS order_lines,
           {_json_field_sql("doc", "amount", "double")} AS amount,
           {_json_field_sql("doc", "timestamp", "varchar")} AS time_text
    FROM documents
),
decoded AS (
    SELECT *, CASE WHEN regexp_matches(time_text, '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
              THEN make_timestamp(epoch_us(try_cast(
                  time_text || if(regexp_matches(time_text[17:], '[Z+-]'), '', 'Z') AS timestamptz
              ))) END AS timestamp, "timestamp"::date AS date
    FROM members
),
accepted AS (
    FROM decoded
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND isfinite(amount)
      AND timestamp IS NOT NULL
)"""


MESSAGES = _decode_orders_sql(
    "SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, "
    "try(decode(payload)) AS body FROM order_messages"
)
HISTORY_LINES = _decode_orders_sql(
    "SELECT line_id, line_text AS body FROM history_jsonl"
)


def csv_records_sql(table: str, column_names: tuple[str, ...]) -> str:
    """Build a ``records`` CTE from CSV lines with one field per column. Empty fields are null."""
    pattern = ",".join(['(?:"((?:[^"]|"")*)"|([^",][^,]*))?'] * len(column_names))

    def extract_group(index: int) -> str:
        return f"coalesce(regexp_extract(line_text, '^{pattern}$', {index}), '')"

    fields = ",\n".join(
        f"""nullif(replace({extract_group(2 * i + 1)}, '""', '"') || {extract_group(2 * i + 2)}, '') AS {name}"""
        for i, name in enumerate(column_names)
    )
    return f"""
records AS (
    SELECT line_id, {fields} FROM {table}
    WHERE regexp_full_match(line_text, '{pattern}') AND line_text <> '{",".join(column_names)}'
)"""
