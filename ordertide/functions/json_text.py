"""Strict JSON parsing expressions.

Spark's ``from_json`` is permissive: it coerces numbers to strings, accepts single quotes, ignores
trailing content and returns partial results for truncated documents. Orders require strict parsing.
There are two ways to determine a field's JSON type. Variants are fast but fail on duplicate keys.
Tagged JSON, in which every string is prefixed with ``s``, is slower but handles any well-formed
document.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_COMMON_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# (leading separator in the canonical format, default value) for each capture group above.
_TIMESTAMP_PARTS = (
    ("", ""),
    ("-", ""),
    ("-", ""),
    ("T", "0"),
    (":", "0"),
    (":", "0"),
    (".", "0"),
    ("", "Z"),
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json_object(text: Column, fields_ddl: str | None = None) -> Column:
    """Parse ``text`` into a struct with ``fields_ddl``, or a string map if no schema is given.

    Return null unless the entire input is exactly one well-formed JSON object.
    """
    element_type = (
        f"struct<{fields_ddl}, seal: string>" if fields_ddl else "map<string, string>"
    )
    schema = f"body array<{element_type}>, damage string"

    def parse(text: Column) -> Column:
        # Wrap the input in an array between two sentinels containing its hash, which the input
        # cannot forge. Truncated or trailing content then breaks the syntax or shifts a sentinel.
        digest = F.xxhash64(text).cast("string")
        sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
        envelope = F.concat(
            F.lit('{"body":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
        )

        def extract_payload(parsed: Column) -> Column:
            body = parsed.body
            sentinels_match = (F.size(body) == 3) & (F.get(body, 0)["seal"] == digest)
            sentinels_match &= F.get(body, 2)["seal"] == F.get(body, 0)["seal"]
            return F.when(parsed.damage.isNull() & sentinels_match, body[1])

        return evaluate_once(
            F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_payload
        )

    return evaluate_once(text, parse)


def tag_json_strings(text: Column) -> Column:
    """Prefix every JSON string, including object keys, with ``s``."""
    return F.regexp_replace(text, _STRING_LITERAL_PATTERN, '"s$1"')


def untag_json_string(value: Column) -> Column:
    """Strip the ``s`` prefix from a tagged JSON string. Return null for other JSON types."""
    return F.when(value.startswith("s"), F.substr(value, F.lit(2)))


def member_types(text: Column) -> Column:
    """Return a JSON object's ``(field, json_type)`` pairs, keeping the last entry for each key."""
    reversed_entries = F.reverse(
        F.map_entries(parse_json_object(tag_json_strings(text)))
    )

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries, lambda e, i: F.array_position(entries["key"], e.key) == i + 1
        )

    def infer_field_type(entry: Column) -> Column:
        first_char = F.substring(entry.value, 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            untag_json_string(entry.key).alias("field"), json_type.alias("json_type")
        )

    return F.transform(
        evaluate_once(reversed_entries, deduplicate_keys), infer_field_type
    )


def variant_as_string(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_as_number(value: Column) -> Column:
    """Cast a variant to double if it holds an unquoted JSON number; otherwise return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def parse_iso_timestamp(value: Column) -> Column:
    """Parse an ISO-8601 calendar date or datetime, defaulting to UTC. Return null if invalid."""

    def parse(text: Column) -> Column:
        # Append "Z" if there is no offset; otherwise Spark would use the session time zone.
        with_offset = F.concat(
            text, F.when(text.rlike(r"(Z|[+-]..:..)\z"), "").otherwise("Z")
        )
        parts = []
        for group, (separator, default) in enumerate(_TIMESTAMP_PARTS, 1):
            group_value = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group)
            parts += [F.lit(separator), F.regexp_replace(group_value, r"\A\z", default)]
        normalized = F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), with_offset)
        return normalized.when(
            text.rlike(_ISO_TIMESTAMP_PATTERN), F.concat(*parts)
        ).try_cast("timestamp_ltz")

    return evaluate_once(value, parse)
