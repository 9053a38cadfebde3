"""Parse and validate single CSV lines, where embedded quotes are escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'


def parse_csv_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of untrimmed strings. Empty fields become null."""
    return F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), {"escape": '"'}
    )


def csv_validation_error(line: Column, field_count: int) -> Column:
    """Return the rejection reason, or null if the line is valid CSV with ``field_count`` fields."""
    return (
        F.when(
            line.rlike(
                rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
            ),
            None,
        )
        .when(
            line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "wrong_field_count",
        )
        .otherwise("bad_quoting")
    )
