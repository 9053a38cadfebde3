"""Operations on small score vectors stored as fixed-length arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_vector(length: int, element_expr: Callable[[int], str]) -> Column:
    """Build an array from one SQL expression per index. Unlike array lambdas, this uses codegen."""
    return F.expr(f"array({', '.join(map(element_expr, range(length)))})")


def vector_sum(col_name: str, length: int) -> Column:
    """Return the element-wise sum of ``col_name`` across rows, aliased to the same name."""
    return build_vector(length, lambda i: f"sum({col_name}[{i}])").alias(col_name)


def vector_mean(col_name: str, length: int) -> Column:
    """Return the element-wise mean of ``col_name`` across rows, aliased to the same name."""
    return build_vector(length, lambda i: f"avg({col_name}[{i}])").alias(col_name)


def normalize_to_unit_sum(vector: Column) -> Column:
    """Scale the vector so that its elements sum to 1."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda total, value: total + value,
        lambda total: F.transform(vector, lambda value: F.try_divide(value, total)),
    )


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Return the dot product of two vector columns."""
    return F.expr(
        " + ".join(f"{left_col}[{i}] * {right_col}[{i}]" for i in range(length))
    )
