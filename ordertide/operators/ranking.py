"""Distributed rankings and running totals that avoid sorting a whole group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.sources.scratch import materialize, pin

Ordering = Sequence[Column | str]

# monotonically_increasing_id stores the row offset within the partition in this many low bits.
_ROW_OFFSET_BITS = 33


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Ordering, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles only its local top rows.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= top_n)


def number_rows(
    df: DataFrame, order_by: Ordering, index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive 0-based ``index_col``, and the row count.

    ``order_by`` must define a total order.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
    )
    offset = F.lit(offsets).cast("array<bigint>")[partition_id]
    return (
        sorted_df.withColumn(
            index_col, offset + F.col(index_col) % 2**_ROW_OFFSET_BITS
        ),
        offsets[-1],
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the sums of each value column over the preceding, following and all rows of the group.

    The new columns are ``<column>_before``, ``<column>_after`` and ``<column>_overall``; Spark
    prunes any that are unused. ``order_by`` must define a total order within a group. Rows are
    range-partitioned into slices of similar size, each summed independently and then offset by the
    totals of the group's other slices.
    """
    slice_keys = [*group_cols, "slice"]
    partitioned = _range_partition(df, [*group_cols, *order_by])
    slice_totals = partitioned.groupBy(slice_keys).agg(
        *(F.sum(column).alias(column) for column in value_cols)
    )

    def sum_preceding(
        column: str, partition_cols: Sequence[str], ordering: Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(ordering)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    offsets, running_totals = {}, {}
    for column in value_cols:
        offsets[f"{column}_overall"] = F.sum(column).over(
            Window.partitionBy(*group_cols)
        )
        for name, direction in (
            (f"{column}_before", F.asc),
            (f"{column}_after", F.desc),
        ):
            offsets[name] = sum_preceding(column, group_cols, direction("slice"))
            running_totals[name] = F.col(name) + sum_preceding(
                column, slice_keys, direction("position")
            )
    slice_offsets = slice_totals.withColumns(offsets).drop(*value_cols)
    return (
        partitioned.join(slice_offsets.hint("merge"), slice_keys)
        .withColumns(running_totals)
        .drop("slice", "position")
    )


def with_previous_row(df: DataFrame) -> DataFrame:
    """Add each row's predecessor as ``previous``, ordering by all columns, and drop the first row.

    Rows must be distinct. Each range partition is sorted independently, together with the last row
    of the preceding partition.
    """
    row_struct = F.struct(*df.columns)
    partitioned = _range_partition(df, df.columns).drop("position")
    last_rows = neighbours(
        partitioned.groupBy("slice").agg(F.max(row_struct).alias("last"))
    )
    boundary_rows = last_rows.filter("previous is not null").select(
        "previous.last.*", "current.slice"
    )
    previous_row = F.lag(row_struct).over(
        Window.partitionBy("slice").orderBy(*df.columns)
    )
    lagged = partitioned.union(boundary_rows).withColumn("previous", previous_row)
    return lagged.filter("previous is not null").drop("slice")


def neighbours(small_df: DataFrame) -> DataFrame:
    """Return ``previous``, ``current`` and ``next`` structs for each row, ordering by all columns.

    This runs in a single task. Use it for small inputs, such as one row per partition or per
    delivered file, and never for orders.
    """
    collected = small_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("series")
    )
    return collected.select(
        "series", F.posexplode("series").alias("place", "current")
    ).select(
        F.get("series", F.col("place") - 1).alias("previous"),
        "current",
        F.get("series", F.col("place") + 1).alias("next"),
    )


def _range_partition(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition and sort, adding the partition id as ``slice`` and an increasing ``position``.

    The result is pinned because range boundaries are sampled and could change on recomputation.
    """
    position_cols = {
        "slice": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return pin(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )
