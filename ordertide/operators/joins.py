"""Skew-resistant joins for data dominated by a single customer, product or bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.draws import random_int_below
from ordertide.sources.folders import size_in_bytes
from ordertide.sources.scratch import materialize, create_scratch_folder

BROADCAST_BYTES = 10 * 2**20
MIN_SALTS = 16
TILE_ROWS = 1024
BLOOM_FILTER_MAX_WORDS = 2**21


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts with potentially skewed keys to a dimension of any size.

    Spark broadcasts the dimension if it is under the broadcast threshold, and otherwise splits
    skewed keys across tasks. It cannot split them when the dimension is already partitioned by the
    join key, as it is after an aggregation, so the rebalance hint removes that partitioning.
    """
    return facts.join(
        dimension.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join facts to a snapshot of a dimension, choosing the join strategy by its measured size.

    A snapshot of at most ``broadcast_bytes`` is broadcast. Larger ones use a salted sort-merge
    join, with each fact's salt derived from its ``salt_by`` column.

    Use this where Spark's own planning fails: adaptive query execution (AQE) does not apply to
    stateful streams, the size of exploded facts is underestimated, and skewed keys are not split
    when the next step groups by the join key.
    """
    scratch_folder = create_scratch_folder(dimension.sparkSession, "dimension")
    snapshot = materialize(dimension, scratch_folder)
    if size_in_bytes(dimension.sparkSession, scratch_folder.path) <= broadcast_bytes:
        return facts.join(F.broadcast(snapshot), list(on), how)
    # Use enough salts to spread a key with a third of the facts over a third of the cluster.
    num_salts = max(
        MIN_SALTS, dimension.sparkSession.sparkContext.defaultParallelism // 3
    )
    salted_dimension = snapshot.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_facts = facts.withColumn(
        "salt", random_int_below(num_salts, 0, "salt", salt_by)
    )
    return salted_facts.join(salted_dimension.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that may match a row of ``keys``, without shuffling ``df``.

    The keys are hashed into a broadcast Bloom filter of at most ``BLOOM_FILTER_MAX_WORDS`` words.
    The false positive rate is about 1% for up to ten million keys and rises gradually beyond that.
    """
    keys = keys.select(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 18) % BLOOM_FILTER_MAX_WORDS
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(F.shiftright(key_hash, shift), 64).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("filter_cell")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_cell")) & (
        mask.bitwiseAND(F.col("filter_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many join, splitting large keys into a grid of tiles to limit work per task.

    Rows must be identified by ``left_id`` and ``right_id``, and both sides must include the key's
    row counts in ``left_rows`` and ``right_rows``. Each tile holds up to about ``tile_rows`` rows
    from each side. Only pairs that satisfy ``condition`` are returned.
    """
    join_keys = [on, "left_tile", "right_tile"]

    def count_tiles(side: str) -> Column:
        return F.ceil(F.col(f"{side}_rows") / tile_rows)

    def assign_tiles(df: DataFrame, side: str, other: str) -> DataFrame:
        tiled = df.withColumn(
            f"{side}_tile", random_int_below(count_tiles(side), 0, "tile", f"{side}_id")
        )
        replicated = tiled.withColumn(
            f"{other}_tile", F.explode(F.sequence(F.lit(0), count_tiles(other) - 1))
        )
        return repartition_for_fanout(
            replicated.drop("left_rows", "right_rows"), *join_keys
        )

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), join_keys
    )
    return joined.filter(condition).drop("left_tile", "right_tile")


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across the whole cluster before a step that multiplies its rows.

    Spark sizes tasks by their input, which is a poor estimate of the cost of a fan-out.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
