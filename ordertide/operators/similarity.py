"""Find customers with similar product sets using MinHash LSH, avoiding an all-pairs comparison."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.draws import random_int_below
from ordertide.operators.joins import lookup, repartition_for_fanout, tiled_join
from ordertide.operators.ranking import number_rows
from ordertide.sources.scratch import keeps_only_result, materialize

_BITMAP_WORDS = [f"bits_{word}" for word in range(8)]
# Maximum average weight of a bucket's tiles. A product set's weight is its size plus fixed overhead.
_TILE_WEIGHT = 2**19
_PRODUCT_SET_WEIGHT = 64
_SIDES = ("left", "right")


@keeps_only_result
def similar_ranges(
    purchases: DataFrame,
    min_jaccard: float = 0.4,
    min_products: int = 8,
    miss_rate: float = 0.002,
    hashes: int = 3,
) -> DataFrame:
    """Find customer pairs whose product sets have a Jaccard similarity of at least ``min_jaccard``.

    Identical product sets are deduplicated, so their customers are always paired and each set is
    searched only once. MinHash LSH generates candidates among the distinct sets, with a false
    negative rate of ``miss_rate`` at the threshold and less above it. Reported metrics are exact.

    Whether a pair is found is independent of the other data. More ``hashes`` per band reduce
    false positives but require more bands for the same miss rate.
    """
    if not (0 < min_jaccard < 1 and 0 < miss_rate < 1):
        raise ValueError("min_jaccard and miss_rate must lie between 0 and 1")
    purchases = materialize(purchases)
    members = materialize(
        purchases.groupBy("customer_id")
        .agg(_fingerprint().alias("fingerprint"), F.count("*").alias("size"))
        .filter(F.col("size") >= min_products)
    )
    # Each distinct product set is keyed by its lowest customer ID, stored as range_id.
    distinct_sets = materialize(
        members.groupBy("fingerprint", "size").agg(
            F.min("customer_id").alias("range_id"), F.count("*").alias("members")
        )
    )
    set_items = purchases.withColumnRenamed("customer_id", "range_id")
    set_items = materialize(
        lookup(set_items, distinct_sets.select("range_id", "members"), "range_id")
    )

    num_bands = math.ceil(math.log(miss_rate) / math.log1p(-(min_jaccard**hashes)))
    candidates = _generate_candidate_pairs(
        _assign_lsh_buckets(set_items, num_bands, hashes),
        _build_product_sets(set_items),
    )
    similar_pairs = _filter_by_jaccard(candidates, min_jaccard)
    shared_sets = distinct_sets.filter("members > 1")
    identical_pairs = shared_sets.select(
        "range_id", "members", "range_id", "members", "size", F.lit(1.0)
    )
    members = lookup(members, distinct_sets, ["fingerprint", "size"]).select(
        "customer_id", "range_id"
    )
    return _expand_to_customer_pairs(
        materialize(similar_pairs.union(identical_pairs)), members
    )


def _fingerprint() -> Column:
    """Return an aggregate expression for an order-independent 128-bit hash of a product set."""
    hash_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "product_id")))
        for salt in ("high", "low")
    )
    return F.concat_ws("-", *hash_parts)


def _bitmap() -> list[Column]:
    """Return aggregate expressions for the words of a bitmap in which each product sets one bit."""
    bit_index = F.pmod("code", 64 * len(_BITMAP_WORDS))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    return [
        F.bit_or(
            F.when(F.shiftright(bit_index, 6) == word_index, mask).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_BITMAP_WORDS)
    ]


def _build_product_sets(set_items: DataFrame) -> DataFrame:
    """Build one row per product set with its dictionary-encoded ``products`` and their bitmap.

    ``hidden`` counts products lost to bit collisions. The most frequent products get distinct bits.
    """
    product_counts = set_items.groupBy("product_id").count()
    codes, num_products = number_rows(
        product_counts, [F.desc("count"), "product_id"], "code"
    )
    codes = codes.select(
        "product_id", F.col("code").cast("short" if num_products <= 2**15 else "int")
    )
    return (
        lookup(set_items, codes, "product_id")
        .groupBy("range_id", "members")
        .agg(
            F.count("*").alias("size"),
            *_bitmap(),
            F.collect_list("code").alias("products"),
        )
        .withColumn("hidden", F.col("size") - sum(map(F.bit_count, _BITMAP_WORDS)))
    )


def _assign_lsh_buckets(set_items: DataFrame, num_bands: int, hashes: int) -> DataFrame:
    """Return each product set's MinHash bucket for every band, along with the set's size."""
    minhashes = [F.min(F.xxhash64(F.lit(i), "band", "product")) for i in range(hashes)]
    return (
        repartition_for_fanout(
            set_items.select("range_id", F.xxhash64("product_id").alias("product")),
            "range_id",
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("range_id", "band")
        .agg(F.xxhash64("band", *minhashes).alias("bucket"), F.count("*").alias("size"))
        .drop("band")
    )


def _generate_candidate_pairs(buckets: DataFrame, product_sets: DataFrame) -> DataFrame:
    """Pair rows of ``product_sets`` as ``left`` and ``right``, once for each bucket they share.

    Skewed buckets are split into tiles, and each pair of tiles forms a separate group. Candidate
    pairs far outnumber the product sets, so they must be filtered before any shuffle.
    """
    buckets = materialize(buckets)
    required_tiles = F.ceil(
        F.sum(F.col("size") + _PRODUCT_SET_WEIGHT) / _TILE_WEIGHT
    ).alias("tiles")
    skewed_buckets = materialize(
        buckets.groupBy("bucket").agg(required_tiles).filter("tiles > 1")
    )
    entries = lookup(buckets.drop("size"), skewed_buckets, "bucket", "left").join(
        product_sets, "range_id"
    )

    num_tiles = F.coalesce("tiles", F.lit(1))
    group_cols = ["bucket", "left_tile", "right_tile"]
    tile_id = random_int_below(num_tiles, 0, "tile", "range_id")
    replicated = entries.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        "bucket",
        F.least(tile_id, "facing").alias("left_tile"),
        F.greatest(tile_id, "facing").alias("right_tile"),
        F.when(tile_id <= F.col("facing"), F.struct(*product_sets.columns)).alias(
            "left"
        ),
        F.when(tile_id > F.col("facing"), F.struct(*product_sets.columns)).alias(
            "right"
        ),
    )
    agg_exprs = (F.collect_list(side).alias(f"{side}s") for side in _SIDES)
    tile_pairs = (
        repartition_for_fanout(replicated, *group_cols)
        .groupBy(group_cols)
        .agg(*agg_exprs)
    )
    is_cross_tile = F.col("left_tile") != F.col("right_tile")
    right_sets = F.when(is_cross_tile, F.col("rights")).otherwise(F.col("lefts"))
    return (
        tile_pairs.select("*", F.posexplode("lefts").alias("left_place", "left"))
        .select("*", F.posexplode(right_sets).alias("right_place", "right"))
        .filter(is_cross_tile | (F.col("left_place") < F.col("right_place")))
        .select(*_SIDES)
    )


def _filter_by_jaccard(candidates: DataFrame, min_jaccard: float) -> DataFrame:
    """Filter candidates by exact Jaccard similarity before any shuffle, then deduplicate them.

    The overlap is at most the common bit count plus the smaller ``hidden`` count. This bound prunes
    most false positives before the array intersection (based on Sandes et al., "Bitmap Filter").
    """
    left, right = map(F.col, _SIDES)
    total_size = left["size"] + right["size"]
    common_bits = sum(
        F.bit_count(left[word].bitwiseAND(right[word])) for word in _BITMAP_WORDS
    )
    max_overlap = common_bits + F.least(left["hidden"], right["hidden"])
    overlap = F.size(F.array_intersect(left["products"], right["products"])).cast(
        "bigint"
    )
    # Subtract an epsilon so rounding errors cannot drop a pair before the exact Jaccard check.
    required_overlap = total_size * (min_jaccard / (1 + min_jaccard) - 1e-9)
    set_keys = [F.struct(side["range_id"], side["members"]) for side in (left, right)]
    return (
        candidates.filter(
            (max_overlap >= required_overlap) & (overlap >= required_overlap)
        )
        .select(F.least(*set_keys), F.greatest(*set_keys), overlap, total_size)
        .toDF(*_SIDES, "shared", "sizes")
        .select(
            "left.*",
            "right.*",
            "shared",
            F.col("shared") / (F.col("sizes") - F.col("shared")),
        )
        .toDF(
            "left_id",
            "left_rows",
            "right_id",
            "right_rows",
            "shared_products",
            "jaccard",
        )
        .filter(F.col("jaccard") >= min_jaccard)
        .distinct()
    )


def _expand_to_customer_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of product sets into the final customer pairs."""
    pair = F.struct("left_id", "right_id", "shared_products", "jaccard")
    pairs = set_pairs.withColumn("pair", pair)
    is_one_to_one = (F.col("left_rows") == 1) & (F.col("right_rows") == 1)
    left, right = (
        pairs.filter(~is_one_to_one)
        .join(members, F.col(f"{side}_id") == F.col("range_id"))
        .select(
            "pair", "left_rows", "right_rows", F.col("customer_id").alias(f"{side}_id")
        )
        for side in _SIDES
    )
    is_unique_pair = F.expr("pair.left_id != pair.right_id or left_id < right_id")
    expanded = tiled_join(left, right, "pair", is_unique_pair)
    return expanded.union(pairs.filter(is_one_to_one).select(expanded.columns)).select(
        F.least("left_id", "right_id").alias("customer_a"),
        F.greatest("left_id", "right_id").alias("customer_b"),
        "pair.shared_products",
        "pair.jaccard",
    )
