"""Frequent itemset mining: products that are often ordered together."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.joins import join_dimension, repartition_for_fanout
from ordertide.operators.orders import basket_product_ids, deduplicate_orders
from ordertide.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def frequent_sets(
    history: DataFrame,
    min_support: float = 0.005,
    min_orders: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` products among non-empty baskets.

    Follows Apriori: infrequent products are pruned and identical baskets are merged, then itemsets
    grow one product at a time, and only frequent ones are extended. Each size first prunes products
    that appear in no frequent itemset of the previous size, then scans the baskets once, shuffling
    only counts.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    with_baskets = history.withColumn("basket", basket_product_ids())
    orders = materialize(
        deduplicate_orders(with_baskets, "basket").filter(F.size("basket") > 0)
    )
    total_orders = orders.count()
    min_count = max(min_orders, math.ceil(total_orders * Fraction(str(min_support))))
    products = (
        orders.select(F.explode("basket").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    products = products.filter(F.col("count") >= min_count)
    baskets = orders.groupBy("basket").count()

    frequent_itemsets = []
    for size in range(2, max_size + 1):
        baskets = materialize(
            repartition_for_fanout(_prune_baskets(products, baskets, size))
        )
        # An occurrence holds a basket, an itemset in it, and the position of the itemset's last item.
        empty_itemset = {
            "product_ids": F.array().cast("array<string>"),
            "place": F.lit(0),
        }
        occurrences = _extend_itemsets(
            _extend_itemsets(baskets.withColumns(empty_itemset))
        )
        for prefixes in frequent_itemsets:
            occurrences = _extend_itemsets(
                occurrences.join(prefixes, "product_ids", "left_semi")
            )
        counts = occurrences.groupBy("product_ids").agg(
            F.sum("count").alias("order_count")
        )
        frequent_itemsets.append(
            materialize(counts.filter(F.col("order_count") >= min_count))
        )
        products = (
            frequent_itemsets[-1]
            .select(F.explode("product_ids").alias("product_id"))
            .distinct()
        )

    support = F.col("order_count") / max(total_orders, 1)
    return reduce(DataFrame.union, frequent_itemsets).withColumn("support", support)


def _prune_baskets(products: DataFrame, baskets: DataFrame, min_size: int) -> DataFrame:
    """Restrict baskets to ``products``, drop those below ``min_size`` and re-aggregate the counts."""
    keyed_baskets = baskets.withColumn("origin", F.md5(F.to_json("basket")))
    items = keyed_baskets.select(
        "origin", "count", F.explode("basket").alias("product_id")
    )
    return (
        join_dimension(items, products.select("product_id"), ["product_id"], "origin")
        .groupBy("origin", "count")
        .agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
        .filter(F.size("basket") >= min_size)
        .groupBy("basket")
        .agg(F.sum("count").alias("count"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Emit one extended itemset for each product after the itemset's last item in the basket."""
    product = F.element_at("basket", F.col("place"))
    return (
        occurrences.filter(F.col("place") < F.size("basket"))
        .withColumn(
            "place", F.explode(F.sequence(F.col("place") + 1, F.size("basket")))
        )
        .withColumn("product_ids", F.array_append("product_ids", product))
    )
