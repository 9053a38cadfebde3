"""Product recommendations from a small number of latent factors (``tastes``).

Training alternates between soft clustering of products and of customers. Each iteration takes two
joins and two aggregations over the purchases, with no product-product or customer-product cross
join. An upper bound on the score prunes candidates before scoring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.draws import random_int_below
from ordertide.functions.vectors import (
    dot,
    normalize_to_unit_sum,
    vector_mean,
    vector_sum,
)
from ordertide.operators.joins import lookup, join_dimension, repartition_for_fanout
from ordertide.operators.ranking import get_top_n_per_group, with_running_totals
from ordertide.sources.scratch import keeps_only_result, materialize

# Exponents that sharpen the factor weights, so repeated averaging does not collapse the factors.
_PRODUCT_CONTRAST = 4
_CUSTOMER_CONTRAST = 2
# Allows for rounding error, since scores are compared in single precision.
_SCORE_BOUND_FACTOR = 1 - 1e-6
_MIN_PRODUCT_WEIGHT = 1e-46


@keeps_only_result
def recommend(
    purchases: DataFrame, count: int = 10, tastes: int = 16, **training
) -> DataFrame:
    """Return up to ``count`` ranked products per customer that only other customers have bought.

    The result is the exact top N by the dot product of customer ``mix`` and product ``appeal``.
    """
    purchases = materialize(purchases)
    customer_factors, product_factors = fit_latent_factors(
        purchases, tastes, **training
    )
    factor_shares = product_factors.select(
        "product_id", F.posexplode("appeal").alias("taste", "share")
    )

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        scored = (
            candidates.select("customer_id", "product_id")
            .distinct()
            .join(purchases, ["customer_id", "product_id"], "left_anti")
            .join(customer_factors, "customer_id")
            .join(product_factors, "product_id")
            .select(
                "customer_id", "product_id", dot("mix", "appeal", tastes).alias("score")
            )
        )
        return get_top_n_per_group(
            scored, "customer_id", _order_by_score("score"), count
        )

    initial_top_n = materialize(
        rank_candidates(
            _get_top_factor_candidates(customer_factors, factor_shares, count)
        )
    )
    thresholds = customer_factors.join(
        initial_top_n.filter(F.col("rank") == count), "customer_id"
    )
    extra_candidates = _get_threshold_candidates(
        thresholds.drop("product_id"), factor_shares, tastes
    )
    top_n = rank_candidates(
        initial_top_n.unionByName(extra_candidates, allowMissingColumns=True)
    )
    return top_n.select("customer_id", "rank", "product_id")


def fit_latent_factors(
    purchases: DataFrame, tastes: int = 16, passes: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit the customer factors (``mix``, summing to 1) and the product factors (``appeal``)."""

    def compute_customer_mixes(product_mixes: DataFrame) -> DataFrame:
        per_customer = lookup(purchases, product_mixes, "product_id").groupBy(
            "customer_id"
        )
        return per_customer.agg(vector_mean("mix", tastes), F.count("*").alias("owned"))

    initial_factor = random_int_below(tastes, seed, "taste", "product_id")
    one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(tastes - 1)), lambda i: i == initial_factor
    )
    products = purchases.select("product_id").distinct()
    products = products.withColumn("mix", one_hot.cast("array<double>"))
    for _ in range(passes):
        product_factors = _compute_product_factors(
            purchases, compute_customer_mixes(products), tastes
        )
        products = product_factors.select(
            "product_id",
            _sharpen_distribution("appeal", _PRODUCT_CONTRAST).alias("mix"),
        )

    customer_factors = compute_customer_mixes(products).withColumn(
        "mix", _sharpen_distribution("mix", _CUSTOMER_CONTRAST)
    )
    customer_factors = materialize(customer_factors)
    return customer_factors, _compute_product_factors(
        purchases, customer_factors, tastes
    )


def _compute_product_factors(
    purchases: DataFrame, customer_factors: DataFrame, tastes: int
) -> DataFrame:
    """Compute each product's share of the purchases attributed to each factor."""
    weighted = lookup(purchases, customer_factors, "customer_id")
    weights = materialize(weighted.groupBy("product_id").agg(vector_sum("mix", tastes)))
    totals = weights.agg(vector_sum("mix", tastes)).first().mix
    scales = F.lit([1 / total if total else 0.0 for total in totals])
    normalized_weights = F.zip_with("mix", scales, lambda weight, scale: weight * scale)
    return weights.select("product_id", normalized_weights.alias("appeal"))


def _get_top_factor_candidates(
    customers: DataFrame, factor_shares: DataFrame, count: int
) -> DataFrame:
    """Return the top products of each customer's dominant factor.

    Fetches enough candidates to leave ``count`` even if the customer's own purchases all rank first.
    """
    counted = factor_shares.withColumn("products", F.lit(1))
    rankings = with_running_totals(
        counted, ["taste"], _order_by_score("share"), ["products"]
    ).select("taste", (F.col("products_before") + 1).alias("place"), "product_id")
    dominant_factor = F.array_position("mix", F.array_max("mix")).cast("int") - 1
    candidate_ranks = repartition_for_fanout(customers, "customer_id").select(
        "customer_id",
        dominant_factor.alias("taste"),
        F.explode(F.sequence(F.lit(1), F.col("owned") + count)).alias("place"),
    )
    return join_dimension(candidate_ranks, rankings, ["taste", "place"], "customer_id")


def _get_threshold_candidates(
    customers: DataFrame, factor_shares: DataFrame, tastes: int
) -> DataFrame:
    """Return every product that could reach each customer's threshold ``score``.

    Weak factors together contribute at most half of the threshold, even at their maximum shares.
    The strong factors must supply the remainder. Since a weighted mean cannot exceed its largest
    value, a candidate's share in some strong factor is at least the remainder divided by the total
    weight of the strong factors.
    """
    max_shares = dict(factor_shares.groupBy("taste").agg(F.max("share")).collect())
    max_share = F.lit([max_shares.get(factor, 0.0) for factor in range(tastes)])[
        F.col("taste")
    ]
    is_weak = F.col("weight") * max_share <= F.col("score") / (2 * tastes)
    customer_window = Window.partitionBy("customer_id")
    weak_bound = F.sum(
        F.when(is_weak, F.col("weight") * max_share).otherwise(0.0)
    ).over(customer_window)
    strong_weight = F.sum(F.when(~is_weak, F.col("weight"))).over(customer_window)

    def to_log_bucket(share: Column) -> Column:
        return F.floor(3 * F.log2(F.greatest(share, F.lit(_MIN_PRODUCT_WEIGHT))))

    candidate_buckets = (
        repartition_for_fanout(customers, "customer_id")
        .select("customer_id", "score", F.posexplode("mix").alias("taste", "weight"))
        .withColumn(
            "least", (F.col("score") * _SCORE_BOUND_FACTOR - weak_bound) / strong_weight
        )
        .filter(~is_weak & (F.col("least") <= max_share))
        .withColumn(
            "band",
            F.explode(
                F.sequence(to_log_bucket(F.col("least")), to_log_bucket(max_share))
            ),
        )
    )
    bucketed_shares = factor_shares.filter("share > 0").withColumn(
        "band", to_log_bucket(F.col("share"))
    )
    candidates = join_dimension(
        candidate_buckets, bucketed_shares, ["taste", "band"], "customer_id"
    )
    return candidates.filter("share >= least").select("customer_id", "product_id")


def _sharpen_distribution(vector_col: str, exponent: int) -> Column:
    return normalize_to_unit_sum(
        F.transform(vector_col, lambda value: F.pow(value, exponent))
    )


def _order_by_score(score_col: str) -> list[Column]:
    """Sort by descending score in single precision, so summation error does not break ties."""
    return [F.col(score_col).cast("float").desc(), F.col("product_id")]
