"""Infer a customer's industries from its purchases so its orders can be included in the report.

Scores are stored sparsely as (id, ``industry``, value) rows with zeros omitted, so the vocabulary
can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.customers import collect_sorted_industries
from ordertide.operators.enrichment import explode_industries
from ordertide.operators.joins import lookup
from ordertide.sources.scratch import (
    IterationCheckpointer,
    keeps_only_result,
    materialize,
)

# Votes are scaled to fixed-point integers so that their sum does not depend on row order.
_VOTE_SCALE = 10**9


@keeps_only_result
def propagate_industries(
    purchases: DataFrame, profiles: DataFrame, vocabulary: DataFrame, steps: int = 10
) -> DataFrame:
    """Run label propagation over the bipartite customer-product purchase graph.

    A customer with k official industries is clamped to 1/k for each. In every iteration, products
    take the mean scores of their buyers, then unlabelled customers take the mean scores of their
    products. The labelled customers' contribution is constant, so only the edges of unlabelled
    customers are traversed again.
    """
    edges = _label_purchases(purchases, profiles, vocabulary)
    total_score = F.sum("score").alias("score")
    seeds = explode_industries(
        edges.withColumn("score", 1 / F.array_size("industries") / F.col("buyers"))
    )
    seed_scores = materialize(seeds.groupBy("product_id", "industry").agg(total_score))
    unlabelled_edges = edges.filter(F.col("industries").isNull()).drop("industries")
    customer_degrees = unlabelled_edges.groupBy("customer_id").agg(
        F.count("*").alias("products")
    )
    unlabelled_edges = materialize(
        lookup(unlabelled_edges, customer_degrees, "customer_id")
    )

    def propagate_scores(
        scores: DataFrame, src_col: str, dst_col: str, degree_col: str
    ) -> DataFrame:
        contribution = (F.col("score") / F.col(degree_col)).alias("score")
        return lookup(unlabelled_edges, scores, src_col).select(
            dst_col, "industry", contribution
        )

    def score_customers(product_scores: DataFrame) -> DataFrame:
        contributions = propagate_scores(
            product_scores, "product_id", "customer_id", "products"
        )
        return contributions.groupBy("customer_id", "industry").agg(total_score)

    checkpointer, product_scores = IterationCheckpointer("propagation"), seed_scores
    for _ in range(steps - 1):
        propagated = propagate_scores(
            score_customers(product_scores), "customer_id", "product_id", "buyers"
        )
        combined = seed_scores.union(propagated)
        product_scores = checkpointer.advance(
            combined.groupBy("product_id", "industry").agg(total_score)
        )
    return score_customers(product_scores).filter("score > 0")


@keeps_only_result
def predict_industries(
    purchases: DataFrame, profiles: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Predict each purchasing customer's most likely industry by a weighted vote of its products.

    A product's vote for an industry is the squared share of its other labelled buyers in that
    industry, so products bought across all industries carry little weight. A customer's own labels
    are excluded from the counts (leave-one-out), so predictions for labelled customers can be used
    to evaluate the model without label leakage. With no votes, the prediction defaults to the
    vocabulary entry that sorts first, with zero confidence.
    """
    edges = _label_purchases(purchases, profiles, vocabulary)
    is_labelled = F.col("industries").isNotNull()
    label_counts = explode_industries(edges).groupBy("product_id", "industry").count()

    is_own_label = is_labelled & F.array_contains("industries", F.col("industry"))
    share = (F.col("count") - is_own_label.cast("int")) / (
        F.col("labelled_buyers") - is_labelled.cast("int") + 1
    )
    votes = (
        lookup(edges, label_counts, "product_id", "left")
        .groupBy("customer_id", is_labelled.alias("labelled"), "industry")
        .agg(F.sum(F.ceil(share * share * _VOTE_SCALE)).alias("votes"))
    )
    top_industry = F.min(
        F.when(F.col("votes") > 0, F.struct(-F.col("votes"), "industry"))
    )["industry"]
    default_industry = F.lit(vocabulary.agg(F.min("industry")).first()[0])
    return votes.groupBy("customer_id", "labelled").agg(
        F.coalesce(top_industry, default_industry).alias("predicted_industry"),
        F.coalesce(F.try_divide(F.max("votes"), F.sum("votes")), F.lit(0.0)).alias(
            "confidence"
        ),
    )


def _label_purchases(
    purchases: DataFrame, profiles: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Enrich purchases with the customer's official ``industries`` and the product's buyer counts."""
    official_industries = explode_industries(profiles).join(
        vocabulary, "industry", "left_semi"
    )
    labels = official_industries.groupBy("customer_id").agg(collect_sorted_industries())
    edges = materialize(
        lookup(purchases.hint("rebalance"), labels, "customer_id", "left")
    )
    buyer_counts = edges.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.count("industries").alias("labelled_buyers")
    )
    return lookup(edges, buyer_counts, "product_id")
