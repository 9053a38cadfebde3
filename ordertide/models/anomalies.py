"""Score order anomalies relative to other orders from the same customer and its industries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import HOUR, time_bucket_index, utc_date
from ordertide.functions.numbers import is_finite
from ordertide.operators.joins import lookup
from ordertide.operators.movers import stable_stddev_pop
from ordertide.operators.orders import basket_product_ids, deduplicate_orders
from ordertide.sources.scratch import keeps_only_result, materialize

FACETS = ("basket", "amount", "time")

_FEATURE_FACETS = ("basket", "time")
# Maximum distinct features collected into one row per buyer. Buyers above it use a per-feature join.
_MOST_GATHERED = 256
# Pseudo-count given to the parent group's distribution when smoothing a subgroup.
_PRIOR_WEIGHT = 10.0
_BACKGROUND_PROBABILITY = 0.01
_ROUNDING_DIGITS = 6
# Log amounts are rounded to this step before computing quartiles, to bound per-group cardinality.
_LOG_STEP = 1 / 32
_MIN_SPREAD = 0.1
_IQR_PER_STDDEV = 1.349
_MISSING_AMOUNT_DEVIATIONS = 10.0


@keeps_only_result
def anomaly_scores(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per order with its basket, amount and time surprisals and overall ``score``.

    An order's categorical features are its products and its time-of-day bucket, split by weekday or
    weekend. A feature's surprisal is -log2 of its frequency in the customer's other orders,
    smoothed towards customers in the same industries and then all customers. The amount's surprisal
    grows with the distance of the log amount from the customer's median, which is smoothed the same
    way. ``score`` is the L2 norm of the three surprisals' z-scores, each floored at zero, and
    ``main_reason`` names the largest.
    """
    log_amount = F.when(
        is_finite("amount"), F.signum("amount") * F.log1p(F.abs("amount"))
    ).alias("size")
    order_features = history.select(
        "order_id", "customer_id", log_amount, *_build_feature_columns()
    )
    orders = materialize(
        deduplicate_orders(order_features, "customer_id", "size", *_FEATURE_FACETS)
    )
    # Orders with a null customer are scored as if they came from a single customer.
    orders = orders.withColumn("buyer", F.coalesce("customer_id", F.lit("")))
    peer_groups = profiles.select("customer_id", F.concat_ws(";", "industries"))
    scored = materialize(
        _compute_surprisals(
            orders, materialize(peer_groups.toDF("buyer", "industries"))
        )
    )

    surprisal_cols = [f"{facet}_surprise" for facet in FACETS]
    stats = scored.agg(
        *(F.array(F.avg(name), stable_stddev_pop(name)) for name in surprisal_cols)
    ).first()
    z_scores = [
        F.greatest((F.col(name) - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(surprisal_cols, stats)
    ]
    max_z_score = F.greatest(*z_scores)
    reasons = (
        F.when((z > 0) & (z == max_z_score), facet)
        for facet, z in zip(FACETS, z_scores)
    )
    score = F.round(F.sqrt(sum(z * z for z in z_scores)), _ROUNDING_DIGITS)
    return scored.withColumns({"score": score, "main_reason": F.coalesce(*reasons)})


def _build_feature_columns() -> list[Column]:
    """Build the ``basket`` (product ids) and ``time`` (time-of-week bucket) feature columns."""
    missing = F.lit("missing")
    is_weekend = (F.weekday(utc_date("timestamp")) >= 5).cast("int")
    time_bucket = is_weekend * 8 + F.pmod(time_bucket_index("timestamp", 3 * HOUR), 8)
    return [
        F.when(F.size(basket_product_ids()) > 0, basket_product_ids())
        .otherwise(F.array(missing))
        .alias("basket"),
        F.coalesce(time_bucket.cast("string"), missing).alias("time"),
    ]


def _get_facet_features(facet: str) -> Column:
    return F.col(facet) if facet == "basket" else F.array(facet)


def _explode_features(orders: DataFrame, *keep_cols: str) -> DataFrame:
    facets = F.create_map(
        *(part for f in _FEATURE_FACETS for part in (F.lit(f), _get_facet_features(f)))
    )
    by_facet = orders.select(*keep_cols, F.explode(facets).alias("facet", "traits"))
    return by_facet.select(*keep_cols, "facet", F.explode("traits").alias("trait"))


def _join_peer_groups(df: DataFrame, peer_groups: DataFrame) -> DataFrame:
    return materialize(
        lookup(df, peer_groups, "buyer", "left").fillna({"industries": ""})
    )


def _compute_surprisals(orders: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Compute each order's three surprisals, using leave-one-out feature frequencies.

    Each buyer's baseline is collected into one row, so orders are shuffled once without being
    exploded. Only orders from buyers with too many distinct features for that are exploded.
    """
    counts = (
        _explode_features(orders, "buyer").groupBy("buyer", "facet", "trait").count()
    )
    feature_counts = _join_peer_groups(counts, peer_groups)
    peer_probs = materialize(_compute_peer_probabilities(feature_counts))

    def when_facet(facet: str, value: Column) -> Column:
        return F.when(F.col("facet") == facet, value)

    totals = (
        F.sum(when_facet(facet, F.col("count"))).alias(f"{facet}_total")
        for facet in _FEATURE_FACETS
    )
    buyers = feature_counts.groupBy("buyer").agg(
        (F.count("*") > _MOST_GATHERED).alias("wide"), *totals
    )
    buyers = materialize(
        buyers.join(_compute_amount_baselines(orders, peer_groups), "buyer")
    )
    wide_buyers = materialize(buyers.filter("wide"))

    def compute_weights(how: str) -> DataFrame:
        weight = F.col("count") - 1 + _PRIOR_WEIGHT * F.col("chance")
        joined = feature_counts.join(wide_buyers, "buyer", how).join(
            peer_probs, ["industries", "facet", "trait"]
        )
        return joined.select("buyer", "facet", "trait", weight.alias("weight"))

    def surprisal(facet: str, weight: Column) -> Column:
        return -F.log2(weight / (F.col(f"{facet}_total") - 1 + _PRIOR_WEIGHT))

    def collect_weight_map(facet: str) -> Column:
        entries = F.collect_list(when_facet(facet, F.struct("trait", "weight")))
        return F.map_from_entries(entries).alias(f"{facet}_weights")

    def mean_surprisal(facet: str) -> Column:
        features = _get_facet_features(facet)
        weight_map = F.col(f"{facet}_weights")
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, x: acc + surprisal(facet, weight_map[x])
        )
        return (total / F.size(features)).alias(facet)

    weight_maps = (
        compute_weights("left_anti")
        .groupBy("buyer")
        .agg(*map(collect_weight_map, _FEATURE_FACETS))
    )
    narrow_scores = orders.join(
        materialize(buyers.join(weight_maps, "buyer")), "buyer"
    ).select(
        "order_id",
        "customer_id",
        _amount_surprisal(),
        *map(mean_surprisal, _FEATURE_FACETS),
    )

    order_cols = "order_id", "customer_id", "amount"
    wide_features = _explode_features(
        orders.join(wide_buyers, "buyer").select("*", _amount_surprisal()),
        *order_cols,
        "buyer",
        *(f"{facet}_total" for facet in _FEATURE_FACETS),
    )
    means = (
        F.avg(when_facet(f, surprisal(f, F.col("weight")))).alias(f)
        for f in _FEATURE_FACETS
    )
    weighted_features = lookup(
        wide_features, compute_weights("left_semi"), ["buyer", "facet", "trait"]
    )
    rounded = (
        F.round(facet, _ROUNDING_DIGITS).alias(f"{facet}_surprise") for facet in FACETS
    )
    all_scores = narrow_scores.unionByName(
        weighted_features.groupBy(*order_cols).agg(*means)
    )
    return all_scores.select("order_id", "customer_id", *rounded)


def _amount_surprisal() -> Column:
    """Return the surprisal of ``size`` under a heavy-tailed distribution at the buyer's median."""
    z_score = (F.col("size") - F.col("level")) / F.greatest(
        "spread", F.lit(_MIN_SPREAD)
    )
    z_score = F.coalesce(z_score, F.lit(_MISSING_AMOUNT_DEVIATIONS))
    # Student's t with four degrees of freedom, relative to its peak density.
    return (2.5 * F.log2(1 + z_score * z_score / 4)).alias("amount")


def _compute_amount_baselines(orders: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Estimate the location (``level``) and scale (``spread``) of each buyer's log amounts."""
    bins = orders.groupBy(
        "buyer", (F.round(F.col("size") / _LOG_STEP) * _LOG_STEP).alias("step")
    )
    bins = _join_peer_groups(bins.agg(F.count("size").alias("orders")), peer_groups)
    order_count = F.col("orders")
    quartiles = F.percentile("step", [0.25, 0.5, 0.75], order_count)
    agg_exprs = [
        F.sum("orders").alias("orders"),
        quartiles[1].alias("own_level"),
        ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("own_spread"),
    ]

    def smooth(df: DataFrame, key: str) -> DataFrame:
        # Scale takes more orders to estimate than location, so it gets a stronger prior.
        for name, weight in (("level", _PRIOR_WEIGHT / 5), ("spread", _PRIOR_WEIGHT)):
            weighted_estimate = F.coalesce(
                order_count * F.col(f"own_{name}"), F.lit(0.0)
            )
            df = df.withColumn(
                name,
                (weighted_estimate + weight * F.col(name)) / (order_count + weight),
            )
        return df.select(key, "level", "spread")

    global_stats = bins.agg(*agg_exprs).first()
    prior = {
        "level": F.lit(global_stats.own_level or 0.0),
        "spread": F.lit(global_stats.own_spread or 0.0),
    }
    peer_stats = smooth(
        bins.groupBy("industries").agg(*agg_exprs).withColumns(prior), "industries"
    )
    buyer_stats = lookup(
        bins.groupBy("buyer", "industries").agg(*agg_exprs), peer_stats, "industries"
    )
    return smooth(buyer_stats, "buyer")


def _compute_peer_probabilities(feature_counts: DataFrame) -> DataFrame:
    """Estimate each feature's probability (``chance``) among customers in the same industries."""
    peer_counts = feature_counts.groupBy("industries", "facet", "trait").agg(
        F.sum("count").alias("count")
    )
    peer_counts = materialize(peer_counts)

    def smooth(counts: DataFrame, *group_cols: str) -> DataFrame:
        totals = materialize(
            peer_counts.groupBy(*group_cols, "facet").agg(F.sum("count").alias("size"))
        )
        prior = _PRIOR_WEIGHT * F.col("chance")
        probability = (F.col("count") - 1 + prior) / (F.col("size") - 1 + _PRIOR_WEIGHT)
        with_totals = lookup(counts, totals, [*group_cols, "facet"])
        return with_totals.select(
            *group_cols, "facet", "trait", probability.alias("chance")
        )

    global_counts = peer_counts.groupBy("facet", "trait").agg(
        F.sum("count").alias("count")
    )
    global_probs = smooth(
        global_counts.withColumn("chance", F.lit(_BACKGROUND_PROBABILITY))
    )
    return smooth(lookup(peer_counts, global_probs, ["facet", "trait"]), "industries")
