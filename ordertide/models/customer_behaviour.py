"""Customer segmentation and churn prediction from order history."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, seconds_between, utc
from ordertide.models.clustering import fit_kmeans, nearest_centroid_index
from ordertide.operators.movers import stable_stddev_pop
from ordertide.operators.orders import deduplicate_orders, get_paid_orders
from ordertide.sources.scratch import keeps_only_result, materialize

# Round features and coefficients so that floating-point summation order cannot change the result.
_ROUNDING_DIGITS = 6
# Lookback windows for order counts, as multiples of the lapse horizon.
_LOOKBACKS = (1, 2, 4)


@keeps_only_result
def segment_customers(
    history: DataFrame, as_of: datetime, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM).

    Runs k-means on the standardized features, with order count and amount log-transformed.
    Segments are numbered from the least to the most frequent buyers.
    """
    idle_days = (
        seconds_between(F.max("timestamp"), F.lit(utc(as_of))) / DAY.total_seconds()
    )
    customers = materialize(
        get_paid_orders(history)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("amount").alias("amount_avg"),
            idle_days.alias("idle_days"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    features = [
        F.log("order_count"),
        F.round(F.log("amount_avg"), 12),
        F.col("idle_days"),
    ]
    stats = customers.agg(
        *(F.array(F.avg(col), stable_stddev_pop(col)) for col in features)
    ).first()
    point = F.array(
        *(
            F.round((col - mean) / stddev, _ROUNDING_DIGITS) if stddev else F.lit(0.0)
            for col, (mean, stddev) in zip(features, stats)
        )
    )

    points = customers.withColumn("point", point)
    centroids = fit_kmeans(points, "customer_id", segments, seed)
    return points.withColumn("segment", nearest_centroid_index(centroids)).drop("point")


@keeps_only_result
def lapse_risk(
    history: DataFrame, cut: datetime, horizon: timedelta = 14 * DAY
) -> DataFrame:
    """Predict each existing customer's ``risk`` of placing no order within ``horizon`` of ``cut``.

    Trains a logistic regression on a snapshot from one horizon earlier, whose labels are known by
    the cutoff. The returned ``lapsed`` column is the observed outcome and does not affect the risk.
    """
    cut = utc(cut)
    eligible_orders = history.filter(
        F.col("customer_id").isNotNull() & (F.col("timestamp") < cut + horizon)
    )
    customers = materialize(
        deduplicate_orders(eligible_orders, "customer_id", "timestamp")
        .groupBy("customer_id")
        .agg(
            _customer_snapshot(cut - horizon, horizon).alias("earlier"),
            _customer_snapshot(cut, horizon).alias("current"),
        )
    )
    training_set, scoring_set = (
        customers.select("customer_id", f"{snapshot}.*").filter("order_count > 0")
        for snapshot in ("earlier", "current")
    )

    if training_set.select("lapsed").distinct().count() == 2:
        examples = training_set.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("lapsed").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.02, maxIter=25).fit(examples)
        weights = model.coefficients.toArray().round(_ROUNDING_DIGITS).tolist()
        terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
        risk = 1 / (
            1 + F.exp(-sum(terms, start=round(model.intercept, _ROUNDING_DIGITS)))
        )
    else:
        # Training needs both classes. Use the Poisson probability of no orders at the latest rate.
        risk = F.exp(-F.expm1(F.col("features")[0]))
    return scoring_set.select(
        "customer_id", "order_count", "lapsed", risk.alias("risk")
    )


def _customer_snapshot(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate a customer's features at ``as_of`` and its lapse label for the next ``horizon``."""
    order_time = F.col("timestamp")
    is_past = order_time < as_of
    counts = [
        F.count_if(is_past & (order_time >= as_of - lookback * horizon))
        for lookback in _LOOKBACKS
    ]
    idle_days = (
        seconds_between(F.max(F.when(is_past, order_time)), F.lit(as_of))
        / DAY.total_seconds()
    )
    return F.struct(
        F.count_if(is_past).alias("order_count"),
        F.array(*map(F.log1p, [*counts, idle_days])).alias("features"),
        (F.count_if(~is_past & (order_time < as_of + horizon)) == 0).alias("lapsed"),
    )
