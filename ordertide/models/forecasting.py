"""Forecast daily turnover per industry and predict individual order amounts."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, WEEK, utc, utc_date
from ordertide.functions.numbers import round_for_ranking, safe_ratio, sum_where
from ordertide.operators.enrichment import explode_industries
from ordertide.operators.joins import lookup, join_dimension
from ordertide.operators.orders import get_paid_orders
from ordertide.sources.scratch import keeps_only_result, materialize

# An effect estimated from this many customers or orders is shrunk halfway towards zero.
_CUSTOMERS_PER_INDUSTRY_EFFECT = 50
_ORDERS_PER_WEEKDAY_EFFECT = 500
_MAX_LOG_VALUE = 700.0


@keeps_only_result
def forecast_turnover(
    rollup: DataFrame,
    industries: DataFrame,
    first_date: date,
    half_life: timedelta = 4 * WEEK,
    flat_days: int = 30,
) -> DataFrame:
    """Forecast each listed industry's daily turnover for the week starting on ``first_date``.

    Typical turnover per industry and weekday is a recency-weighted median, which is robust to a
    single huge order. The forecast averages that median with the industry's typical weekly total
    allocated by the day-of-week seasonality of all industries combined. ``actual`` and
    ``flat_baseline`` are included for comparison.
    """
    baseline_start = first_date - flat_days * DAY
    end_date = first_date + 6 * DAY
    day = F.col("date")
    rollup = materialize(rollup.filter(day <= end_date))
    start_dates = rollup.groupBy("industry").agg(F.min("date").alias("opened"))
    dates = F.sequence(F.least("opened", F.lit(baseline_start)), F.lit(end_date))
    date_spine = industries.join(start_dates, "industry", "left").withColumn(
        "date", F.explode(dates)
    )
    daily_totals = date_spine.join(rollup, ["industry", "date"], "left")

    turnover = F.coalesce("amount_total", F.lit(0.0))
    is_training = day.between(F.col("opened"), first_date - DAY)
    weight = F.when(
        is_training, F.pow(0.5, F.datediff(F.lit(first_date), day) / (half_life / DAY))
    )
    by_weekday = Window.partitionBy("industry", F.weekday("date"))
    is_upper_half = 2 * F.sum(weight).over(by_weekday.orderBy(turnover, day)) >= F.sum(
        weight
    ).over(by_weekday)
    weekday_stats = (
        daily_totals.withColumn(
            "above_median", F.when(is_training & is_upper_half, turnover)
        )
        .groupBy("industry", F.weekday("date"))
        .agg(
            F.max("date").alias("date"),
            sum_where(day >= first_date, turnover).alias("actual"),
            sum_where(day.between(baseline_start, first_date - DAY), turnover).alias(
                "flat"
            ),
            F.greatest(F.min("above_median"), F.lit(0.0)).alias("typical"),
        )
    )

    by_industry = Window.partitionBy("industry")
    weekday_share = safe_ratio(
        "all_industries", F.sum("all_industries").over(by_industry)
    )
    seasonal_estimate = F.coalesce(
        F.sum("typical").over(by_industry) * weekday_share, F.lit(0.0)
    )
    return weekday_stats.withColumn(
        "all_industries", F.sum("typical").over(Window.partitionBy("date"))
    ).select(
        "industry",
        "date",
        "actual",
        (F.sum("flat").over(by_industry) / flat_days).alias("flat_baseline"),
        F.round((F.col("typical") + seasonal_estimate) / 2, 6).alias("forecast"),
    )


@keeps_only_result
def expected_amounts(
    history: DataFrame, profiles: DataFrame, learn_until: datetime
) -> DataFrame:
    """Predict ``expected_amount`` for orders from ``learn_until`` on, training on earlier orders.

    The log amount is modelled as a customer level plus a weekday effect. The level is the
    customer's mean, shrunk towards its industries' mean by the ratio of within-customer to
    between-customer variance. New customers therefore get the level of their industries.
    """
    is_training = F.col("timestamp") < utc(learn_until)
    weekday = F.weekday(utc_date("timestamp")).alias("weekday")
    log_amount = F.log("amount")
    customer_weekday_stats = materialize(
        get_paid_orders(history.filter(is_training))
        .groupBy("customer_id", weekday)
        .agg(
            F.count("*").alias("orders"),
            F.sum(log_amount).alias("logs"),
            F.sum(log_amount * log_amount).alias("squares"),
        )
    )
    customer_stats = (
        customer_weekday_stats.groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in ("orders", "logs", "squares")))
        .withColumn("mean", F.col("logs") / F.col("orders"))
    )
    global_mean, prior_weight = _estimate_population_prior(customer_stats)

    means = customer_stats.select("customer_id", "mean")
    bridge = explode_industries(profiles.select("customer_id", "industries"))
    lift = F.sum(F.col("mean") - global_mean) / (
        F.count("*") + _CUSTOMERS_PER_INDUSTRY_EFFECT
    )
    industry_customers = explode_industries(profiles.join(means, "customer_id"))
    industry_lifts = industry_customers.groupBy("industry").agg(lift.alias("lift"))
    customer_lifts = join_dimension(bridge, industry_lifts, ["industry"], "customer_id")
    priors = customer_lifts.groupBy("customer_id").agg(F.avg("lift").alias("lift"))
    level = (
        _coalesce_zero("logs") + prior_weight * (global_mean + _coalesce_zero("lift"))
    ) / (_coalesce_zero("orders") + prior_weight)
    known_customers = customer_stats.join(priors, "customer_id", "full")
    levels = known_customers.select("customer_id", level.alias("level"))

    residual = F.sum(F.col("logs") - F.col("orders") * F.col("mean"))
    weekday_effects = (
        customer_weekday_stats.join(means, "customer_id")
        .groupBy("weekday")
        .agg(
            (residual / (F.sum("orders") + _ORDERS_PER_WEEKDAY_EFFECT)).alias("effect")
        )
    )

    expected_log = round_for_ranking(
        F.coalesce("level", F.lit(global_mean)) + _coalesce_zero("effect")
    )
    expected = F.exp(
        F.greatest(F.least(expected_log, F.lit(_MAX_LOG_VALUE)), F.lit(-_MAX_LOG_VALUE))
    )
    scoring_set = get_paid_orders(history.filter(~is_training)).withColumn(
        "weekday", weekday
    )
    # The weekday effects have at most seven rows, so they are safe to broadcast.
    return (
        lookup(scoring_set, levels, "customer_id", "left")
        .join(F.broadcast(weekday_effects), "weekday", "left")
        .select("order_id", "customer_id", "amount", expected.alias("expected_amount"))
    )


def _estimate_population_prior(customer_stats: DataFrame) -> tuple[float, float]:
    """Return the prior mean level and its weight as a pseudo-count of orders."""
    residual_sum_squares = F.sum(F.col("squares") - F.col("logs") * F.col("mean"))
    stats = customer_stats.agg(
        F.avg("mean"),
        safe_ratio(residual_sum_squares, F.sum(F.col("orders") - 1)),
        F.var_pop("mean"),
        F.avg(1 / F.col("orders")),
    ).first()
    global_mean, within_var, var_of_means, mean_inverse_count = (
        round(stat or 0.0, 9) for stat in stats
    )
    between_var = var_of_means - within_var * mean_inverse_count
    return global_mean, max(within_var, 1e-3) / max(between_var, 1e-3)


def _coalesce_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))
