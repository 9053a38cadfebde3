"""ML queries on orders: industry inference, forecasts, segments, risks and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.clock import utc
from ordertide.models import (
    anomalies,
    customer_behaviour,
    forecasting,
    industry_inference,
)
from ordertide.models.recommendation import recommend
from ordertide.operators.orders import get_distinct_purchases
from ordertide.operators.rollups import build_daily_rollup
from ordertide.plans.run import LIVE_SINCE, QueryRun

LEARN_UNTIL = utc("2024-05-01")


def propagate_customer_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing customer industries by label propagation over shared products."""
    return industry_inference.propagate_industries(
        *_load_purchases_and_labels(spark, data_dir)
    )


def predict_customer_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's industry from its purchases and the other customers' labels."""
    return industry_inference.predict_industries(
        *_load_purchases_and_labels(spark, data_dir)
    )


def forecast_industry_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of daily turnover with weekly seasonality, alongside the actuals."""
    run = QueryRun(spark, data_dir)
    rollup = build_daily_rollup(run.table("industry_orders"))
    return forecasting.forecast_turnover(
        rollup, run.table("industries"), LIVE_SINCE.date()
    )


def expected_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amount of each order from May onward, based on its customer and order time."""
    run = QueryRun(spark, data_dir)
    return forecasting.expected_amounts(
        run.table("order_history"), run.profiles(), LEARN_UNTIL
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    history = QueryRun(spark, data_dir).table("order_history")
    return customer_behaviour.segment_customers(history, utc("2024-06-01"))


def predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer churn, defined as placing no order in the two weeks from 18 May."""
    history = QueryRun(spark, data_dir).table("order_history")
    return customer_behaviour.lapse_risk(history, utc("2024-05-18"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer is likely to order for the first time from May on."""
    history = QueryRun(spark, data_dir).table("order_history")
    return recommend(
        get_distinct_purchases(history.filter(F.col("timestamp") < LEARN_UNTIL))
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each order's basket, amount and time are for its customer."""
    run = QueryRun(spark, data_dir)
    return anomalies.anomaly_scores(run.table("order_history"), run.profiles())


def _load_purchases_and_labels(spark: SparkSession, data_dir: str):
    run = QueryRun(spark, data_dir)
    return (
        get_distinct_purchases(run.table("order_history")),
        run.profiles(),
        run.table("industries"),
    )
