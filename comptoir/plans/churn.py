"""Which recently active customers will stop ordering, learned from what customers did before."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, ts_literal
from comptoir.session import ensure_checkpoint_dir
from comptoir.sources.tables import load_tables

#: Days in which an order keeps a customer, and days before in which one makes them recently active.
AHEAD, ACTIVE = 90, 365
#: Spans before the cutoff, in days, in which orders are counted.
SPANS = (30, 90, 180, 365)
FEATURES = ["recency", "known_for", "spend", *(f"orders_{d}" for d in SPANS), "pace"]
COLUMNS = "customer_id bigint, churn_probability double, churned boolean"


def customers_at(days: DataFrame, cutoff: datetime) -> DataFrame:
    """What was known of the recently active customers at ``cutoff``, and whether they ordered in the days after it.

    ``days`` holds (customer_id, day, orders, spent). Only ``churned`` looks at or past the cutoff. Counts and amounts
    are taken as logarithms, so a shared account with thousands of orders does not outweigh all others.
    """
    until = F.date_diff(F.lit(cutoff.date()), "day")
    past = lambda value, span=None: F.sum(F.when((until > 0) & (until <= (span or 100_000)), F.col(value)))
    found = days.groupBy("customer_id").agg(
        F.min(F.when(until > 0, until)).alias("last"), F.max(F.when(until > 0, until)).alias("first"), past("spent").alias("spent"),
        past("orders").alias("orders"), *(past("orders", d).alias(f"orders_{d}") for d in SPANS),
        F.max((until <= 0) & (until > -AHEAD)).alias("_returned"))
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0)))
    return found.where(F.col("last") <= ACTIVE).select(
        "customer_id", (~F.col("_returned")).alias("churned"), log("last").alias("recency"), log("first").alias("known_for"),
        log("spent").alias("spend"), *(log(f"orders_{d}").alias(f"orders_{d}") for d in SPANS),
        F.log1p(F.col("last") * F.col("orders") / F.greatest("first", F.lit(1))).alias("pace"))


def churn_prediction(spark: SparkSession, source, as_of: str = "2026-01-01 00:00:00", lessons: int = 4) -> DataFrame:
    """The probability that a recently active customer places no live order in the 90 days before ``as_of``.

    The model stands at a cutoff 90 days before ``as_of`` and learns from ``lessons`` earlier cutoffs, each 90 days before
    the next, whose outcome was known by then. Orders from the cutoff on serve only to fill ``churned``, and columns that
    hold present values (last login, active flag) are not used. With nothing to learn from, the probability is a half; if
    all earlier customers had the same outcome, it is that outcome.
    """
    t = load_tables(spark, source)
    cutoff = datetime.fromisoformat(as_of) - timedelta(days=AHEAD)
    # Days are counted from the cutoff's time of day, so one cut by date serves every cutoff.
    shift = cutoff - datetime.combine(cutoff.date(), datetime.min.time())
    day = F.to_date(F.col("order_date") - F.expr(f"INTERVAL '{int(shift.total_seconds())}' SECOND"))
    orders = t.live_orders("customer_id", "order_date", "total_amount").where(F.col("order_date") < ts_literal(as_of))
    days = orders.groupBy("customer_id", day.alias("day")).agg(F.count("*").alias("orders"), F.sum("total_amount").alias("spent"))
    ensure_checkpoint_dir(spark)
    days = days.join(t.customers.select("customer_id"), "customer_id", "left_semi").checkpoint()

    earlier = [cutoff - timedelta(days=AHEAD * (i + 1)) for i in range(lessons)]
    known = reduce(DataFrame.unionByName, [customers_at(days, at) for at in earlier]).withColumn("label", F.col("churned").cast("double"))
    share = known.agg(F.avg("label")).first()[0]
    scored = customers_at(days, cutoff)
    if share is None or share in (0.0, 1.0):
        return conform(scored.withColumn("churn_probability", F.lit(0.5 if share is None else share)), COLUMNS)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
             LogisticRegression(regParam=0.001)]
    model = Pipeline(stages=steps).fit(known)
    return conform(model.transform(scored).withColumn("churn_probability", vector_to_array("probability")[1]), COLUMNS)
