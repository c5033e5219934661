"""Predict at purchase which orders will miss their promised day.

A logistic regression weighs the promise against what earlier orders of the same customer state,
seller, category and lane (seller's to customer's state) took. Such records of a training order come
from orders delivered before it was bought, so that the model learns to trust them no more than
they deserve; the scored orders get records of everything delivered before the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.operators.model import line_summary, order_timeline

CUTOFF = dt.date(2018, 6, 1)
TRAINING_DAYS = 365  # the model learns from orders bought in this time before the cutoff
PRIOR_ORDERS = 20  # a record counts as if so many average orders were added
FACTORS = ("customer_state", "seller_id", "main_category", "lane")
FEATURES = ["promised_days", "freight", *(f"{name}_{f}" for f in FACTORS for name in ("late", "margin"))]


def facts_at_purchase(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of each order when it is bought, beside its later outcome."""
    summary = line_summary(lines, products).select("order_id", "seller_id", "main_category", F.col("freight_cost").cast("double").alias("freight"))
    return (order_timeline(orders).select("order_id", "customer_id", "purchase_date", "delivered_date", "promised_days", "is_delivered", "is_late", "total_delivery_time")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left").join(summary, "order_id", "left")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .withColumns({"lane": F.concat("seller_state", F.lit(">"), "customer_state"), "freight": F.coalesce("freight", F.lit(0.0)),
                          "promised_days": F.coalesce("promised_days", F.lit(0)).cast("double")}))


def with_records(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add for each factor the log-odds of a late order and the days between usual delivery and promise.

    Orders whose value never occurred in `history` get the average record.
    """
    late, days = F.sum(F.col("is_late").cast("double")), F.sum("total_delivery_time")
    usual = history.agg(F.count(F.lit(1)).alias("n"), late.alias("late"), days.alias("days")).first()
    share, length = (usual.late + 1) / (usual.n + 2) if usual.n else 0.5, usual.days / usual.n if usual.n else 0.0
    for factor in FACTORS:
        n = F.count(F.lit(1)) + PRIOR_ORDERS
        record = history.where(F.col(factor).isNotNull()).groupBy(factor).agg(
            ((late + PRIOR_ORDERS * share) / n).alias("share"), ((days + PRIOR_ORDERS * length) / n).alias("days"))
        known = F.coalesce("share", F.lit(share))
        orders = orders.join(record, factor, "left").withColumns({
            f"late_{factor}": F.ln(known / (1 - known)), f"margin_{factor}": F.coalesce("days", F.lit(length)) - F.col("promised_days")}).drop("share", "days")
    return orders


def late_risk_scores(facts: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """order_id, is_delivered, is_late (null if not delivered) and risk of every order bought from the cutoff day on.

    The risk lies between 0 and 1. It rests on orders delivered before the cutoff, and on nothing
    that becomes known of the scored order after its purchase. Without late or on-time orders to
    learn from, all orders get the same risk.
    """
    day = lambda c: F.to_date(c)
    begin = cutoff - dt.timedelta(days=TRAINING_DAYS)
    past = facts.where(F.col("is_delivered") & (day("purchase_date") < F.lit(cutoff)) & (day("delivered_date") < F.lit(cutoff)))
    training = with_records(past.where(day("purchase_date") >= F.lit(begin)), past.where(day("delivered_date") < F.lit(begin))).withColumn("label", F.col("is_late").cast("double"))
    scored = with_records(facts.where(day("purchase_date") >= F.lit(cutoff)), past)
    outcome = ["order_id", "is_delivered", F.when(F.col("is_delivered"), F.col("is_late")).alias("is_late")]
    if training.select("label").distinct().count() < 2:
        return scored.select(*outcome, F.lit(0.5).alias("risk"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(training.select("label", array_to_vector(F.array(*FEATURES)).alias("features")))
    log_odds = sum((F.lit(float(weight)) * F.col(name) for weight, name in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))
    return scored.select(*outcome, (1 / (1 + F.exp(-log_odds))).alias("risk"))


def ordered_pairs(scores: DataFrame) -> float | None:
    """Share of pairs of a late and an on-time order in which the late one has the higher risk; equal risks count half."""
    judged = scores.where("is_late is not null").select(F.col("is_late").cast("double").alias("label"), "risk")
    if judged.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(judged)
