"""The chance that a new order will come late, known at purchase.

A logistic regression learns from earlier deliveries how lateness depends on the
time that was promised, compared with the time that deliveries to the customer's
state usually take, and on the order's size and freight.

Orders from shortly before the cutoff are left out: of these only the quick ones
have arrived, which would make lateness look rare.  The newest of the rest don't
train the model but calibrate it, so that its mean follows recent months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import dates, labels
from marketlens.operators.ordering import stable
from marketlens.sources.tables import Marketplace, query_job

CUTOFF = dt.datetime(2021, 7, 1)
#: Days after which nearly all orders have arrived.
SETTLED = 60
#: Days of orders that calibrate the model.
CALIBRATION = 120
#: Spare days at which the slope of the risk may change.
KNOTS = (-10, -5, 0, 5, 10, 15, 20)
#: Deliveries that a state's mean needs to count as much as the overall mean.
PRIOR = 20


def order_facts(t: Marketplace) -> DataFrame:
    """What is known of each order at purchase, and the days until it was delivered."""
    orders = t.distinct(
        "market_orders", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    people = t.distinct("customers", "customer_state")
    items = t.distinct("order_items", "seller_id", "price", "freight_value").join(
        t.sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    baskets = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("double").alias("price"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.max("seller_state").alias("last_state"),
        F.min("seller_state").alias("first_state"),
    )
    buy = F.col("order_purchase_timestamp")
    state = F.upper("customer_state")
    return orders.join(people, "customer_id", "left").join(baskets, "order_id", "left").select(
        "order_id",
        "order_status",
        buy.alias("bought"),
        F.col("order_delivered_customer_date").alias("delivered"),
        labels.is_late("order_delivered_customer_date", "order_estimated_delivery_date").cast("double").alias("late"),
        F.coalesce(state, F.lit("")).alias("state"),
        # Whether all sellers are in the customer's state.
        F.coalesce((F.upper("first_state") == state) & (F.upper("last_state") == state), F.lit(False)).alias("near"),
        dates.days_double(buy, "order_delivered_customer_date").alias("days"),
        F.coalesce(dates.days_double(buy, "order_estimated_delivery_date"), F.lit(0.0)).alias("promised"),
        F.coalesce("items", F.lit(0)).alias("items"),
        F.log1p(F.greatest(F.coalesce("price", F.lit(0.0)), F.lit(0.0))).alias("price"),
        F.log1p(F.greatest(F.coalesce("freight", F.lit(0.0)), F.lit(0.0))).alias("freight"),
    )


def _with_features(orders: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add the days to spare: promised, less what deliveries to the same state took earlier."""
    usual = earlier.agg(F.coalesce(F.avg("days"), F.lit(0.0))).first()[0]
    by_state = earlier.groupBy("state", "near").agg(
        ((F.sum("days") + PRIOR * usual) / (F.count("days") + PRIOR)).alias("usual")
    )
    spare = F.col("promised") - F.coalesce("usual", F.lit(usual))
    # Far beyond the outer knots nothing more is to be learnt.
    spare = F.least(F.greatest(spare, F.lit(KNOTS[0] - 10.0)), F.lit(KNOTS[-1] + 10.0))
    return orders.join(by_state, ["state", "near"], "left").withColumns(
        {"spare": spare} | {f"over_{i}": F.greatest(spare - k, F.lit(0.0)) for i, k in enumerate(KNOTS)}
    )


def _fit(rows: DataFrame, features: list[str]):
    """A function that adds ``risk``, learnt from ``rows``; their late share if all or none are late."""
    n, late = rows.agg(F.count("late"), F.coalesce(F.sum("late"), F.lit(0.0))).first()
    if late in (0, n):
        return lambda df: df.withColumn("risk", F.lit((late + 1) / (n + 2)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="late", probabilityCol="_p", regParam=1e-4, maxIter=25),
    ]).fit(rows.select("late", *features))
    return lambda df: model.transform(df).withColumn("risk", vector_to_array("_p")[1]).drop(
        "_features", "_p", "rawPrediction", "prediction"
    )


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


@query_job
def late_delivery_risk(t: Marketplace, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Estimated chance of late delivery for every order bought at or after ``cutoff``.

    Only orders both bought and delivered before the cutoff are learnt from.
    Without any the risk is 0.5.
    """
    facts = stable(order_facts(t))  # read for every step
    start = F.lit(cutoff)
    new = facts.where(F.col("bought") >= start)
    known = labels.is_delivered() & (F.col("delivered") < start) & (F.col("bought") < F.lit(cutoff - dt.timedelta(SETTLED)))
    earlier = facts.where(known)
    newest = F.col("bought") >= F.lit(cutoff - dt.timedelta(SETTLED + CALIBRATION))
    old = earlier.where(~newest)
    features = ["spare", *(f"over_{i}" for i in range(len(KNOTS))), "items", "price", "freight"]

    score = _fit(_with_features(old, old), features)
    judged = lambda df: score(_with_features(df, old)).withColumn("odds", _log_odds(F.col("risk"))).drop("risk")
    recent = judged(earlier.where(newest))
    if recent.isEmpty():
        return score(_with_features(new, old)).select("order_id", F.col("risk").alias("late_risk"))
    return _fit(recent, ["odds"])(judged(new)).select("order_id", F.col("risk").alias("late_risk"))
