"""Delinquency risk: per-customer features from balances and charge outcomes, and a logistic model.

Features are built with aggregations (charge outcomes per customer absorb the skewed marketplace
account in partial aggregates) and one join on the customer id; the model is Spark ML's
distributed logistic regression, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "balance_positive",
    "log_balance",
    "charges",
    "failed",
    "failure_rate",
    "paid_rate",
    "failure_kinds",
    "log_failed_amount",
    "last_failed",
]


def customer_features(customers: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per customer id: ``id``, ``delinquent`` and the numeric FEATURES (NULL-free)."""
    per_customer = (
        charges.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
            F.count(F.when(F.col("status") == "succeeded", 1)).alias("succeeded"),
            F.count(F.when(F.col("paid"), 1)).alias("paid"),
            F.countDistinct("failure_code").alias("failure_kinds"),
            F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col("amount"))), F.lit(0)).alias("failed_amount"),
            F.max_by((F.col("status") == "failed").cast("int"), F.col("created")).alias("last_failed"),
        )
    )
    base = customers.where(F.col("id").isNotNull()).select("id", "delinquent", "balance").dropDuplicates(["id"])
    counts = ["charges", "failed", "succeeded", "paid", "failure_kinds", "failed_amount", "last_failed"]
    joined = base.join(per_customer, "id", "left").fillna(0, counts)
    n = F.greatest(F.col("charges"), F.lit(1)).cast("double")
    balance = F.coalesce(F.col("balance"), F.lit(0)).cast("double")
    return joined.select(
        "id",
        "delinquent",
        balance.alias("balance"),
        (balance > 0).cast("double").alias("balance_positive"),
        (F.signum(balance) * F.log1p(F.abs(balance))).alias("log_balance"),
        F.col("charges").cast("double").alias("charges"),
        F.col("failed").cast("double").alias("failed"),
        (F.col("failed") / n).alias("failure_rate"),
        (F.col("paid") / n).alias("paid_rate"),
        F.col("failure_kinds").cast("double").alias("failure_kinds"),
        F.log1p(F.abs(F.col("failed_amount")).cast("double")).alias("log_failed_amount"),
        F.col("last_failed").cast("double").alias("last_failed"),
    )


def held_out(id_col: str = "id") -> F.Column:
    """Customers set aside for scoring: ids ending in a lower-case ASCII letter."""
    return F.col(id_col).rlike("[a-z]$")


def train_and_score(features: DataFrame) -> DataFrame:
    """Fit on labelled customers outside the held-out set; score labelled held-out customers.

    The features are checkpointed once, as every step of the fit reads them.
    Returns ``(customer_id, score)`` with score = P(delinquent) in [0, 1].
    """
    labelled = features.where(F.col("delinquent").isNotNull()).withColumn("label", F.col("delinquent").cast("double")).checkpoint()
    train = labelled.where(~held_out())
    test = labelled.where(held_out())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(F.col("id").alias("customer_id"), vector_to_array("probability")[1].alias("score"))
