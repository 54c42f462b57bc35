"""Payment risk: the probability that a bill gets paid.

Features per bill come from the bill itself and from its traveler's
subscriptions and staff contracts, aggregated per traveler and joined on
traveler_id; whether bills were paid is only the label. A logistic regression is fitted on bills with an even id and a
known label, and every bill with an odd id is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.tables import Tables

FEATURES = ["amount", "month", "has_discount", "discount", "n_sub", "n_registered", "n_pending",
            "n_incomplete", "bank_share", "proof_share", "is_staff"]


def _traveler_features(t: Tables) -> DataFrame:
    subs = (t.subscription.groupBy("traveler_id").agg(
        F.count("*").alias("n_sub"),
        F.count(F.when(F.col("status") == "Registered", 1)).alias("n_registered"),
        F.count(F.when(F.col("status") == "Pending", 1)).alias("n_pending"),
        F.count(F.when(F.col("status") == "Incomplete", 1)).alias("n_incomplete"),
        F.avg(F.coalesce(F.col("bank_account_provided").cast("double"), F.lit(0.0))).alias("bank_share"),
        F.avg(F.coalesce(F.col("proof_of_address_provided").cast("double"), F.lit(0.0))).alias("proof_share")))
    staff = t.contract.select(F.col("employee_id").alias("traveler_id")).distinct().withColumn("is_staff", F.lit(1.0))
    return subs.join(staff, "traveler_id", "full")


def bill_features(t: Tables) -> DataFrame:
    """Every bill with its label (NULL when unknown), split flag and feature columns."""
    bills = t.billing.select("id", "traveler_id", "amount", "month", "discount_applied",
                             F.col("is_paid").cast("double").alias("label"),
                             (F.col("id") % 2 == 0).alias("is_train"))
    return (bills.join(_traveler_features(t), "traveler_id", "left")
            .select("id", "label", "is_train",
                    F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
                    F.coalesce(F.col("month"), F.lit(0)).cast("double").alias("month"),
                    F.col("discount_applied").isNotNull().cast("double").alias("has_discount"),
                    F.coalesce(F.col("discount_applied"), F.lit(0)).cast("double").alias("discount"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                      for c in ("n_sub", "n_registered", "n_pending", "n_incomplete", "bank_share",
                                "proof_share", "is_staff")]))


def payment_risk_model(t: Tables) -> DataFrame:
    """(id, p_paid) for every bill with an odd id."""
    data = bill_features(t).persist()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipeline.fit(data.filter(F.col("is_train") & F.col("label").isNotNull()))
    scored = model.transform(data.filter(~F.col("is_train")))
    return scored.select("id", vector_to_array("probability")[1].alias("p_paid")).orderBy("id")
