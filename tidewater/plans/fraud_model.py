"""A fraud probability for every claim, learnt from the claims whose outcome is known."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date
from tidewater.plans.insurance import SCALED_FEATURES, scaled, scaling
from tidewater.plans.model import AS_OF, ClaimsModel
from tidewater.plans.publish import output_dir, publish_table

INTERCEPT = "intercept"
MODEL_SCHEMA = "term string, mean double, deviation double, weight double"


def _inputs(terms: dict[str, tuple[float | None, float | None]]) -> dict[str, Column]:
    return {name: F.coalesce(scaled(name, *moments), F.lit(0.0)) for name, moments in terms.items()}


def fit_fraud_model(claims: DataFrame, moments: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Weights of a logistic regression of ``label`` (0 or 1) on the scaled features, one row per term.

    The penalty of 0.005 times the squared weights makes the weights unique. Claims that all have the same label give
    an infinite intercept, which predicts that label; without claims the intercept is null.
    """
    low, high = claims.agg(F.min("label"), F.max("label")).first()
    weights, intercept = [0.0] * len(moments), None if low is None else float("inf") if low else float("-inf")
    if low != high:
        rows = claims.select("label", *[x.alias(name) for name, x in _inputs(moments).items()])
        rows = VectorAssembler(inputCols=list(moments), outputCol="features").transform(rows)
        # The learner halves regParam.
        model = LogisticRegression(regParam=0.01, standardization=False, tol=1e-14, maxIter=500).fit(rows)
        weights, intercept = [float(w) for w in model.coefficients], float(model.intercept)
    terms = [(name, *moments[name], weight) for name, weight in zip(moments, weights)]
    return claims.sparkSession.createDataFrame([(INTERCEPT, None, None, intercept), *terms], MODEL_SCHEMA)


def fraud_probability(model: DataFrame) -> Column:
    """The probability that a stored model gives to a row with the unscaled features; null if it had nothing to learn from."""
    terms = {row["term"]: row for row in model.collect()}
    total = F.lit(terms.pop(INTERCEPT)["weight"]).cast("double")
    for name, x in _inputs({name: (row["mean"], row["deviation"]) for name, row in terms.items()}).items():
        total = total + F.lit(terms[name]["weight"]) * x
    return 1 / (1 + F.exp(-total))


def model_quality(claims: DataFrame) -> DataFrame:
    """How well probabilities tell labelled claims apart, beside the rule score on the same claims."""
    found = claims.agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("label") == 1).alias("frauds"),
        F.avg(F.pow(F.col("fraud_probability") - F.col("label"), 2)).alias("mean_squared_error"),
    )
    row = found.first()
    areas = {"model_auc": None, "rules_auc": None}
    if 0 < row["frauds"] < row["claims"] and row["mean_squared_error"] is not None:
        for name, score in (("model_auc", "fraud_probability"), ("rules_auc", "fraud_score")):
            scores = claims.select("label", F.col(score).cast("double").alias("score"))
            areas[name] = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores)
    return claims.sparkSession.createDataFrame(
        [(*row, *areas.values())], "claims bigint, frauds bigint, mean_squared_error double, model_auc double, rules_auc double"
    )


def fraud_model(spark: SparkSession, root: str, cutoff="2025-01-01", as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Fraud probability of every current claim beside its rule score.

    Learns from claims dated before ``cutoff`` whose outcome says whether they were fraud, and tests the model on those
    from ``cutoff`` on. The model is stored as ``gold.fraud_model``, so that ``fraud_probability`` can score new claims
    without training; its quality is stored as ``gold.fraud_model_quality``.
    """
    m = ClaimsModel(spark, root, as_of)
    out = output_dir(spark, out, "fraud_model")
    known = m.outcomes_now.where("fraud_confirmed is not null").select("claim_id", F.col("fraud_confirmed").cast("double").alias("label"))
    past = F.coalesce(F.col("claim_date") < lit_date(cutoff), F.lit(False))
    rows = m.features.join(known, "claim_id", "left").select(
        "claim_id", "claim_date", F.col("fraud_score").cast("int").alias("fraud_score"), *SCALED_FEATURES, "label",
        (past & F.col("label").isNotNull()).alias("in_training"),
    )
    claims = publish_table(spark, rows, out, "fraud_model_claims", "gold")
    model = publish_table(spark, fit_fraud_model(claims.where("in_training"), scaling(claims)), out, "fraud_model", "gold")
    scored = claims.withColumn("fraud_probability", fraud_probability(model))
    tested = scored.where(F.col("label").isNotNull() & (F.col("claim_date") >= lit_date(cutoff)))
    publish_table(spark, model_quality(tested), out, "fraud_model_quality", "gold")
    return scored.select("claim_id", "fraud_score", "fraud_probability", "in_training")
