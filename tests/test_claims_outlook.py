"""Fraud probabilities against a brute-force minimum, and the claims reserve against reference SQL."""

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import claims_reserve, claims_reserve_sql, fraud_model, insurance


def test_reserve_matches_reference_sql(spark, sf001):
    assert_same(claims_reserve.claims_reserve(spark, sf001), claims_reserve_sql.CLAIMS_RESERVE_SQL, sf001)


def _minimum(x, y):
    """Newton's method on the mean log loss plus 0.005 times the squared weights."""
    x, at = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    penalty = np.diag([0.0] + [0.01] * (len(at) - 1))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (chance - y) / len(y) + penalty @ at
        at -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x / len(y) + penalty, slope)
    return at


def test_probabilities_are_those_of_the_minimum(spark, sf001):
    result = fraud_model.fraud_model(spark, sf001).toPandas().set_index("claim_id")
    x = insurance.scaled_fraud_features(spark, sf001).toPandas().set_index("claim_id").astype(float).fillna(0).loc[result.index]
    labels = spark.table("gold.fraud_model_claims").where("in_training").select("claim_id", "label").toPandas().set_index("claim_id")["label"]
    assert result.index.is_unique and set(labels.index) == set(result.index[result["in_training"]]) and 0 < labels.mean() < 1
    at = _minimum(x.loc[labels.index].to_numpy(), labels.to_numpy())
    np.testing.assert_allclose(result["fraud_probability"], 1 / (1 + np.exp(-(at[0] + x.to_numpy() @ at[1:]))), atol=1e-8)
    quality = spark.table("gold.fraud_model_quality").first()
    assert quality.claims > quality.frauds > 0 and 0 <= quality.model_auc <= 1


def test_one_label_or_none(spark):
    moments = {"amount": (2.0, 1.0)}
    claims = spark.createDataFrame([(1.0, 1.0), (3.0, 1.0), (None, 1.0)], "amount double, label double")
    for rows, expected in ((claims, 1.0), (claims.withColumn("label", F.lit(0.0)), 0.0), (claims.where("false"), None)):
        chance = fraud_model.fraud_probability(fraud_model.fit_fraud_model(rows, moments))
        assert {r[0] for r in claims.select(chance).collect()} == {expected}
