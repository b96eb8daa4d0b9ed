"""Insurance queries against independent DuckDB SQL at sf0.01."""

import pytest

from tests.oracle import assert_same
from tidewater.plans import insurance as I
from tidewater.plans import insurance_sql as Q

CASES = [
    ("policies_silver", I.policies_silver, Q.POLICIES_SILVER_SQL),
    ("claims_silver", I.claims_silver, Q.CLAIMS_SILVER_SQL),
    ("insurance_quality_checks", I.insurance_quality_checks, Q.INSURANCE_QUALITY_CHECKS_SQL),
    ("claim_fraud_scores", I.claim_fraud_scores, Q.CLAIM_FRAUD_SCORES_SQL),
    ("fraud_features", I.fraud_features, Q.FRAUD_FEATURES_SQL),
    ("flagged_claims", I.flagged_claims, Q.FLAGGED_CLAIMS_SQL),
    ("fraud_score_summary", I.fraud_score_summary, Q.FRAUD_SCORE_SUMMARY_SQL),
    ("top_high_risk_claims", I.top_high_risk_claims, Q.TOP_HIGH_RISK_CLAIMS_SQL),
    ("dim_customer", I.dim_customer, Q.DIM_CUSTOMER_SQL),
    ("dim_policy", I.dim_policy, Q.DIM_POLICY_SQL),
    ("fact_claims", I.fact_claims, Q.FACT_CLAIMS_SQL),
    ("fact_claims_daily", I.fact_claims_daily, Q.FACT_CLAIMS_DAILY_SQL),
    ("claims_by_risk_category", I.claims_by_risk_category, Q.CLAIMS_BY_RISK_CATEGORY_SQL),
    ("customer_claim_history", I.customer_claim_history, Q.CUSTOMER_CLAIM_HISTORY_SQL),
    ("monthly_claims_trend", I.monthly_claims_trend, Q.MONTHLY_CLAIMS_TREND_SQL),
    ("elevated_risk_summary", I.elevated_risk_summary, Q.ELEVATED_RISK_SUMMARY_SQL),
    ("investigation_queue", I.investigation_queue, Q.INVESTIGATION_QUEUE_SQL),
    ("processing_efficiency", I.processing_efficiency, Q.PROCESSING_EFFICIENCY_SQL),
    ("customer_risk_segments", I.customer_risk_segments, Q.CUSTOMER_RISK_SEGMENTS_SQL),
    ("claims_measures", I.claims_measures, Q.CLAIMS_MEASURES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)
