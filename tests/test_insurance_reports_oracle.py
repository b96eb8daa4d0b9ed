"""Insurance dashboard tables against independent DuckDB SQL at sf0.01."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import insurance_reports as R
from tidewater.plans import insurance_reports_sql as Q

NAMES = [
    "high_risk_alerts", "risk_category_mix", "fraud_score_histogram", "fraud_alert_timeline", "investigator_workload",
    "customer_risk_distribution", "claims_by_segment_status", "fraud_score_by_policy_type", "customer_claim_heatmap",
    "risk_by_age_group", "prior_claims_regression", "daily_claim_volume", "processing_time_gauge", "claims_funnel",
    "claim_status_waterfall", "sla_by_policy_type", "weekly_approval_rate", "cost_impact", "claims_executive_kpis",
    "claims_trailing_year", "fraud_effectiveness", "policy_type_mix", "regional_fraud_rate", "claims_year_over_year",
    "claims_for_team",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(R, name)(spark, sf001), getattr(Q, name.upper() + "_SQL"), sf001)


def test_department_scorecard_lights(spark, sf001):
    rows = {r["metric"]: r for r in R.department_scorecard(spark, sf001).collect()}
    assert set(rows) == {"sla_met_pct", "fraud_cases", "nps", "cost_per_claim"}
    for r in rows.values():
        better = 1 if r["higher_is_better"] else -1
        reached = [better * r["value"] >= better * r[level] for level in ("target", "warn")]
        assert r["status"] == ("green" if reached[0] else "yellow" if reached[1] else "red")


def test_satisfaction_counts_each_claim_once(spark):
    # Made-up answers: the later one counts, and so does each that names no claim; 11 is no score.
    answers = [("a", "C1", "2025-01-01", 0), ("b", "C1", "2025-02-01", 10), ("c", None, "2025-01-05", 6), ("d", None, "2025-01-05", 9), ("e", "C2", "2025-03-01", 11), ("f", "C3", "2025-03-01", 8)]
    surveys = spark.createDataFrame(answers, "response_id string, claim_id string, survey_date string, score int").withColumn("survey_date", F.col("survey_date").cast("date"))
    assert R.claimant_nps(surveys).first()["nps"] == 25.0
    assert R.claimant_nps(surveys.where("false")).first()["nps"] is None
