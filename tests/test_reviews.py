"""Reviews of the insurance business, churn data and the source profile against reference SQL."""

import pytest

from tests.oracle import assert_same
from tidewater.plans import marketing, marketing_sql, migration, migration_sql, underwriting, underwriting_sql

CASES = [
    (underwriting.monthly_loss_ratio, underwriting_sql.MONTHLY_LOSS_RATIO_SQL),
    (underwriting.overpaid_claims, underwriting_sql.OVERPAID_CLAIMS_SQL),
    (underwriting.claims_backlog, underwriting_sql.CLAIMS_BACKLOG_SQL),
    (underwriting.fraud_rule_backtest, underwriting_sql.FRAUD_RULE_BACKTEST_SQL),
    (marketing.churn_training_set, marketing_sql.CHURN_TRAINING_SET_SQL),
    (migration.source_profile, migration_sql.SOURCE_PROFILE_SQL),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)
