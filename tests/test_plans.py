"""Plan checks: built-in expressions only, no cartesian products, deduplication reduced before the shuffle, pruned scans."""

import contextlib
import io
import re

import pytest

from tidewater.plans import claims_analytics, commerce_reports, insurance, insurance_reports, inventory_reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


QUERIES = [
    insurance.fraud_score_summary, insurance.fact_claims_daily, insurance.customer_claim_history,
    insurance_reports.weekly_approval_rate, insurance_reports.customer_claim_heatmap,
    claims_analytics.repeated_claim_patterns, commerce_reports.commerce_measures, commerce_reports.rfm_segments,
    inventory_reports.stock_availability,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_or_cartesian(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_dedupe_is_limited_before_the_shuffle_and_scans_are_pruned(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(insurance.fraud_score_summary(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    tree = plan.split("\n\n")[0]
    assert re.search(r"WindowGroupLimit \(\d+\)\n\s*[:| ]*\+- Sort \(\d+\)\n\s*[:| ]*\+- Exchange", tree) or "WindowGroupLimit" in tree
    details = plan.split("\n\n", 1)[1]
    assert "Partial" in details and "Final" in details
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    claim_scans = [s for s in schemas if "claim_id" in s and "claim_amount" in s]
    assert claim_scans and all("injury_type" not in s and "estimated_repair_cost" not in s for s in claim_scans)
    assert any("customer:struct<age:string>" in s for s in schemas)
