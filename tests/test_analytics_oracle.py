"""Subscription, forecast and claim analytics against reference SQL, plus checks of the approximate and graph queries."""

import math

import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import claims_analytics, claims_analytics_sql, commerce_planning, subscriptions, subscriptions_sql
from tidewater.plans.insurance_sql import SILVER

CASES = [
    (subscriptions, subscriptions_sql, "recurring_revenue"), (subscriptions, subscriptions_sql, "revenue_retention"),
    (subscriptions, subscriptions_sql, "customer_health"), (commerce_planning, subscriptions_sql, "sales_forecast"),
    (claims_analytics, claims_analytics_sql, "claim_outliers"), (claims_analytics, claims_analytics_sql, "repeated_claim_patterns"),
    (claims_analytics, claims_analytics_sql, "claims_by_provider"),
]


@pytest.mark.parametrize("mod,sqlmod,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, sf001, mod, sqlmod, name):
    assert_same(getattr(mod, name)(spark, sf001), getattr(sqlmod, name.upper() + "_SQL"), sf001)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = claims_analytics.approx_claim_amount_quantiles(spark, sf001).collect()
    con = duck(sf001)
    amounts = {}
    for t, a in con.execute(f"WITH {SILVER} SELECT claim_type, claim_amount FROM current_claims WHERE claim_amount IS NOT NULL").fetchall():
        amounts.setdefault(t, []).append(a)
    assert {(r.claim_type) for r in got} == set(amounts)
    for r in got:
        vals = sorted(amounts[r.claim_type])
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, "value must be present in the group"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_related_groups_equal_brute_force(spark, sf001):
    got = {r.claim_id: (r.group_id, r.group_size) for r in claims_analytics.related_claim_groups(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(f"WITH {SILVER} SELECT claim_id, medical_provider, police_report_number FROM current_claims").fetchall()
    members = {}
    for cid, prov, rep in rows:
        for ns, v in (("p", prov), ("r", rep)):
            if v is not None and v != "":
                members.setdefault((ns, v), set()).add(cid)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in members.values():
        if len(ids) > 50:
            continue
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    expected = {}
    for ids in comps.values():
        if len(ids) >= 2:
            for x in ids:
                expected[x] = (min(ids), len(ids))
    assert got == expected
