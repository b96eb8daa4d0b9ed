"""Queries whose targets and inputs are parameters: targets, lights and acquisition cost."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.oracle import duck
from tidewater.plans import commerce_planning, subscriptions


def test_acquisition_cost_is_spend_over_new_customers(spark, sf001):
    rows = subscriptions.unit_economics(spark, sf001).where("new_customers > 0").collect()
    spend = dict(duck(sf001).execute("SELECT last_day(month), CAST(sum(amount) AS DOUBLE) FROM acquisition_spend GROUP BY 1").fetchall())
    assert any(r.cac for r in rows)
    for r in rows:
        assert r.cac == (spend[r.month_end] / r.new_customers if spend.get(r.month_end) is not None else None)


def test_commerce_scorecard_lights(spark, sf001):
    rows = {r.metric: r for r in commerce_planning.commerce_scorecard(spark, sf001).collect()}
    assert set(rows) == {"revenue_growth_pct", "order_growth_pct", "gross_margin_pct", "retention_pct"}
    for r in rows.values():
        expected = None if r.value is None else ("green" if r.value >= r.target else "yellow" if r.value >= r.warn else "red")
        assert r.status == expected


def test_market_vs_target_covers_all_revenue(spark, sf001):
    markets = commerce_planning.market_vs_target(spark, sf001)
    total = markets.agg(F.sum("revenue")).first()[0]
    from tidewater.plans import commerce_reports

    ytd = commerce_reports.sales_kpis(spark, sf001).first().ytd_revenue
    assert total == ytd
    rows, targets = {r.market: r for r in markets.collect()}, dict(
        duck(sf001).execute("SELECT market, CAST(sum(revenue_target) AS DOUBLE) FROM markets GROUP BY 1").fetchall()
    )
    assert set(rows) - {"Other"} == set(targets)
    for market, target in targets.items():
        assert rows[market].revenue_target == target
        assert not target or math.isclose(rows[market].revenue_variance_pct, 100 * (float(rows[market].revenue) / target - 1), abs_tol=1e-9)


def test_sales_forecast_horizon(spark, sf001):
    f = commerce_planning.sales_forecast(spark, sf001, horizon=10).orderBy("forecast_date").collect()
    assert [r.forecast_date for r in f] == [dt.date(2026, 1, i) for i in range(1, 11)]
