"""Commerce jobs and reports against independent DuckDB SQL at sf0.01."""

import pytest

from tests.oracle import assert_same
from tidewater.plans import commerce, commerce_reports, commerce_sql, inventory_reports

CASES = [
    (commerce, "orders_silver"), (commerce, "products_silver"), (commerce, "inventory_silver"), (commerce, "commerce_quality_checks"),
    (commerce_reports, "sales_kpis"), (commerce_reports, "daily_sales_trend"), (commerce_reports, "revenue_by_country"),
    (commerce_reports, "top_customers"), (commerce_reports, "commerce_measures"), (commerce_reports, "order_status_mix"),
    (commerce_reports, "payment_method_trend"), (commerce_reports, "sales_by_category"), (commerce_reports, "customer_kpis"),
    (commerce_reports, "rfm_segments"), (commerce_reports, "clv_distribution"), (commerce_reports, "repeat_rate_trend"),
    (commerce_reports, "acquisition_funnel"), (commerce_reports, "customer_geography"), (commerce_reports, "customer_segment_summary"),
    (commerce_reports, "commerce_executive_kpis"), (commerce_reports, "revenue_waterfall"), (commerce_reports, "monthly_revenue_trend"),
    (commerce_reports, "category_performance"), (commerce_reports, "sales_mart"), (commerce_reports, "product_mart"),
    (commerce_reports, "customer_mart"), (commerce_reports, "customer_acquisition"),
    (inventory_reports, "inventory_health"), (inventory_reports, "stock_by_warehouse"), (inventory_reports, "low_stock_alerts"),
    (inventory_reports, "stock_aging"), (inventory_reports, "reorder_analysis"), (inventory_reports, "stock_availability"),
    (inventory_reports, "inventory_turnover"), (inventory_reports, "operational_efficiency"),
]


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, mod, name):
    assert_same(getattr(mod, name)(spark, sf001), getattr(commerce_sql, name.upper() + "_SQL"), sf001)


def test_customers_silver_one_row_per_customer(spark, sf001):
    df = commerce.customers_silver(spark, sf001)
    assert df.count() == df.select("customer_id").distinct().count()
    assert df.where("customer_id IS NULL OR email IS NULL").count() == 0
