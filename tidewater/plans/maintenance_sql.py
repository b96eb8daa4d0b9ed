"""Reference SQL (DuckDB dialect) for jobs whose result equals a full batch definition, at default parameters."""

from tidewater.plans.commerce_sql import ORDERS_SILVER_SQL, SILVER as COMMERCE_SILVER
from tidewater.plans.insurance_sql import FACT_CLAIMS_DAILY_SQL, FEATURES, SILVER, STAR
from tidewater.plans.intake_sql import INTAKE_EVENTS_SQL

# The merged incremental load equals the full silver orders.
INCREMENTAL_ORDER_UPSERT_SQL = ORDERS_SILVER_SQL
# The refreshed daily metrics equal a full recompute.
REFRESH_DAILY_CLAIM_METRICS_SQL = FACT_CLAIMS_DAILY_SQL
# The stream's receipts equal the batch intake's.
INTAKE_STREAM_SQL = INTAKE_EVENTS_SQL

ORDERS_PARTITIONED_WRITE_SQL = f"WITH {COMMERCE_SILVER} SELECT order_date, count(*) AS rows FROM orders_silver GROUP BY 1"

CLUSTERED_REWRITE_SQL = f"WITH {SILVER} SELECT claim_id, event_hash, policy_id, claim_date, claim_amount, claim_status FROM silver_claims"

STREAM_SCORE_CLAIMS_SQL = f"""WITH {FEATURES}
SELECT claim_id, policy_id, claim_amount, fraud_score, fraud_risk_category, total_fraud_flags FROM scores"""

STREAM_INVENTORY_SQL = f"WITH {COMMERCE_SILVER} SELECT product_id, warehouse_id, quantity, last_updated FROM inventory_silver"

LAYER_RECONCILIATION_SQL = f"""WITH {SILVER}, {COMMERCE_SILVER},
c AS (
  SELECT 'POLICIES' AS entity, (SELECT count(*) FROM typed_policies) AS b, (SELECT count(*) FROM typed_policies WHERE policy_id IS NOT NULL) AS k,
         (SELECT count(*) FROM silver_policies) AS s
  UNION ALL SELECT 'CLAIMS', (SELECT count(*) FROM typed_claims), (SELECT count(*) FROM typed_claims WHERE claim_id IS NOT NULL), (SELECT count(*) FROM silver_claims)
  UNION ALL SELECT 'ORDERS', (SELECT count(*) FROM order_extract),
         (SELECT count(*) FROM order_extract WHERE OrderID IS NOT NULL AND CustomerID IS NOT NULL AND OrderAmount > 0 AND OrderDate IS NOT NULL AND OrderDate <= DATE '2025-12-31'),
         (SELECT count(*) FROM orders_silver)
  UNION ALL SELECT 'PRODUCTS', (SELECT count(*) FROM product_extract), (SELECT count(*) FROM product_extract WHERE ProductID IS NOT NULL AND Price >= 0),
         (SELECT count(*) FROM products_silver)
  UNION ALL SELECT 'CUSTOMERS', (SELECT count(*) FROM customer_extract), (SELECT count(*) FROM customer_extract WHERE CustomerID IS NOT NULL AND Email IS NOT NULL),
         (SELECT count(DISTINCT CustomerID) FROM customer_extract WHERE CustomerID IS NOT NULL AND Email IS NOT NULL)
  UNION ALL SELECT 'INVENTORY', (SELECT count(*) FROM inventory_updates), (SELECT count(*) FROM inventory_updates WHERE ProductID IS NOT NULL AND Quantity >= 0),
         (SELECT count(*) FROM inventory_silver))
SELECT entity, b AS bronze_rows, b - k AS rejected_rows, k - s AS duplicate_rows, s AS silver_rows, b = s + (b - k) + (k - s) AS balanced FROM c"""

RANGE_AND_FRESHNESS_CHECKS_SQL = f"""WITH {SILVER}, {COMMERCE_SILVER}
SELECT 'claim_date_range' AS check_name, count(*) FILTER (WHERE claim_date < DATE '2021-01-01' OR claim_date > DATE '2025-12-31') AS violations, count(*) AS total FROM silver_claims
UNION ALL SELECT 'policy_term_order', count(*) FILTER (WHERE end_date < start_date), count(*) FROM silver_policies
UNION ALL SELECT 'order_date_range', count(*) FILTER (WHERE order_date < DATE '2021-01-01'), count(*) FROM orders_silver
UNION ALL SELECT 'customer_age_range', count(*) FILTER (WHERE customer_age < 0 OR customer_age > 120), count(*) FROM silver_policies
UNION ALL SELECT 'witness_count_range', count(*) FILTER (WHERE witness_count < 0), count(*) FROM silver_claims
UNION ALL SELECT 'claim_freshness', CASE WHEN max(ingestion_timestamp) IS NULL OR max(ingestion_timestamp) < TIMESTAMP '2025-12-30 00:00:00' THEN 1 ELSE 0 END, 1 FROM silver_claims"""

ASSIGN_POLICY_KEYS_SQL = f"""WITH {SILVER},
old AS (SELECT policy_id, row_number() OVER (ORDER BY policy_id) AS policy_key
        FROM (SELECT DISTINCT policy_id FROM silver_policies WHERE ingestion_timestamp < TIMESTAMP '2025-07-01 00:00:00')),
fresh AS (SELECT policy_id, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY policy_id) AS policy_key
          FROM (SELECT DISTINCT policy_id FROM silver_policies WHERE policy_id NOT IN (SELECT policy_id FROM old)))
SELECT policy_id, policy_key, false AS is_new FROM old UNION ALL SELECT policy_id, policy_key, true FROM fresh"""

WAREHOUSE_LOAD_SQL = f"""WITH {STAR}
SELECT 'dim_customer' AS object_name, 'table' AS object_kind, (SELECT count(*) FROM dim_customer) AS row_count
UNION ALL SELECT 'dim_policy', 'table', (SELECT count(*) FROM dim_policy)
UNION ALL SELECT 'dim_claim_type', 'table', (SELECT count(*) FROM dim_claim_type)
UNION ALL SELECT 'dim_date', 'table', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fact_claims', 'table', (SELECT count(*) FROM fact_wide)
UNION ALL SELECT 'fact_claims_daily', 'table', (SELECT count(DISTINCT claim_date_key) FROM fact_wide)
UNION ALL SELECT 'vw_claims_by_risk_category', 'view',
  (SELECT count(*) FROM (SELECT DISTINCT fraud_risk_category, claim_type_key FROM fact_wide WHERE claim_type_key IS NOT NULL))
UNION ALL SELECT 'vw_customer_claim_history', 'view', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'vw_monthly_claims_trend', 'view',
  (SELECT count(*) FROM (SELECT DISTINCT d.year, d.month FROM fact_wide f JOIN dim_date d ON f.claim_date_key = d.date_key))"""

DAILY_BATCH_RUN_SQL = f"""WITH {STAR}, {COMMERCE_SILVER}
SELECT 'policies_silver' AS table_name, (SELECT count(*) FROM silver_policies) AS row_count, 17 AS column_count, 'SUCCESS' AS status
UNION ALL SELECT 'claims_silver', (SELECT count(*) FROM silver_claims), 17, 'SUCCESS'
UNION ALL SELECT 'orders_silver', (SELECT count(*) FROM orders_silver), 11, 'SUCCESS'
UNION ALL SELECT 'products_silver', (SELECT count(*) FROM products_silver), 12, 'SUCCESS'
UNION ALL SELECT 'customers_silver', (SELECT count(*) FROM customers_silver), 11, 'SUCCESS'
UNION ALL SELECT 'inventory_silver', (SELECT count(*) FROM inventory_silver), 6, 'SUCCESS'
UNION ALL SELECT 'claim_fraud_scores', (SELECT count(*) FROM scores), 8, 'SUCCESS'
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), 7, 'SUCCESS'
UNION ALL SELECT 'dim_policy', (SELECT count(*) FROM dim_policy), 9, 'SUCCESS'
UNION ALL SELECT 'dim_claim_type', 5, 4, 'SUCCESS'
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), 9, 'SUCCESS'
UNION ALL SELECT 'fact_claims', (SELECT count(*) FROM fact_wide), 20, 'SUCCESS'
UNION ALL SELECT 'fact_claims_daily', (SELECT count(DISTINCT claim_date_key) FROM fact_wide), 8, 'SUCCESS'"""

_SCALED = ("claim_amount", "coverage_amount", "customer_age", "prior_claims_count", "claims_in_90days")

SCALED_FRAUD_FEATURES_SQL = f"""WITH {FEATURES},
m AS (SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}" for c in _SCALED)} FROM features)
SELECT claim_id, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 OR isnan(s_{c}) THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS scaled_{c}"
    for c in _SCALED)}
FROM features, m"""

STREAM_ORDER_ATTRIBUTION_SQL = f"""WITH {COMMERCE_SILVER},
o AS (SELECT DISTINCT OrderID, CreatedDate, CustomerID FROM order_extract WHERE OrderID IS NOT NULL AND CustomerID IS NOT NULL),
e AS (SELECT DISTINCT ON (event_id) event_id, ts, user_id FROM web_events WHERE lower(trim(stage)) = 'purchase')
SELECT o.OrderID AS order_id, o.CreatedDate AS created_date, e.event_id, e.ts AS event_ts, o.CustomerID AS customer_id, c.country
FROM o JOIN e ON o.CustomerID = e.user_id AND e.ts BETWEEN o.CreatedDate - INTERVAL 30 MINUTE AND o.CreatedDate + INTERVAL 30 MINUTE
LEFT JOIN customers_silver c ON c.customer_id = o.CustomerID"""

_KEYS = (
    ("dim_customer", "customer_key"), ("dim_customer", "customer_id"), ("dim_policy", "policy_key"), ("dim_policy", "policy_id"),
    ("dim_claim_type", "claim_type_key"), ("dim_claim_type", "claim_type"), ("dim_date", "date_key"), ("dim_date", "full_date"),
    ("fact_claims", "claim_key"), ("fact_claims", "claim_id"),
)
_FOREIGN = (
    ("policy_key", "dim_policy", "policy_key"), ("customer_key", "dim_customer", "customer_key"),
    ("claim_type_key", "dim_claim_type", "claim_type_key"), ("claim_date_key", "dim_date", "date_key"),
    ("processing_date_key", "dim_date", "date_key"),
)
_LENGTHS = (
    ("dim_customer", "customer_id", 50), ("dim_customer", "customer_name", 255), ("dim_customer", "location", 255),
    ("dim_policy", "policy_id", 50), ("dim_policy", "policy_number", 100), ("dim_claim_type", "claim_type", 50),
)


def _audit_sql() -> str:
    parts = []
    for t, c in _KEYS:
        parts.append(f"SELECT '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations, count(*) AS total FROM {t}")
    for t, c in _KEYS:
        parts.append(
            f"SELECT '{t}', 'unique', '{c}', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE n > 1), "
            f"(SELECT count(*) FROM {t})"
        )
    for c, parent, pc in _FOREIGN:
        parts.append(
            f"SELECT 'fact_claims', 'foreign_key', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)), "
            f"count(*) FROM fact_claims"
        )
    for t, c, n in _LENGTHS:
        parts.append(f"SELECT '{t}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}), count(*) FROM {t}")
    return f"WITH {STAR}, fact_claims AS (SELECT * FROM fact_wide)\n" + "\nUNION ALL ".join(parts)


KEY_INTEGRITY_AUDIT_SQL = _audit_sql()
