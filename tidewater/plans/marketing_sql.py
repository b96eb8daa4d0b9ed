"""Reference SQL (DuckDB dialect) for the churn training data: every month end and customer looks at all orders again."""

from tidewater.plans.commerce_sql import SILVER

CHURN_TRAINING_SET_SQL = f"""WITH {SILVER},
m AS (SELECT CAST(last_day(d) AS DATE) AS e FROM generate_series((SELECT date_trunc('month', min(order_date)) FROM orders_silver), TIMESTAMP '2025-12-31', INTERVAL 1 MONTH) g(d)),
v AS (SELECT DISTINCT event_id, user_id, CAST(ts AS DATE) AS day FROM web_events),
o AS (SELECT e, customer_id, count(*) FILTER (order_date > e - 90 AND order_date <= e) AS orders_90d, sum(order_amount) FILTER (order_date > e - 90 AND order_date <= e) AS revenue_90d,
        count(*) FILTER (order_date <= e) AS orders_total, sum(order_amount) FILTER (order_date <= e) AS revenue_total, min(order_date) AS a, max(order_date) FILTER (order_date <= e) AS b,
        count(*) FILTER (order_date > e AND order_date <= e + 90) AS later
      FROM m, orders_silver WHERE e <= DATE '2025-12-31' - 90 GROUP BY ALL),
w AS (SELECT e, user_id, count(*) AS n FROM m JOIN v ON day > e - 90 AND day <= e GROUP BY ALL)
SELECT o.e AS snapshot_date, customer_id, orders_90d, CAST(revenue_90d AS DECIMAL(22,2)) AS revenue_90d, orders_total, CAST(revenue_total AS DECIMAL(22,2)) AS revenue_total,
  date_diff('day', a, o.e) AS days_since_first, date_diff('day', b, o.e) AS days_since_last, coalesce(n, 0) AS web_events_90d, later = 0 AS churned
FROM o LEFT JOIN w ON w.e = o.e AND w.user_id = o.customer_id WHERE orders_90d > 0"""
