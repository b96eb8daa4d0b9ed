"""Reference SQL (DuckDB dialect) for the queries on purchase patterns, product turnover and category forecasts."""

from tidewater.plans.commerce_sql import _MONTH_END_STOCK, SILVER

PURCHASE_COHORTS_SQL = f"""WITH {SILVER},
f AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS c FROM orders_silver GROUP BY 1),
g AS (SELECT c, count(*) AS n, unnest(range(0, date_diff('month', c, DATE '2025-12-31') + 1)) AS k FROM f GROUP BY 1),
o AS (SELECT f.c, date_diff('month', f.c, s.order_date) AS k, count(DISTINCT s.customer_id) AS b, sum(s.order_amount) AS r FROM orders_silver s JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT g.c AS cohort_month, CAST(g.k AS INTEGER) AS months_since, g.n AS cohort_size, coalesce(o.b, 0) AS buyers, 100.0 * coalesce(o.b, 0) / g.n AS retention_pct,
  CAST(coalesce(o.r, 0) AS DECIMAL(22,2)) AS revenue, CAST((SELECT sum(p.r) FROM o p WHERE p.c = g.c AND p.k <= g.k) AS DOUBLE) / g.n AS revenue_per_customer
FROM g LEFT JOIN o ON o.c = g.c AND o.k = g.k"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {SILVER},
b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products_silver)),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.a AS product_a, p.b AS product_b, p.n AS orders_together, ca.n AS orders_a, cb.n AS orders_b, p.n / ca.n AS confidence_a_b, p.n / cb.n AS confidence_b_a,
  p.n * (SELECT count(DISTINCT order_id) FROM b) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = p.a JOIN c cb ON cb.product_id = p.b"""

PRODUCT_TURNOVER_SQL = f"""WITH {SILVER}, {_MONTH_END_STOCK},
s AS (SELECT l.product_id, sum(l.quantity) AS u, sum(l.quantity * p.cost) AS c FROM lines l JOIN products_silver p ON l.product_id = p.product_id
      WHERE l.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1),
v AS (SELECT product_id, CAST(coalesce(sum(stock * cost), 0) AS DOUBLE) / 12.0 AS v FROM mstock WHERE month_end >= DATE '2025-01-31' GROUP BY 1),
t AS (SELECT p.product_id, p.category, coalesce(s.u, 0) AS units_sold, CAST(coalesce(s.c, 0) AS DECIMAL(32,2)) AS cogs, coalesce(v.v, 0) AS avg_inventory_value
      FROM products_silver p LEFT JOIN s USING (product_id) LEFT JOIN v USING (product_id)),
r AS (SELECT *, CASE WHEN avg_inventory_value <> 0 THEN CAST(cogs AS DOUBLE) / avg_inventory_value END AS turnover FROM t)
SELECT *, CASE WHEN turnover <> 0 THEN 365 / turnover END AS days_of_stock, CASE WHEN turnover >= 6 THEN 'green' WHEN turnover < 6 THEN 'red' END AS status FROM r"""

CATEGORY_SALES_FORECAST_SQL = f"""WITH {SILVER},
d AS (SELECT p.category, l.order_date AS d, sum(l.line_amount) AS r FROM lines l JOIN products_silver p ON l.product_id = p.product_id WHERE l.order_date <= DATE '2025-12-31' GROUP BY 1, 2),
g AS (SELECT category, CAST(unnest(generate_series(min(d), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d FROM d GROUP BY 1),
h AS (SELECT g.category, g.d, date_diff('day', DATE '2025-12-31', g.d) AS t, CAST(coalesce(d.r, 0) AS DOUBLE) AS y FROM g LEFT JOIN d ON d.category = g.category AND d.d = g.d),
f AS (SELECT category, coalesce(regr_slope(y, t), 0) AS b, avg(y) - coalesce(regr_slope(y, t), 0) * avg(t) AS a FROM h GROUP BY 1),
e AS (SELECT h.category, dayofweek(h.d) AS w, avg(h.y - f.a - f.b * h.t) AS e FROM h JOIN f USING (category) GROUP BY 1, 2),
n AS (SELECT category, a, b, unnest(range(1, 31)) AS t FROM f)
SELECT n.category, CAST(DATE '2025-12-31' + CAST(n.t AS INTEGER) AS DATE) AS forecast_date, n.a + n.b * n.t AS trend, n.a + n.b * n.t + coalesce(e.e, 0) AS forecast
FROM n LEFT JOIN e ON e.category = n.category AND e.w = dayofweek(DATE '2025-12-31' + CAST(n.t AS INTEGER))"""
