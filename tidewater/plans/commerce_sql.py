"""Reference SQL (DuckDB dialect) for the commerce jobs and reports at their default parameters.

Raw extracts are registered as views under their own names. Ranking windows
replace the aggregates used for deduplication; spines are generated series.
"""

SILVER = """
orders_silver AS (
  SELECT OrderID AS order_id, CustomerID AS customer_id, OrderDate AS order_date, OrderAmount AS order_amount,
         Currency AS currency, OrderStatus AS order_status, ShippingAddress AS shipping_address,
         coalesce(ShippingCountry, 'UNKNOWN') AS shipping_country, PaymentMethod AS payment_method,
         CreatedDate AS created_date, coalesce(UpdatedDate, CreatedDate) AS updated_date
  FROM order_extract
  WHERE OrderID IS NOT NULL AND CustomerID IS NOT NULL AND OrderAmount > 0 AND OrderDate IS NOT NULL AND OrderDate <= DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY UpdatedDate DESC NULLS LAST) = 1),
products_silver AS (
  SELECT ProductID AS product_id, ProductName AS product_name, Category AS category, Subcategory AS subcategory, Price AS price,
         Cost AS cost, SKU AS sku, CurrentStock AS current_stock, ReorderLevel AS reorder_level, IsActive AS is_active,
         CreatedDate AS created_date,
         CASE WHEN Price <> 0 THEN round((Price - Cost) * 100 / Price, 2) END AS profit_margin_pct
  FROM product_extract WHERE ProductID IS NOT NULL AND Price >= 0
  QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY CreatedDate DESC) = 1),
customers_silver AS (
  SELECT CustomerID AS customer_id, FirstName AS first_name, LastName AS last_name, Email AS email, Country AS country,
         City AS city, JoinDate AS join_date, TotalOrders AS total_orders, LifetimeValue AS lifetime_value, IsActive AS is_active,
         concat_ws(' ', FirstName, LastName) AS full_name
  FROM customer_extract WHERE CustomerID IS NOT NULL AND Email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY JoinDate DESC) = 1),
inventory_silver AS (
  SELECT InventoryID AS inventory_id, ProductID AS product_id, WarehouseID AS warehouse_id, Quantity AS quantity,
         LastUpdated AS last_updated, TIMESTAMP '2025-12-31 00:00:00' AS silver_processed_timestamp
  FROM inventory_updates WHERE ProductID IS NOT NULL AND Quantity >= 0
  QUALIFY row_number() OVER (PARTITION BY ProductID, WarehouseID ORDER BY LastUpdated DESC, Quantity DESC) = 1),
lines AS (SELECT DISTINCT ON (order_id, line_number) * FROM order_lines),
stock AS (
  SELECT p.*, coalesce((SELECT sum(i.quantity) FROM inventory_silver i WHERE i.product_id = p.product_id), 0) AS stock
  FROM products_silver p)"""

ORDERS_SILVER_SQL = f"WITH {SILVER} SELECT * FROM orders_silver"
PRODUCTS_SILVER_SQL = f"WITH {SILVER} SELECT * FROM products_silver"
INVENTORY_SILVER_SQL = f"WITH {SILVER} SELECT * FROM inventory_silver"

COMMERCE_QUALITY_CHECKS_SQL = """
SELECT 'ORDERS' AS entity, 'null_order_id' AS check_name, count(*) FILTER (WHERE OrderID IS NULL) AS violations, count(*) AS total FROM order_extract
UNION ALL SELECT 'ORDERS', 'null_customer_id', count(*) FILTER (WHERE CustomerID IS NULL), count(*) FROM order_extract
UNION ALL SELECT 'ORDERS', 'non_positive_amount', count(*) FILTER (WHERE OrderAmount <= 0), count(*) FROM order_extract
UNION ALL SELECT 'PRODUCTS', 'null_product_name', count(*) FILTER (WHERE ProductName IS NULL), count(*) FROM product_extract
UNION ALL SELECT 'PRODUCTS', 'negative_price', count(*) FILTER (WHERE Price < 0), count(*) FROM product_extract
UNION ALL SELECT 'CUSTOMERS', 'null_email', count(*) FILTER (WHERE Email IS NULL), count(*) FROM customer_extract
UNION ALL SELECT 'CUSTOMERS', 'missing_full_name',
  count(*) FILTER (WHERE (FirstName IS NULL AND LastName IS NULL) OR trim(concat_ws(' ', FirstName, LastName), ' ') = ''), count(*) FROM customer_extract"""

SALES_KPIS_SQL = f"""WITH {SILVER},
t AS (SELECT sum(order_amount) AS r, count(*) AS n FROM orders_silver WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
l AS (SELECT sum(order_amount) AS r FROM orders_silver WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT CAST(t.r AS DECIMAL(22,2)) AS ytd_revenue, t.n AS ytd_orders, CASE WHEN t.n > 0 THEN CAST(t.r AS DOUBLE) / t.n END AS avg_order_value,
  CAST(l.r AS DECIMAL(22,2)) AS last_ytd_revenue, CASE WHEN l.r <> 0 THEN 100.0 * CAST(t.r - l.r AS DOUBLE) / CAST(l.r AS DOUBLE) END AS revenue_growth_pct
FROM t, l"""

DAILY_SALES_TREND_SQL = f"""WITH {SILVER},
days AS (SELECT CAST(d AS DATE) AS order_date FROM range(DATE '2025-10-03', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT d.order_date,
  CAST(coalesce((SELECT sum(order_amount) FROM orders_silver o WHERE o.order_date = d.order_date), 0) AS DECIMAL(22,2)) AS revenue,
  (SELECT count(*) FROM orders_silver o WHERE o.order_date = d.order_date) AS orders,
  CAST(coalesce((SELECT sum(order_amount) FROM orders_silver o WHERE o.order_date BETWEEN d.order_date - 6 AND d.order_date), 0) AS DOUBLE) / 7 AS moving_avg_7d
FROM days d"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {SILVER}
SELECT shipping_country, CAST(sum(order_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders FROM orders_silver GROUP BY 1"""

TOP_CUSTOMERS_SQL = f"""WITH {SILVER},
s AS (SELECT customer_id, CAST(sum(order_amount) AS DECIMAL(22,2)) AS lifetime_spend, count(*) AS orders FROM orders_silver GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY s.lifetime_spend DESC, s.customer_id) AS INTEGER) AS position, s.customer_id, c.full_name, s.lifetime_spend, s.orders
FROM s LEFT JOIN customers_silver c ON s.customer_id = c.customer_id ORDER BY s.lifetime_spend DESC, s.customer_id LIMIT 10"""

COMMERCE_MEASURES_SQL = f"""WITH {SILVER},
per AS (SELECT year(order_date) AS y, month(order_date) AS m, customer_id, count(*) AS n FROM orders_silver GROUP BY 1, 2, 3),
rep AS (SELECT y, m, count(*) FILTER (WHERE n > 1) * 1.0 / count(*) AS rate FROM per GROUP BY 1, 2),
tot AS (SELECT year(o.order_date) AS order_year, month(o.order_date) AS order_month, CAST(sum(o.order_amount) AS DECIMAL(22,2)) AS total_revenue,
          avg(CAST(o.order_amount AS DOUBLE)) AS avg_order_value,
          CAST(sum(o.order_amount) FILTER (WHERE o.customer_id IN (SELECT customer_id FROM customers_silver)) AS DECIMAL(22,2)) AS known_customer_revenue
        FROM orders_silver o GROUP BY 1, 2)
SELECT tot.*, rep.rate AS repeat_customer_rate FROM tot JOIN rep ON tot.order_year = rep.y AND tot.order_month = rep.m"""

ORDER_STATUS_MIX_SQL = f"""WITH {SILVER}
SELECT order_status, count(*) AS orders, 100.0 * count(*) / (SELECT count(*) FROM orders_silver) AS share_pct FROM orders_silver GROUP BY 1"""

PAYMENT_METHOD_TREND_SQL = f"""WITH {SILVER},
o AS (SELECT date_trunc('month', order_date)::DATE AS month_start,
        CASE WHEN payment_method IN ('Credit Card', 'PayPal', 'Bank Transfer') THEN payment_method ELSE 'Other' END AS method, order_amount
      FROM orders_silver),
months AS (SELECT CAST(m AS DATE) AS month_start FROM range((SELECT min(month_start) FROM o), (SELECT max(month_start) FROM o) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)),
g AS (SELECT mo.month_start, me.method FROM months mo, (VALUES ('Credit Card'), ('PayPal'), ('Bank Transfer'), ('Other')) me(method)),
f AS (SELECT g.month_start, g.method, (SELECT count(*) FROM o WHERE o.month_start = g.month_start AND o.method = g.method) AS orders,
        CAST(coalesce((SELECT sum(order_amount) FROM o WHERE o.month_start = g.month_start AND o.method = g.method), 0) AS DECIMAL(22,2)) AS revenue FROM g)
SELECT f.*, CAST(f.revenue - p.revenue AS DECIMAL(23,2)) AS revenue_change
FROM f LEFT JOIN f p ON p.method = f.method AND p.month_start = f.month_start - INTERVAL 1 MONTH"""

SALES_BY_CATEGORY_SQL = f"""WITH {SILVER}
SELECT p.category, CAST(sum(l.line_amount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT l.order_id) AS order_count, sum(l.quantity) AS units
FROM lines l JOIN products_silver p ON l.product_id = p.product_id GROUP BY 1"""

INVENTORY_HEALTH_SQL = f"""WITH {SILVER}
SELECT count(*) AS skus, count(*) FILTER (WHERE stock > 0 AND stock < reorder_level) AS low_stock, count(*) FILTER (WHERE stock = 0) AS out_of_stock,
  avg(stock) AS avg_stock, 100.0 * (count(*) - count(*) FILTER (WHERE stock > 0 AND stock < reorder_level) - count(*) FILTER (WHERE stock = 0)) / count(*) AS health_index
FROM stock"""

STOCK_BY_WAREHOUSE_SQL = f"""WITH {SILVER}
SELECT i.warehouse_id, p.category, sum(i.quantity) AS units, count(DISTINCT i.product_id) AS products
FROM inventory_silver i JOIN products_silver p ON i.product_id = p.product_id GROUP BY 1, 2"""

_UNITS30 = "coalesce((SELECT sum(l.quantity) FROM lines l WHERE l.product_id = s.product_id AND l.order_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'), 0)"

LOW_STOCK_ALERTS_SQL = f"""WITH {SILVER},
a AS (SELECT s.product_id, s.product_name, s.stock, s.reorder_level, {_UNITS30} / 30.0 AS daily_units FROM stock s WHERE s.stock < s.reorder_level)
SELECT *, CASE WHEN daily_units > 0 THEN stock / daily_units END AS days_to_stockout,
  CASE WHEN daily_units > 0 AND stock / daily_units < 7 THEN 'critical' ELSE 'reorder' END AS action FROM a"""

STOCK_AGING_SQL = f"""WITH {SILVER},
a AS (SELECT product_id, sum(quantity) AS stock, CAST(DATE '2025-12-31' - min(CAST(last_updated AS DATE)) AS INTEGER) AS days_in_inventory
      FROM inventory_silver GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY stock * days_in_inventory DESC, product_id) AS INTEGER) AS position, product_id, stock, days_in_inventory,
  stock * days_in_inventory AS aging_score,
  CASE WHEN days_in_inventory <= 30 THEN '0-30' WHEN days_in_inventory <= 60 THEN '31-60' WHEN days_in_inventory <= 90 THEN '61-90' ELSE 'over 90' END AS age_bucket
FROM a ORDER BY stock * days_in_inventory DESC, product_id LIMIT 50"""

REORDER_ANALYSIS_SQL = f"""WITH {SILVER}
SELECT s.product_id, s.category, s.stock, s.reorder_level, {_UNITS30} AS units_sold_30d, coalesce(s.stock < s.reorder_level, false) AS needs_reorder
FROM stock s"""

_MONTH_END_STOCK = """
valid AS (SELECT ProductID AS product_id, WarehouseID AS warehouse_id, Quantity AS quantity, LastUpdated AS ts FROM inventory_updates
          WHERE ProductID IS NOT NULL AND Quantity >= 0 AND CAST(LastUpdated AS DATE) <= DATE '2025-12-31'),
month_ends AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end FROM range(
  (SELECT date_trunc('month', min(CAST(ts AS DATE))) FROM valid), DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
latest AS (SELECT e.month_end, v.product_id, v.warehouse_id, v.quantity FROM month_ends e JOIN valid v ON CAST(v.ts AS DATE) <= e.month_end
           QUALIFY row_number() OVER (PARTITION BY e.month_end, v.product_id, v.warehouse_id ORDER BY v.ts DESC, v.quantity DESC) = 1),
mstock AS (SELECT e.month_end, p.product_id, p.category, p.cost,
             coalesce((SELECT sum(l.quantity) FROM latest l WHERE l.month_end = e.month_end AND l.product_id = p.product_id), 0) AS stock
           FROM month_ends e, products_silver p)"""

STOCK_AVAILABILITY_SQL = f"""WITH {SILVER}, {_MONTH_END_STOCK},
a AS (SELECT month_end, count(*) AS products, count(*) FILTER (WHERE stock > 0) AS in_stock, 100.0 * count(*) FILTER (WHERE stock > 0) / count(*) AS availability_pct
      FROM mstock GROUP BY 1)
SELECT a.*, a.availability_pct >= 95 AS meets_target, a.availability_pct - lag(a.availability_pct) OVER (ORDER BY a.month_end) AS change_pct FROM a"""

INVENTORY_TURNOVER_SQL = f"""WITH {SILVER}, {_MONTH_END_STOCK},
cats AS (SELECT DISTINCT category FROM products_silver),
cogs AS (SELECT p.category, sum(l.quantity * p.cost) AS cogs FROM lines l JOIN products_silver p ON l.product_id = p.product_id
         WHERE l.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1),
val AS (SELECT category, coalesce(sum(stock * cost), 0) / 12.0 AS v FROM mstock WHERE month_end >= DATE '2025-01-31' GROUP BY 1),
j AS (SELECT c.category, CAST(coalesce(g.cogs, 0) AS DECIMAL(38,2)) AS cogs, CAST(coalesce(v.v, 0) AS DOUBLE) AS avg_inventory_value
      FROM cats c LEFT JOIN cogs g ON c.category = g.category LEFT JOIN val v ON c.category = v.category)
SELECT *, CASE WHEN avg_inventory_value <> 0 THEN CAST(cogs AS DOUBLE) / avg_inventory_value END AS turnover,
  CASE WHEN avg_inventory_value = 0 THEN NULL WHEN CAST(cogs AS DOUBLE) / avg_inventory_value >= 6 THEN 'green' ELSE 'red' END AS status FROM j"""

CUSTOMER_KPIS_SQL = f"""WITH {SILVER},
r AS (SELECT DISTINCT customer_id FROM orders_silver WHERE order_date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'),
b AS (SELECT DISTINCT customer_id FROM orders_silver WHERE order_date BETWEEN DATE '2025-07-05' AND DATE '2025-10-02')
SELECT (SELECT count(*) FROM customers_silver) AS total_customers, (SELECT count(*) FROM r) AS active_90d,
  (SELECT count(*) FROM customers_silver WHERE join_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS new_this_month,
  CASE WHEN (SELECT count(*) FROM b) > 0 THEN 100.0 * (SELECT count(*) FROM b WHERE customer_id NOT IN (SELECT customer_id FROM r)) / (SELECT count(*) FROM b) END AS churn_pct"""

RFM = """rfm AS (SELECT customer_id, CAST(DATE '2025-12-31' - max(order_date) AS INTEGER) AS recency_days, count(*) AS frequency,
             CAST(sum(order_amount) AS DECIMAL(22,2)) AS monetary FROM orders_silver GROUP BY 1),
rfm_seg AS (SELECT rfm.*, CASE
    WHEN recency_days <= (SELECT quantile_cont(recency_days, 0.5) FROM rfm) AND frequency >= (SELECT quantile_cont(frequency, 0.5) FROM rfm) THEN 'Champions'
    WHEN recency_days <= (SELECT quantile_cont(recency_days, 0.5) FROM rfm) THEN 'Loyal'
    WHEN frequency >= (SELECT quantile_cont(frequency, 0.5) FROM rfm) THEN 'At-Risk' ELSE 'Lost' END AS segment FROM rfm)"""

RFM_SEGMENTS_SQL = f"WITH {SILVER}, {RFM} SELECT * FROM rfm_seg"

CLV_DISTRIBUTION_SQL = f"""WITH {SILVER},
v AS (SELECT customer_id, CAST(sum(order_amount) AS DOUBLE) AS v FROM orders_silver GROUP BY 1),
s AS (SELECT min(v) AS lo, max(v) AS hi, avg(v) AS mean, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, (max(v) - min(v)) / 10 AS w FROM v),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 1 ELSE least(floor((v.v - s.lo) / s.w) + 1, 10) END AS INTEGER) AS bin FROM v, s),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i))
SELECT bins.bin, s.lo + (bins.bin - 1) * s.w AS bin_low, CASE WHEN bins.bin = 10 THEN s.hi ELSE s.lo + bins.bin * s.w END AS bin_high,
  (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS customers, s.q1, s.median, s.q3, s.mean
FROM bins, s"""

REPEAT_RATE_TREND_SQL = f"""WITH {SILVER},
m AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start FROM orders_silver GROUP BY 1, 2)
SELECT m.month_start, count(*) AS buyers,
  count(*) FILTER (WHERE (SELECT count(*) FROM orders_silver o WHERE o.customer_id = m.customer_id AND date_trunc('month', o.order_date) <= m.month_start) > 1) AS repeat_buyers,
  count(*) FILTER (WHERE (SELECT count(*) FROM orders_silver o WHERE o.customer_id = m.customer_id AND date_trunc('month', o.order_date) <= m.month_start) > 1) * 1.0 / count(*) AS repeat_rate
FROM m GROUP BY 1"""

ACQUISITION_FUNNEL_SQL = """WITH
e AS (SELECT DISTINCT ON (event_id) user_id, ts, lower(trim(stage)) AS stage FROM web_events WHERE user_id IS NOT NULL),
v AS (SELECT user_id, min(ts) AS t FROM e WHERE stage = 'visit' GROUP BY 1),
c AS (SELECT v.user_id, min(e.ts) AS t FROM v JOIN e ON e.user_id = v.user_id AND e.stage = 'cart' AND e.ts >= v.t GROUP BY 1),
k AS (SELECT c.user_id, min(e.ts) AS t FROM c JOIN e ON e.user_id = c.user_id AND e.stage = 'checkout' AND e.ts >= c.t GROUP BY 1),
p AS (SELECT k.user_id, min(e.ts) AS t FROM k JOIN e ON e.user_id = k.user_id AND e.stage = 'purchase' AND e.ts >= k.t GROUP BY 1),
s AS (SELECT 1 AS stage_order, 'visit' AS stage, (SELECT count(*) FROM v) AS users UNION ALL SELECT 2, 'cart', (SELECT count(*) FROM c)
      UNION ALL SELECT 3, 'checkout', (SELECT count(*) FROM k) UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM p))
SELECT stage_order, stage, users,
  CASE WHEN lag(users) OVER (ORDER BY stage_order) > 0 THEN 100.0 * users / lag(users) OVER (ORDER BY stage_order) END AS pct_of_previous,
  100.0 - CASE WHEN lag(users) OVER (ORDER BY stage_order) > 0 THEN 100.0 * users / lag(users) OVER (ORDER BY stage_order) END AS drop_off_pct
FROM s"""

CUSTOMER_GEOGRAPHY_SQL = f"""WITH {SILVER},
sp AS (SELECT customer_id, sum(order_amount) AS r FROM orders_silver GROUP BY 1)
SELECT c.country, count(*) AS customers, count(sp.r) AS buyers, CAST(coalesce(sum(sp.r), 0) AS DECIMAL(22,2)) AS revenue
FROM customers_silver c LEFT JOIN sp ON c.customer_id = sp.customer_id GROUP BY 1"""

CUSTOMER_SEGMENT_SUMMARY_SQL = f"""WITH {SILVER},
c AS (SELECT cs.customer_id, CAST(coalesce(sum(o.order_amount), 0) AS DOUBLE) AS spend, count(o.order_id) AS orders,
        count(o.order_id) FILTER (WHERE o.order_date BETWEEN DATE '2025-07-05' AND DATE '2025-12-31') AS a180,
        count(o.order_id) FILTER (WHERE o.order_date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31') AS a90
      FROM customers_silver cs LEFT JOIN orders_silver o ON cs.customer_id = o.customer_id GROUP BY 1),
t AS (SELECT *, CASE WHEN a180 = 0 THEN 'Inactive' WHEN spend >= (SELECT quantile_cont(spend, 0.9) FROM c) THEN 'VIP'
                     WHEN orders >= (SELECT quantile_cont(orders, 0.5) FROM c) THEN 'Regular' ELSE 'Occasional' END AS tier FROM c)
SELECT tier, count(*) AS customers, avg(spend) AS avg_spend, avg(orders) AS avg_orders, 100.0 * count(*) FILTER (WHERE a90 = 0) / count(*) AS churn_pct
FROM t GROUP BY 1"""

COMMERCE_EXECUTIVE_KPIS_SQL = f"""WITH {SILVER}
SELECT CAST((SELECT sum(order_amount) FROM orders_silver WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS DECIMAL(22,2)) AS ytd_revenue,
  (SELECT count(*) FROM orders_silver WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS ytd_orders,
  CAST((SELECT sum(order_amount) FROM orders_silver WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS DECIMAL(22,2)) AS last_ytd_revenue,
  (SELECT count(*) FROM orders_silver WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS last_ytd_orders,
  (SELECT CASE WHEN sum(l.line_amount) <> 0 THEN 100.0 * CAST(sum(l.line_amount) - sum(l.quantity * p.cost) AS DOUBLE) / CAST(sum(l.line_amount) AS DOUBLE) END
   FROM lines l JOIN products_silver p ON l.product_id = p.product_id
   WHERE p.cost IS NOT NULL AND l.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS gross_margin_pct,
  (SELECT CASE WHEN count(*) > 0 THEN 100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) END
   FROM survey_responses WHERE score BETWEEN 0 AND 10 AND survey_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS nps"""

REVENUE_WATERFALL_SQL = f"""WITH {SILVER},
t AS (SELECT * FROM orders_silver WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
l AS (SELECT * FROM orders_silver WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
v AS (SELECT
  coalesce((SELECT sum(order_amount) FROM l), 0) AS a,
  coalesce((SELECT sum(order_amount) FROM t), 0) AS b,
  coalesce((SELECT sum(order_amount) FROM t WHERE order_status IS DISTINCT FROM 'Cancelled'
            AND customer_id NOT IN (SELECT customer_id FROM orders_silver WHERE order_date < DATE '2025-01-01')), 0) AS nw,
  coalesce((SELECT sum(order_amount) FROM t WHERE order_status IS DISTINCT FROM 'Cancelled' AND customer_id IN (SELECT customer_id FROM l)), 0)
    - coalesce((SELECT sum(order_amount) FROM l), 0) AS rp,
  coalesce((SELECT sum(order_amount) FROM t WHERE order_status = 'Cancelled'), 0) AS cn),
s AS (SELECT 1 AS step_order, 'start' AS step, a AS amount FROM v UNION ALL SELECT 2, 'new', nw FROM v UNION ALL SELECT 3, 'repeat', rp FROM v
      UNION ALL SELECT 4, 'seasonal', b - a - nw - rp + cn FROM v UNION ALL SELECT 5, 'cancelled', -cn FROM v UNION ALL SELECT 6, 'end', b FROM v)
SELECT step_order, step, CAST(amount AS DECIMAL(24,2)) AS amount,
  CAST(CASE WHEN step = 'end' THEN amount ELSE sum(amount) OVER (ORDER BY step_order) END AS DECIMAL(24,2)) AS running_total FROM s"""

MONTHLY_REVENUE_TREND_SQL = f"""WITH {SILVER},
months AS (SELECT CAST(m AS DATE) AS month_start FROM range((SELECT date_trunc('month', min(order_date)) FROM orders_silver),
           (SELECT date_trunc('month', max(order_date)) FROM orders_silver) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)),
r AS (SELECT m.month_start, CAST(coalesce((SELECT sum(order_amount) FROM orders_silver o WHERE date_trunc('month', o.order_date) = m.month_start), 0) AS DECIMAL(22,2)) AS revenue FROM months m)
SELECT r.month_start, r.revenue,
  CASE WHEN p.revenue <> 0 THEN 100.0 * CAST(r.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth_pct,
  CAST(coalesce((SELECT sum(order_amount) FROM orders_silver o WHERE date_trunc('month', o.order_date) = r.month_start - INTERVAL 12 MONTH), 0) AS DECIMAL(22,2)) AS last_year_revenue
FROM r LEFT JOIN r p ON p.month_start = r.month_start - INTERVAL 1 MONTH"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {SILVER},
c AS (SELECT p.category,
        CAST(coalesce(sum(l.line_amount) FILTER (WHERE l.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'), 0) AS DECIMAL(22,2)) AS revenue,
        CAST(coalesce(sum(l.line_amount) FILTER (WHERE l.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'), 0) AS DECIMAL(22,2)) AS last_revenue
      FROM lines l JOIN products_silver p ON l.product_id = p.product_id
      WHERE l.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' OR l.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT category, revenue, last_revenue, CASE WHEN sum(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_pct,
  CASE WHEN last_revenue <> 0 THEN 100.0 * CAST(revenue - last_revenue AS DOUBLE) / CAST(last_revenue AS DOUBLE) END AS yoy_change_pct FROM c"""

SALES_MART_SQL = f"""WITH {SILVER}
SELECT order_date, shipping_country, currency, order_status, payment_method, count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(22,2)) AS revenue,
  count(DISTINCT customer_id) AS customers FROM orders_silver GROUP BY 1, 2, 3, 4, 5"""

PRODUCT_MART_SQL = f"""WITH {SILVER},
a AS (SELECT l.product_id, p.category, sum(l.quantity) AS units, CAST(sum(l.line_amount) AS DECIMAL(22,2)) AS revenue,
        CAST(sum(l.quantity * p.cost) AS DECIMAL(32,2)) AS cost FROM lines l JOIN products_silver p ON l.product_id = p.product_id GROUP BY 1, 2)
SELECT product_id, category, units, revenue, cost, CAST(revenue - cost AS DECIMAL(33,2)) AS margin,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank FROM a"""

CUSTOMER_MART_SQL = f"""WITH {SILVER}, {RFM}
SELECT c.customer_id, c.full_name, c.email, c.country, r.recency_days, coalesce(r.frequency, 0) AS frequency, r.monetary, r.segment
FROM customers_silver c LEFT JOIN rfm_seg r ON c.customer_id = r.customer_id"""

CUSTOMER_ACQUISITION_SQL = f"""WITH {SILVER},
s AS (SELECT date_trunc('month', join_date)::DATE AS month_start, count(*) AS signups FROM customers_silver GROUP BY 1),
f AS (SELECT date_trunc('month', d)::DATE AS month_start, count(*) AS first_time_buyers
      FROM (SELECT customer_id, min(order_date) AS d FROM orders_silver GROUP BY 1) GROUP BY 1)
SELECT coalesce(s.month_start, f.month_start) AS month_start, coalesce(s.signups, 0) AS signups, coalesce(f.first_time_buyers, 0) AS first_time_buyers
FROM s FULL JOIN f ON s.month_start = f.month_start"""

OPERATIONAL_EFFICIENCY_SQL = f"""WITH {SILVER}, {_MONTH_END_STOCK},
cogs AS (SELECT sum(l.quantity * p.cost) AS c FROM lines l JOIN products_silver p ON l.product_id = p.product_id
         WHERE l.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
val AS (SELECT coalesce(sum(stock * cost), 0) / 12.0 AS v FROM mstock WHERE month_end >= DATE '2025-01-31')
SELECT (SELECT CASE WHEN val.v <> 0 AND coalesce(cogs.c, 0) <> 0 THEN 365.0 / (CAST(cogs.c AS DOUBLE) / val.v) END FROM cogs, val) AS turnover_days,
  (SELECT 100.0 * count(*) FILTER (WHERE order_status = 'Delivered') / count(*) FILTER (WHERE order_status IS DISTINCT FROM 'Cancelled') FROM orders_silver) AS fulfilment_pct,
  (SELECT 100.0 * count(*) FILTER (WHERE returned) / count(*) FROM lines) AS return_rate_pct,
  (SELECT 100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) FROM survey_responses WHERE score BETWEEN 0 AND 10) AS nps"""
