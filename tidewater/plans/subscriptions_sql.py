"""Reference SQL (DuckDB dialect) for subscription revenue and the sales forecast, at default parameters."""

from tidewater.plans.commerce_sql import SILVER

_SUBS = """
months AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
           FROM range((SELECT date_trunc('month', min(start_date)) FROM subscriptions), DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
act AS (SELECT m.month_end, s.customer_id, coalesce(s.monthly_fee, 0) AS fee FROM months m JOIN subscriptions s
        ON s.start_date <= m.month_end AND (s.end_date IS NULL OR s.end_date > m.month_end) AND (s.end_date IS NULL OR s.end_date >= s.start_date)),
cm AS (SELECT customer_id, month_end, sum(fee) AS mrr FROM act GROUP BY 1, 2)"""

RECURRING_REVENUE_SQL = f"""WITH {_SUBS}
SELECT m.month_end, CAST(coalesce(sum(a.fee), 0) AS DECIMAL(22,2)) AS mrr, CAST(12 * coalesce(sum(a.fee), 0) AS DECIMAL(24,2)) AS arr,
  count(a.customer_id) AS active_subscriptions, count(DISTINCT a.customer_id) AS active_customers
FROM months m LEFT JOIN act a ON a.month_end = m.month_end GROUP BY 1"""

REVENUE_RETENTION_SQL = f"""WITH {_SUBS},
r AS (SELECT m.month_end,
        (SELECT count(*) FROM cm s WHERE s.month_end = last_day(m.month_end - INTERVAL 12 MONTH) AND s.mrr > 0) AS starting_customers,
        (SELECT sum(s.mrr) FROM cm s WHERE s.month_end = last_day(m.month_end - INTERVAL 12 MONTH) AND s.mrr > 0) AS smrr,
        (SELECT sum(c.mrr) FROM cm s JOIN cm c ON c.customer_id = s.customer_id AND c.month_end = m.month_end
           WHERE s.month_end = last_day(m.month_end - INTERVAL 12 MONTH) AND s.mrr > 0) AS cmrr,
        (SELECT count(*) FROM cm s WHERE s.month_end = last_day(m.month_end - INTERVAL 12 MONTH) AND s.mrr > 0
           AND coalesce((SELECT c.mrr FROM cm c WHERE c.customer_id = s.customer_id AND c.month_end = m.month_end), 0) = 0) AS lost
      FROM months m WHERE last_day(m.month_end - INTERVAL 12 MONTH) IN (SELECT month_end FROM months))
SELECT month_end, starting_customers, CAST(coalesce(smrr, 0) AS DECIMAL(22,2)) AS starting_mrr, CAST(coalesce(cmrr, 0) AS DECIMAL(22,2)) AS current_mrr,
  CASE WHEN coalesce(smrr, 0) <> 0 THEN 100.0 * CAST(coalesce(cmrr, 0) AS DOUBLE) / CAST(smrr AS DOUBLE) END AS nrr_pct,
  CASE WHEN starting_customers > 0 THEN 100.0 * lost / starting_customers END AS churn_pct
FROM r"""

CUSTOMER_HEALTH_SQL = """WITH
a AS (SELECT customer_id,
        sum(coalesce(monthly_fee, 0)) FILTER (WHERE start_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date > DATE '2025-12-31')) AS mrr,
        sum(coalesce(monthly_fee, 0)) FILTER (WHERE start_date <= DATE '2025-10-02' AND (end_date IS NULL OR end_date > DATE '2025-10-02')) AS before
      FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date GROUP BY 1),
h AS (SELECT a.customer_id, a.mrr,
        EXISTS (SELECT 1 FROM web_events w WHERE w.user_id = a.customer_id AND CAST(w.ts AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2025-12-31') AS recent_use,
        EXISTS (SELECT 1 FROM web_events w WHERE w.user_id = a.customer_id AND CAST(w.ts AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2025-12-31')
        AND EXISTS (SELECT 1 FROM web_events w WHERE w.user_id = a.customer_id AND CAST(w.ts AS DATE) BETWEEN DATE '2025-11-02' AND DATE '2025-12-01')
        AND EXISTS (SELECT 1 FROM web_events w WHERE w.user_id = a.customer_id AND CAST(w.ts AS DATE) BETWEEN DATE '2025-10-03' AND DATE '2025-11-01') AS steady_use,
        a.mrr >= coalesce(a.before, 0) AS steady_mrr
      FROM a WHERE a.mrr > 0)
SELECT customer_id, CAST(mrr AS DECIMAL(22,2)) AS mrr, recent_use, steady_use, steady_mrr,
  CAST(recent_use AS INTEGER) + CAST(steady_use AS INTEGER) + CAST(steady_mrr AS INTEGER) AS health_score FROM h"""

SALES_FORECAST_SQL = f"""WITH {SILVER},
days AS (SELECT CAST(d AS DATE) AS d FROM range((SELECT min(order_date) FROM orders_silver), DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
h AS (SELECT d, CAST(coalesce((SELECT sum(order_amount) FROM orders_silver o WHERE o.order_date = days.d), 0) AS DOUBLE) AS y,
        CAST(d - (SELECT min(order_date) FROM orders_silver) AS DOUBLE) AS t FROM days),
fit AS (SELECT regr_intercept(y, t) AS a, regr_slope(y, t) AS b FROM h),
eff AS (SELECT dayofweek(d) AS dow, avg(y - (fit.a + fit.b * t)) AS e FROM h, fit GROUP BY 1),
fut AS (SELECT CAST(DATE '2025-12-31' + CAST(i AS INTEGER) AS DATE) AS forecast_date FROM range(1, 31) t(i))
SELECT f.forecast_date, fit.a + fit.b * CAST(f.forecast_date - (SELECT min(order_date) FROM orders_silver) AS DOUBLE) AS trend,
  fit.a + fit.b * CAST(f.forecast_date - (SELECT min(order_date) FROM orders_silver) AS DOUBLE) + eff.e AS forecast
FROM fut f, fit, eff WHERE eff.dow = dayofweek(f.forecast_date)"""
