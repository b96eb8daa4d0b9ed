"""Reference SQL (DuckDB dialect) for the insurance dashboard tables, at the default parameters."""

from tidewater.plans.insurance_sql import STAR

_PT = "fact_wide f LEFT JOIN dim_policy p ON f.policy_key = p.policy_key"

HIGH_RISK_ALERTS_SQL = f"""WITH {STAR}
SELECT count(*) FILTER (WHERE claim_status IN ('Filed', 'Under Review') AND fraud_score >= 70) AS open_high_risk_claims,
  count(*) FILTER (WHERE fraud_confirmed AND confirmed_at > TIMESTAMPTZ '2025-12-30 00:00:00+00'
                   AND confirmed_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00') AS confirmed_last_24h,
  avg(fraud_score) FILTER (WHERE claim_status IN ('Filed', 'Under Review')) AS avg_open_fraud_score
FROM fact_wide"""

RISK_CATEGORY_MIX_SQL = f"""WITH {STAR}
SELECT fraud_risk_category, count(*) AS claim_count, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount,
  100.0 * count(*) / (SELECT count(*) FROM fact_wide) AS share_pct
FROM fact_wide GROUP BY fraud_risk_category"""

FRAUD_SCORE_HISTOGRAM_SQL = f"""WITH {STAR}, bins AS (SELECT CAST(b * 10 AS INTEGER) AS bin_start FROM range(10) t(b))
SELECT b.bin_start, b.bin_start + 10 AS bin_end,
  (SELECT count(*) FROM fact_wide f WHERE f.fraud_score >= b.bin_start AND (f.fraud_score < b.bin_start + 10 OR (b.bin_start = 90 AND f.fraud_score = 100))) AS claim_count
FROM bins b"""

FRAUD_ALERT_TIMELINE_SQL = f"""WITH {STAR},
days AS (SELECT CAST(d AS DATE) AS claim_date FROM range(DATE '2025-10-03', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT d.claim_date,
  (SELECT count(*) FROM fact_wide f WHERE f.claim_date = d.claim_date AND f.fraud_score >= 70) AS high_risk_count,
  (SELECT count(*) FROM fact_wide f WHERE f.claim_date BETWEEN d.claim_date - 6 AND d.claim_date AND f.fraud_score >= 70) / 7.0 AS moving_avg_7d
FROM days d"""

INVESTIGATOR_WORKLOAD_SQL = f"""WITH {STAR}
SELECT investigator, count(*) AS assigned,
  count(*) FILTER (WHERE claim_status IN ('Approved', 'Rejected', 'Paid')) AS resolved,
  count(*) FILTER (WHERE claim_status IN ('Filed', 'Under Review')) AS pending
FROM fact_wide WHERE investigator IS NOT NULL GROUP BY investigator"""

CUSTOMER_RISK_DISTRIBUTION_SQL = f"""WITH {STAR}
SELECT CASE WHEN c.prior_claims_count >= 3 THEN '3+' WHEN c.prior_claims_count >= 1 THEN '1-2' ELSE '0' END AS tier,
  count(DISTINCT c.customer_key) AS customers,
  100.0 * count(DISTINCT c.customer_key) / (SELECT count(*) FROM dim_customer) AS share_pct,
  avg(f.fraud_score) AS avg_fraud_score
FROM dim_customer c LEFT JOIN fact_wide f ON c.customer_key = f.customer_key GROUP BY 1"""

CLAIMS_BY_SEGMENT_STATUS_SQL = f"""WITH {STAR}
SELECT c.risk_tier,
  count(*) FILTER (WHERE f.claim_status = 'Filed') AS filed,
  count(*) FILTER (WHERE f.claim_status = 'Under Review') AS under_review,
  count(*) FILTER (WHERE f.claim_status = 'Approved') AS approved,
  count(*) FILTER (WHERE f.claim_status = 'Rejected') AS rejected,
  count(*) FILTER (WHERE f.claim_status = 'Paid') AS paid,
  count(*) FILTER (WHERE f.claim_status IS NULL OR f.claim_status NOT IN ('Filed', 'Under Review', 'Approved', 'Rejected', 'Paid')) AS other_status
FROM fact_wide f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.risk_tier"""

FRAUD_SCORE_BY_POLICY_TYPE_SQL = f"""WITH {STAR}
SELECT p.policy_type, count(*) AS claim_count, avg(f.fraud_score) AS avg_fraud_score,
  (SELECT avg(fraud_score) FROM fact_wide) AS overall_avg_fraud_score
FROM {_PT} GROUP BY p.policy_type"""

CUSTOMER_CLAIM_HEATMAP_SQL = f"""WITH {STAR},
rows_in AS (SELECT f.customer_key, date_trunc('month', f.claim_date)::DATE AS month_start
            FROM fact_wide f JOIN dim_date d ON f.claim_date_key = d.date_key WHERE f.customer_key IS NOT NULL),
top AS (SELECT r.customer_key, c.customer_id FROM rows_in r JOIN dim_customer c ON r.customer_key = c.customer_key
        GROUP BY r.customer_key, c.customer_id ORDER BY count(*) DESC, c.customer_id LIMIT 50),
months AS (SELECT CAST(m AS DATE) AS month_start FROM range((SELECT min(month_start) FROM rows_in),
           (SELECT max(month_start) FROM rows_in) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)),
grid AS (SELECT t.customer_key, t.customer_id, m.month_start,
           (SELECT count(*) FROM rows_in r WHERE r.customer_key = t.customer_key AND r.month_start = m.month_start) AS claim_count
         FROM top t, months m)
SELECT g.customer_id, g.month_start, g.claim_count,
  g.claim_count >= 2 AND g.claim_count > 2 * (
    (SELECT coalesce(sum(g2.claim_count), 0) FROM grid g2 WHERE g2.customer_key = g.customer_key
       AND g2.month_start >= g.month_start - INTERVAL 3 MONTH AND g2.month_start < g.month_start) / 3.0) AS sudden_rise
FROM grid g"""

RISK_BY_AGE_GROUP_SQL = f"""WITH {STAR},
b AS (SELECT f.*, p.policy_type, c.age FROM {_PT} LEFT JOIN dim_customer c ON f.customer_key = c.customer_key)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, policy_type, count(*) AS claim_count, avg(fraud_score) AS avg_fraud_score,
  CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount,
  (SELECT corr(age, fraud_score) FROM b WHERE age IS NOT NULL) AS age_score_corr
FROM b GROUP BY 1, 2"""

PRIOR_CLAIMS_REGRESSION_SQL = f"""WITH {STAR},
per AS (SELECT c.prior_claims_count, count(*) AS claim_count, avg(f.fraud_score) AS avg_fraud_score
        FROM fact_wide f JOIN dim_customer c ON f.customer_key = c.customer_key
        WHERE c.prior_claims_count IS NOT NULL GROUP BY 1),
fit AS (SELECT regr_slope(avg_fraud_score, prior_claims_count) AS slope, regr_intercept(avg_fraud_score, prior_claims_count) AS intercept,
               regr_r2(avg_fraud_score, prior_claims_count) AS r2, count(*) AS n FROM per)
SELECT per.*, CASE WHEN n >= 2 THEN slope END AS slope, CASE WHEN n >= 2 THEN intercept END AS intercept,
  CASE WHEN n >= 2 THEN r2 END AS r2 FROM per, fit"""

DAILY_CLAIM_VOLUME_SQL = f"""WITH {STAR},
days AS (SELECT CAST(d AS DATE) AS claim_date FROM range(DATE '2025-12-02', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT d.claim_date, (SELECT count(*) FROM fact_wide f WHERE f.claim_date = d.claim_date) AS claim_count,
             (SELECT count(*) FROM fact_wide f WHERE f.claim_date = d.claim_date - 1) AS prev FROM days d)
SELECT claim_date, claim_count, claim_count - prev AS change_vs_prior_day, claim_count - 100 AS gap_to_target FROM c"""

PROCESSING_TIME_GAUGE_SQL = f"""WITH {STAR},
g AS (SELECT p.policy_type, avg(f.processing_days) FILTER (WHERE f.processing_date = DATE '2025-12-31') AS today_avg_days,
             avg(f.processing_days) AS type_avg_days FROM {_PT} GROUP BY p.policy_type)
SELECT *, CASE WHEN today_avg_days IS NULL THEN NULL WHEN today_avg_days < 14 THEN 'green' WHEN today_avg_days < 21 THEN 'yellow'
               ELSE 'red' END AS status FROM g"""

_STATUS_COUNTS = """sc AS (SELECT count(*) FILTER (WHERE claim_status = 'Filed') AS fl, count(*) FILTER (WHERE claim_status = 'Under Review') AS ur,
  count(*) FILTER (WHERE claim_status = 'Approved') AS ap, count(*) FILTER (WHERE claim_status = 'Rejected') AS rj,
  count(*) FILTER (WHERE claim_status = 'Paid') AS pd FROM fact_wide)"""

CLAIMS_FUNNEL_SQL = f"""WITH {STAR}, {_STATUS_COUNTS},
s AS (SELECT 1 AS stage_order, 'Filed' AS stage, fl + ur + ap + rj + pd AS claim_count FROM sc
  UNION ALL SELECT 2, 'Under Review', ur + ap + rj + pd FROM sc UNION ALL SELECT 3, 'Approved', ap + pd FROM sc
  UNION ALL SELECT 4, 'Rejected', rj FROM sc UNION ALL SELECT 5, 'Paid', pd FROM sc)
SELECT stage_order, stage, claim_count,
  CASE WHEN (SELECT fl + ur + ap + rj + pd FROM sc) > 0 THEN 100.0 * claim_count / (SELECT fl + ur + ap + rj + pd FROM sc) END AS pct_of_filed
FROM s"""

CLAIM_STATUS_WATERFALL_SQL = f"""WITH {STAR}, {_STATUS_COUNTS},
s AS (SELECT 1 AS step_order, 'Total filed' AS step, fl + ur + ap + rj + pd AS delta FROM sc
  UNION ALL SELECT 2, 'Under Review', -ur FROM sc UNION ALL SELECT 3, 'Approved', -ap FROM sc
  UNION ALL SELECT 4, 'Rejected', -rj FROM sc UNION ALL SELECT 5, 'Paid', -pd FROM sc UNION ALL SELECT 6, 'Still filed', NULL FROM sc)
SELECT step_order, step, delta, (SELECT sum(coalesce(s2.delta, 0)) FROM s s2 WHERE s2.step_order <= s.step_order) AS running_total FROM s"""

SLA_BY_POLICY_TYPE_SQL = f"""WITH {STAR}
SELECT p.policy_type, count(*) AS claim_count,
  100.0 * count(*) FILTER (WHERE f.processing_days <= 14) / count(*) AS on_time_pct,
  100.0 * count(*) FILTER (WHERE f.processing_days > 14) / count(*) AS late_pct,
  100.0 * count(*) FILTER (WHERE f.processing_days <= 14) / count(*) >= 90 AS meets_target
FROM {_PT} GROUP BY p.policy_type"""

WEEKLY_APPROVAL_RATE_SQL = f"""WITH {STAR},
b AS (SELECT year(d.full_date) AS year,
        CAST(floor((dayofyear(d.full_date) + dayofweek(date_trunc('year', d.full_date)) + 1 - 2) / 7) + 1 AS INTEGER) AS week,
        t.claim_type, f.claim_status
      FROM fact_wide f JOIN dim_date d ON f.claim_date_key = d.date_key LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key)
SELECT year, week, NULL AS claim_type, true AS is_total,
  count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')) AS decided,
  CASE WHEN count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')) > 0 THEN
    count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid')) * 1.0 / count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')) END AS approval_rate
FROM b GROUP BY year, week
UNION ALL
SELECT year, week, claim_type, false,
  count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')),
  CASE WHEN count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')) > 0 THEN
    count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid')) * 1.0 / count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')) END
FROM b WHERE claim_type IS NOT NULL GROUP BY year, week, claim_type"""

COST_IMPACT_SQL = f"""WITH {STAR}
SELECT p.policy_type, count(*) AS claim_count, CAST(sum(f.claim_amount) AS DECIMAL(22,2)) AS total_claimed,
  CAST(sum(f.approved_amount) AS DECIMAL(22,2)) AS total_approved, avg(f.processing_cost) AS avg_processing_cost,
  (coalesce(sum(f.approved_amount), 0) + coalesce(sum(f.processing_cost), 0)) / count(*) AS cost_per_claim
FROM {_PT} GROUP BY p.policy_type"""

CLAIMS_EXECUTIVE_KPIS_SQL = f"""WITH {STAR}
SELECT count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS claim_value,
  count(*) FILTER (WHERE fraud_confirmed) AS fraud_cases,
  CASE WHEN count(*) FILTER (WHERE fraud_confirmed) > 0 THEN
    100.0 * count(*) FILTER (WHERE fraud_confirmed AND claim_status = 'Rejected') / count(*) FILTER (WHERE fraud_confirmed) END AS prevention_rate,
  avg(processing_days) AS avg_processing_days
FROM fact_wide WHERE claim_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'"""

CLAIMS_TRAILING_YEAR_SQL = f"""WITH {STAR},
months AS (SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m))
SELECT m.month_start,
  (SELECT count(*) FROM fact_wide f WHERE date_trunc('month', f.claim_date) = m.month_start) AS claim_count,
  (SELECT avg(fraud_score) FROM fact_wide f WHERE date_trunc('month', f.claim_date) = m.month_start) AS avg_fraud_score,
  (SELECT count(*) FROM fact_wide f WHERE date_trunc('month', f.claim_date) = m.month_start - INTERVAL 12 MONTH) AS prior_year_count,
  (SELECT avg(fraud_score) FROM fact_wide f WHERE date_trunc('month', f.claim_date) = m.month_start - INTERVAL 12 MONTH) AS prior_year_avg_score
FROM months m"""

FRAUD_EFFECTIVENESS_SQL = f"""WITH {STAR},
per AS (SELECT date_trunc('month', claim_date)::DATE AS month_start, count(*) AS claims,
          100.0 * count(*) FILTER (WHERE total_fraud_flags >= 1) / count(*) AS flagged_pct
        FROM fact_wide WHERE claim_date IS NOT NULL GROUP BY 1)
SELECT a.month_start, a.claims, a.flagged_pct, a.flagged_pct - 10 AS vs_benchmark,
  CAST(sign(a.flagged_pct - b.flagged_pct) AS INTEGER) AS trend
FROM per a LEFT JOIN per b ON b.month_start = a.month_start - INTERVAL 1 MONTH"""

POLICY_TYPE_MIX_SQL = f"""WITH {STAR}
SELECT policy_type, count(*) AS policy_count, 100.0 * count(*) / (SELECT count(*) FROM dim_policy) AS share_pct,
  CAST(sum(coverage_amount) AS DECIMAL(22,2)) AS total_coverage
FROM dim_policy GROUP BY policy_type"""

REGIONAL_FRAUD_RATE_SQL = f"""WITH {STAR},
per AS (SELECT c.location, count(*) AS claim_count, 100.0 * count(*) FILTER (WHERE f.fraud_confirmed) / count(*) AS fraud_rate
        FROM fact_wide f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.location)
SELECT location, claim_count, fraud_rate, CAST(rank() OVER (ORDER BY fraud_rate DESC) AS INTEGER) AS rate_rank FROM per"""

CLAIMS_YEAR_OVER_YEAR_SQL = f"""WITH {STAR},
t AS (SELECT * FROM fact_wide WHERE claim_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
l AS (SELECT * FROM fact_wide WHERE claim_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
m AS (
  SELECT 'claims' AS metric, CAST((SELECT count(*) FROM t) AS DOUBLE) AS this_period, CAST((SELECT count(*) FROM l) AS DOUBLE) AS last_period
  UNION ALL SELECT 'claim_amount', (SELECT CAST(sum(claim_amount) AS DOUBLE) FROM t), (SELECT CAST(sum(claim_amount) AS DOUBLE) FROM l)
  UNION ALL SELECT 'fraud_cases', (SELECT CAST(count(*) FILTER (WHERE fraud_confirmed) AS DOUBLE) FROM t),
                                 (SELECT CAST(count(*) FILTER (WHERE fraud_confirmed) AS DOUBLE) FROM l)
  UNION ALL SELECT 'avg_processing_days', (SELECT avg(processing_days) FROM t), (SELECT avg(processing_days) FROM l))
SELECT metric, this_period, last_period,
  CASE WHEN last_period <> 0 THEN 100.0 * (this_period - last_period) / last_period END AS change_pct FROM m"""

CLAIMS_FOR_TEAM_SQL = f"""WITH {STAR}
SELECT claim_id, team, investigator, claim_status, fraud_score FROM fact_wide WHERE team IN ('SIU-1')"""
