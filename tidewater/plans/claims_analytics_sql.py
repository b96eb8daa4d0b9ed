"""Reference SQL (DuckDB dialect) for the claim analytics with exact answers, at default parameters."""

from tidewater.plans.insurance_sql import FEATURES, SILVER

CLAIM_OUTLIERS_SQL = f"""WITH {SILVER},
c AS (SELECT claim_id, claim_type, claim_amount FROM current_claims WHERE claim_amount IS NOT NULL),
s AS (SELECT claim_type, avg(CAST(claim_amount AS DOUBLE)) AS mu, stddev_samp(CAST(claim_amount AS DOUBLE)) AS sd,
        quantile_cont(CAST(claim_amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(claim_amount AS DOUBLE), 0.75) AS q3 FROM c GROUP BY 1),
j AS (SELECT c.claim_id, c.claim_type, c.claim_amount,
        CASE WHEN s.sd <> 0 AND NOT isnan(s.sd) THEN (CAST(c.claim_amount AS DOUBLE) - s.mu) / s.sd END AS z_score, s.q1, s.q3
      FROM c JOIN s ON c.claim_type IS NOT DISTINCT FROM s.claim_type)
SELECT claim_id, claim_type, claim_amount, z_score, coalesce(abs(z_score) > 3, false) AS is_z_outlier,
  (CAST(claim_amount AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(claim_amount AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS is_iqr_outlier
FROM j WHERE coalesce(abs(z_score) > 3, false)
  OR CAST(claim_amount AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(claim_amount AS DOUBLE) > q3 + 1.5 * (q3 - q1)"""

REPEATED_CLAIM_PATTERNS_SQL = f"""WITH {SILVER}
SELECT a.claim_id, b.claim_id AS earlier_claim_id, a.customer_id, a.claim_type, CAST(a.claim_date - b.claim_date AS INTEGER) AS days_apart,
  a.claim_amount, b.claim_amount AS earlier_claim_amount
FROM current_claims a JOIN current_claims b ON a.customer_id = b.customer_id AND a.claim_type = b.claim_type
WHERE a.claim_id <> b.claim_id AND b.claim_date < a.claim_date AND a.claim_date - b.claim_date <= 365
  AND a.claim_amount IS NOT NULL AND b.claim_amount IS NOT NULL AND abs(a.claim_amount - b.claim_amount) <= 0.05 * a.claim_amount"""

CLAIMS_BY_PROVIDER_SQL = f"""WITH {FEATURES}
SELECT medical_provider, count(*) AS claims, count(DISTINCT customer_id) AS customers, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount,
  avg(fraud_score) AS avg_fraud_score, count(*) FILTER (WHERE total_fraud_flags >= 1) AS flagged_claims,
  count(*) FILTER (WHERE fraud_score >= 70) AS high_risk_claims
FROM features WHERE medical_provider IS NOT NULL AND medical_provider <> '' GROUP BY 1"""
