"""Reference SQL (DuckDB dialect) for the queries on how policies and claims change."""

from tidewater.plans.insurance_sql import SILVER, STAR

_TERMS = "policy_type, coverage_amount, premium_amount, start_date, end_date, policy_status"

POLICY_HISTORY_SQL = f"""WITH {SILVER},
n AS (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY ingestion_timestamp NULLS FIRST, event_hash) AS i FROM silver_policies),
c AS (SELECT a.*, row_number() OVER (PARTITION BY a.policy_id ORDER BY a.i) AS version FROM n a LEFT JOIN n b ON a.policy_id = b.policy_id AND a.i = b.i + 1
      WHERE b.i IS NULL OR a.policy_type IS DISTINCT FROM b.policy_type OR a.coverage_amount IS DISTINCT FROM b.coverage_amount
        OR a.premium_amount IS DISTINCT FROM b.premium_amount OR a.start_date IS DISTINCT FROM b.start_date
        OR a.end_date IS DISTINCT FROM b.end_date OR a.policy_status IS DISTINCT FROM b.policy_status)
SELECT c.policy_id, CAST(c.version AS INTEGER) AS version, c.ingestion_timestamp AS valid_from, d.ingestion_timestamp AS valid_to, d.version IS NULL AS is_current,
  {", ".join("c." + t for t in _TERMS.split(", "))}
FROM c LEFT JOIN c d ON c.policy_id = d.policy_id AND d.version = c.version + 1"""

CLAIM_STAGE_DURATIONS_SQL = f"""WITH {SILVER},
v AS (SELECT claim_id, claim_status, ingestion_timestamp AS t, row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_timestamp, event_hash) AS i
      FROM silver_claims WHERE ingestion_timestamp <= TIMESTAMP '2025-12-31 00:00:00'),
s AS (SELECT a.* FROM v a LEFT JOIN v b ON a.claim_id = b.claim_id AND a.i = b.i + 1 WHERE b.i IS NULL OR a.claim_status IS DISTINCT FROM b.claim_status),
e AS (SELECT s.*, (SELECT min(n.t) FROM s n WHERE n.claim_id = s.claim_id AND n.i > s.i) AS u FROM s),
d AS (SELECT claim_status, u IS NOT NULL AS ended, (epoch_us(coalesce(u, TIMESTAMP '2025-12-31 00:00:00')) - epoch_us(t)) / 86400000000.0 AS days FROM e)
SELECT claim_status, count(*) FILTER (WHERE ended) AS ended_stays, count(*) FILTER (WHERE NOT ended) AS open_stays, avg(days) FILTER (WHERE ended) AS avg_days,
  median(days) FILTER (WHERE ended) AS median_days, max(days) FILTER (WHERE ended) AS max_days, avg(days) FILTER (WHERE NOT ended) AS avg_open_days FROM d GROUP BY 1"""

POLICY_LAPSE_RISK_SQL = f"""WITH {STAR},
a AS (SELECT p.policy_id, any_value(p.policy_type) AS policy_type, any_value(p.premium_amount) AS premium_amount, any_value(p.end_date) AS end_date, count(s.claim_id) AS n,
        CAST(coalesce(sum(s.claim_amount), 0) AS DECIMAL(22,2)) AS amount, count(*) FILTER (WHERE s.fraud_score >= 70) AS high, avg(s.fraud_score) AS mean, max(s.fraud_score) AS top
      FROM dim_policy p LEFT JOIN features s ON s.policy_id = p.policy_id AND s.claim_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
      WHERE p.status = 'Active' GROUP BY 1)
SELECT policy_id, policy_type, premium_amount, date_diff('day', DATE '2025-12-31', end_date) AS days_to_end, n AS claims_12m, amount AS claimed_12m, high AS high_risk_claims,
  mean AS avg_fraud_score, top AS max_fraud_score, CASE WHEN premium_amount <> 0 THEN CAST(amount AS DOUBLE) / CAST(premium_amount AS DOUBLE) END AS claims_to_premium FROM a"""

STREAM_PROVIDER_CLAIMS_SQL = """WITH e AS (SELECT claim_id, medical_provider, TRY_CAST(trim(ingestion_timestamp) AS TIMESTAMP) AS t FROM claim_events
      WHERE claim_id IS NOT NULL AND medical_provider <> ''),
w AS (SELECT claim_id, medical_provider, date_trunc('day', t)::TIMESTAMP - to_days(CAST(k AS INTEGER)) AS s FROM e, range(7) r(k))
SELECT s AS window_start, s + INTERVAL 7 DAY AS window_end, medical_provider, count(DISTINCT claim_id) AS claims FROM w GROUP BY s, medical_provider"""
