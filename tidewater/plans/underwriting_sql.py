"""Reference SQL (DuckDB dialect) for the reviews of the insurance business; days and months are generated one by one."""

from tidewater.plans.claims_lifecycle_sql import POLICY_HISTORY_SQL
from tidewater.plans.insurance_sql import STAR, TYPED_CLAIMS, TYPED_POLICIES

MONTHLY_LOSS_RATIO_SQL = f"""WITH {STAR},
d AS (SELECT policy_type, CAST(premium_amount AS DOUBLE) / date_diff('day', start_date, end_date) AS part,
        unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS day
      FROM dim_policy WHERE premium_amount IS NOT NULL AND end_date > start_date),
e AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, policy_type, sum(part) AS earned FROM d WHERE day <= DATE '2025-12-31' GROUP BY ALL),
c AS (SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month_start, p.policy_type, count(*) AS claims, sum(coalesce(approved_amount, 0)) AS approved
      FROM current_claims s LEFT JOIN outcomes_now o USING (claim_id) LEFT JOIN dim_policy p ON s.policy_id = p.policy_id
      WHERE claim_date <= DATE '2025-12-31' GROUP BY ALL)
SELECT coalesce(e.month_start, c.month_start) AS month_start, coalesce(e.policy_type, c.policy_type) AS policy_type, coalesce(earned, 0) AS earned_premium,
  coalesce(claims, 0) AS claims, CAST(coalesce(approved, 0) AS DECIMAL(22,2)) AS approved_amount,
  CASE WHEN earned > 0 THEN CAST(coalesce(approved, 0) AS DOUBLE) / earned END AS loss_ratio
FROM e FULL JOIN c ON e.month_start = c.month_start AND e.policy_type IS NOT DISTINCT FROM c.policy_type"""

OVERPAID_CLAIMS_SQL = f"""WITH {STAR}, history AS ({POLICY_HISTORY_SQL}),
f AS (SELECT s.claim_id, s.policy_id, s.claim_date, o.approved_amount,
        CASE WHEN s.claim_date IS NULL THEN (SELECT max(version) FROM history h WHERE h.policy_id = s.policy_id)
             ELSE coalesce((SELECT max(version) FROM history h WHERE h.policy_id = s.policy_id AND (valid_from IS NULL OR CAST(valid_from AS DATE) <= s.claim_date)),
                           (SELECT min(version) FROM history h WHERE h.policy_id = s.policy_id)) END AS version
      FROM current_claims s JOIN outcomes_now o USING (claim_id) WHERE o.approved_amount > 0),
r AS (SELECT f.*, h.coverage_amount, CASE WHEN f.version IS NULL THEN 'NO_POLICY' WHEN h.policy_status IS DISTINCT FROM 'Active' THEN 'NOT_ACTIVE'
        WHEN f.claim_date < h.start_date OR f.claim_date > h.end_date THEN 'OUTSIDE_PERIOD' ELSE 'OVER_COVERAGE' END AS reason
      FROM f LEFT JOIN history h ON h.policy_id = f.policy_id AND h.version = f.version),
c AS (SELECT *, CAST(CASE WHEN reason <> 'OVER_COVERAGE' THEN 0 WHEN coverage_amount < 0 THEN 0 ELSE coverage_amount END AS DECIMAL(12,2)) AS covered_amount FROM r)
SELECT claim_id, policy_id, version, reason, approved_amount, covered_amount, approved_amount - covered_amount AS overpaid_amount FROM c WHERE approved_amount > covered_amount"""

CLAIMS_BACKLOG_SQL = f"""WITH {TYPED_POLICIES}, {TYPED_CLAIMS},
e AS (SELECT claim_id, claim_status, coalesce(claim_amount, 0) AS amount, ingestion_timestamp AS t, event_hash FROM typed_claims WHERE claim_id IS NOT NULL AND ingestion_timestamp IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(t) FROM e)), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month),
s AS (SELECT month, claim_id, arg_max(claim_status, (t, event_hash)) AS plain, max((t, event_hash, claim_status, amount)) AS state, min(CAST(t AS DATE)) AS first_day
      FROM m JOIN e ON t < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT CAST(last_day(month) AS DATE) AS month_end, state[3] AS claim_status, count(*) AS claims, CAST(sum(state[4]) AS DECIMAL(22,2)) AS claimed_amount,
  avg(date_diff('day', first_day, last_day(month))) AS avg_age_days FROM s GROUP BY ALL"""

_SIGNALS = {f"rule{i}": f"rule{i}_fraud_flag = 1" for i in range(1, 6)} | {f"score{t}": f"fraud_score >= {t}" for t in (10, 40, 70)}
FRAUD_RULE_BACKTEST_SQL = f"""WITH {STAR},
j AS (SELECT f.*, o.fraud_confirmed AS bad FROM features f JOIN outcomes_now o USING (claim_id) WHERE o.fraud_confirmed IS NOT NULL),
s AS ({" UNION ALL ".join(f"SELECT '{name}' AS signal, count(*) FILTER ({hit}) AS flagged, count(*) FILTER ({hit} AND bad) AS frauds, count(*) AS n, count(*) FILTER (bad) AS b FROM j" for name, hit in _SIGNALS.items())})
SELECT signal, flagged, frauds, 100.0 * frauds / nullif(flagged, 0) AS precision_pct, 100.0 * frauds / nullif(b, 0) AS recall_pct, (frauds / nullif(flagged, 0)) / nullif(b / nullif(n, 0), 0) AS lift FROM s"""
