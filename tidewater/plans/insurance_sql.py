"""Reference SQL (DuckDB dialect) stating what the insurance queries return.

Written independently of the DataFrame code, as a test of it: rule 2 is a
correlated count rather than a window over daily counts, and deduplication
uses ranking windows rather than aggregates. Tables are the raw inputs,
registered as views under their own names; times are UTC.
"""

from __future__ import annotations

AS_OF_TS = "TIMESTAMP '2025-12-31 00:00:00'"
AS_OF_DATE = "DATE '2025-12-31'"


def _dec(c: str, p: int = 12, s: int = 2) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"
    )


def _int(c: str) -> str:
    t = f"trim({c})"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"


def _date(c: str) -> str:
    t = f"trim({c})"
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({t} AS DATE) END"


def _ts(c: str) -> str:
    t = f"trim({c})"
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS TIMESTAMP) END"


def _ascii_ci(word: str) -> str:
    return "".join(f"[{ch.lower()}{ch.upper()}]" if ch.isalpha() else ch for ch in word)


KEYWORD_REGEX = "(" + "|".join(_ascii_ci(w) for w in ("accidental", "intentional", "third party", "gang related")) + ")"

TYPED_POLICIES = f"""
typed_policies AS (
  SELECT policy_id, customer_id, policy_number, policy_type,
         {_dec('coverage_amount')} AS coverage_amount, {_dec('premium_amount')} AS premium_amount,
         {_date('start_date')} AS start_date, {_date('end_date')} AS end_date, policy_status,
         customer.name AS customer_name, {_int('customer.age')} AS customer_age,
         customer.location AS customer_location, {_int('customer.claim_history_count')} AS prior_claims_count,
         {_ts('ingestion_timestamp')} AS ingestion_timestamp, event_hash,
         {AS_OF_TS} AS silver_processed_timestamp, 'POLICIES' AS data_entity
  FROM policy_events WHERE event_type IN ('policy_created', 'policy_updated'))"""

TYPED_CLAIMS = f"""
typed_claims AS (
  SELECT claim_id, policy_id, customer_id, {_dec('claim_amount')} AS claim_amount, {_date('claim_date')} AS claim_date,
         claim_type, claim_status, claim_description, injury_type AS injury_code, medical_provider,
         police_report_number, {_int('witness_count')} AS witness_count,
         {_dec('estimated_repair_cost')} AS estimated_repair_cost, {_ts('ingestion_timestamp')} AS ingestion_timestamp,
         event_hash, {AS_OF_TS} AS silver_processed_timestamp, 'CLAIMS' AS data_entity
  FROM claim_events)"""

SILVER = f"""{TYPED_POLICIES},
{TYPED_CLAIMS},
silver_policies AS (
  SELECT * FROM typed_policies WHERE policy_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_id, event_hash ORDER BY ingestion_timestamp DESC NULLS LAST) = 1),
silver_claims AS (
  SELECT * FROM typed_claims WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id, event_hash ORDER BY ingestion_timestamp DESC NULLS LAST) = 1),
current_policies AS (
  SELECT * FROM silver_policies
  QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY ingestion_timestamp DESC NULLS LAST, event_hash DESC) = 1),
current_claims AS (
  SELECT * FROM silver_claims
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_timestamp DESC NULLS LAST, event_hash DESC) = 1)"""

FEATURES = f"""{SILVER},
windowed AS (
  SELECT c.*, CASE WHEN c.policy_id IS NOT NULL AND c.claim_date IS NOT NULL THEN
           (SELECT count(*) FROM current_claims c2 WHERE c2.policy_id = c.policy_id
              AND c2.claim_date BETWEEN c.claim_date - 90 AND c.claim_date) END AS claims_in_90days
  FROM current_claims c),
enriched AS (
  SELECT w.*, p.policy_type, p.coverage_amount, p.premium_amount, p.customer_age, p.prior_claims_count
  FROM windowed w LEFT JOIN current_policies p ON w.policy_id = p.policy_id),
flags AS (
  SELECT *,
    CASE WHEN claim_amount > coverage_amount THEN 1 ELSE 0 END AS rule1_fraud_flag,
    CASE WHEN claims_in_90days > 3 THEN 1 ELSE 0 END AS rule2_fraud_flag,
    CASE WHEN customer_age < 25 AND claim_amount > coverage_amount * 0.8 THEN 1 ELSE 0 END AS rule3_fraud_flag,
    CASE WHEN claim_type = 'Auto' AND claim_amount > 50000 AND police_report_number IS NULL THEN 1 ELSE 0 END AS rule4_fraud_flag,
    CASE WHEN regexp_matches(claim_description, '{KEYWORD_REGEX}') THEN 1 ELSE 0 END AS rule5_fraud_flag
  FROM enriched),
features AS (
  SELECT *, (rule1_fraud_flag + rule2_fraud_flag + rule3_fraud_flag + rule4_fraud_flag + rule5_fraud_flag) AS total_fraud_flags,
    (30 * rule1_fraud_flag + 20 * rule2_fraud_flag + 15 * rule3_fraud_flag + 25 * rule4_fraud_flag + 10 * rule5_fraud_flag) AS fraud_score
  FROM flags),
scores AS (
  SELECT claim_id, policy_id, claim_amount, fraud_score,
    CASE WHEN fraud_score >= 70 THEN 'HIGH_RISK' WHEN fraud_score >= 40 THEN 'MEDIUM_RISK'
         WHEN fraud_score >= 10 THEN 'LOW_RISK' ELSE 'NO_RISK' END AS fraud_risk_category,
    total_fraud_flags, {AS_OF_TS} AS fraud_detection_timestamp, 'PRODUCTION' AS model_version
  FROM features)"""

STAR = f"""{FEATURES},
outcomes_now AS (
  SELECT * FROM claim_outcomes QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY recorded_at DESC) = 1),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_name,
         customer_age AS age, customer_location AS location, prior_claims_count,
         CASE WHEN prior_claims_count >= 3 THEN 'High' WHEN prior_claims_count >= 1 THEN 'Medium' ELSE 'Low' END AS risk_tier
  FROM (SELECT * FROM silver_policies WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, event_hash DESC) = 1)),
dim_policy AS (
  SELECT row_number() OVER (ORDER BY policy_id) AS policy_key, policy_id, policy_number, policy_type, coverage_amount,
         premium_amount, start_date, end_date, policy_status AS status
  FROM current_policies),
dim_claim_type AS (
  SELECT * FROM (VALUES (1, 'Auto', 'Auto Insurance Claims', 14), (2, 'Property', 'Property Damage Claims', 21),
    (3, 'Medical', 'Medical Insurance Claims', 7), (4, 'Life', 'Life Insurance Claims', 30),
    (5, 'Disability', 'Disability Claims', 45)) t(claim_type_key, claim_type, claim_type_description, average_settlement_days)),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, year(d) AS year, month(d) AS month
  FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)),
fact_wide AS (
  SELECT row_number() OVER (ORDER BY f.claim_id) AS claim_key, f.claim_id, dp.policy_key, dc.customer_key, dt.claim_type_key,
    CAST(strftime(f.claim_date, '%Y%m%d') AS INTEGER) AS claim_date_key,
    CAST(strftime(o.processing_date, '%Y%m%d') AS INTEGER) AS processing_date_key,
    f.claim_amount, o.approved_amount, o.deductible_amount, f.claim_status,
    CAST(o.processing_date - f.claim_date AS INTEGER) AS processing_days,
    f.fraud_score,
    CASE WHEN f.fraud_score >= 70 THEN 'HIGH_RISK' WHEN f.fraud_score >= 40 THEN 'MEDIUM_RISK'
         WHEN f.fraud_score >= 10 THEN 'LOW_RISK' ELSE 'NO_RISK' END AS fraud_risk_category,
    f.fraud_score >= 70 AS fraud_flag, coalesce(o.fraud_confirmed, false) AS fraud_confirmed,
    f.claim_description, f.witness_count, f.police_report_number IS NOT NULL AS police_report_filed,
    {AS_OF_TS} AS created_date,
    f.claim_date, o.processing_date, o.confirmed_at, o.investigator, o.team, o.processing_cost, f.total_fraud_flags
  FROM features f
  LEFT JOIN outcomes_now o ON f.claim_id = o.claim_id
  LEFT JOIN dim_policy dp ON f.policy_id = dp.policy_id
  LEFT JOIN dim_customer dc ON f.customer_id = dc.customer_id
  LEFT JOIN dim_claim_type dt ON f.claim_type = dt.claim_type)"""

FACT_COLUMNS = (
    "claim_key, claim_id, policy_key, customer_key, claim_type_key, claim_date_key, processing_date_key, claim_amount, "
    "approved_amount, deductible_amount, claim_status, processing_days, fraud_score, fraud_risk_category, fraud_flag, "
    "fraud_confirmed, claim_description, witness_count, police_report_filed, created_date"
)

POLICIES_SILVER_SQL = f"WITH {SILVER} SELECT * FROM silver_policies"
CLAIMS_SILVER_SQL = f"WITH {SILVER} SELECT * FROM silver_claims"

INSURANCE_QUALITY_CHECKS_SQL = f"""WITH {TYPED_POLICIES}, {TYPED_CLAIMS}
SELECT 'POLICIES' AS entity, 'null_policy_id' AS check_name, count(*) FILTER (WHERE policy_id IS NULL) AS violations, count(*) AS total FROM typed_policies
UNION ALL SELECT 'POLICIES', 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM typed_policies
UNION ALL SELECT 'POLICIES', 'non_positive_coverage', count(*) FILTER (WHERE coverage_amount <= 0), count(*) FROM typed_policies
UNION ALL SELECT 'CLAIMS', 'null_claim_id', count(*) FILTER (WHERE claim_id IS NULL), count(*) FROM typed_claims
UNION ALL SELECT 'CLAIMS', 'non_positive_amount', count(*) FILTER (WHERE claim_amount <= 0), count(*) FROM typed_claims
UNION ALL SELECT 'CLAIMS', 'future_claim_date', count(*) FILTER (WHERE claim_date > {AS_OF_DATE}), count(*) FROM typed_claims"""

CLAIM_FRAUD_SCORES_SQL = f"WITH {FEATURES} SELECT * FROM scores"

FRAUD_FEATURES_SQL = f"""WITH {FEATURES}
SELECT claim_id, policy_id, claim_amount, coverage_amount, premium_amount, customer_age, prior_claims_count, claims_in_90days,
  rule1_fraud_flag, rule2_fraud_flag, rule3_fraud_flag, rule4_fraud_flag, rule5_fraud_flag, total_fraud_flags,
  total_fraud_flags >= 3 AS is_fraud_high_risk, total_fraud_flags BETWEEN 1 AND 2 AS is_fraud_medium_risk,
  CASE WHEN coverage_amount <> 0 THEN CAST(claim_amount AS DOUBLE) / CAST(coverage_amount AS DOUBLE) END AS claim_to_coverage_ratio
FROM features"""

FLAGGED_CLAIMS_SQL = f"""WITH {FEATURES}
SELECT claim_id, claim_amount, rule1_fraud_flag, rule2_fraud_flag, rule3_fraud_flag, rule4_fraud_flag, rule5_fraud_flag,
  total_fraud_flags, total_fraud_flags >= 3 AS is_fraud_high_risk
FROM features WHERE total_fraud_flags >= 1"""

FRAUD_SCORE_SUMMARY_SQL = f"""WITH {FEATURES}
SELECT fraud_risk_category, count(*) AS claim_count, avg(fraud_score) AS avg_fraud_score,
  CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount
FROM scores GROUP BY fraud_risk_category"""

TOP_HIGH_RISK_CLAIMS_SQL = f"""WITH {FEATURES}
SELECT CAST(row_number() OVER (ORDER BY fraud_score DESC, claim_id) AS INTEGER) AS position, claim_id, claim_amount, fraud_score
FROM scores WHERE fraud_risk_category = 'HIGH_RISK' ORDER BY fraud_score DESC, claim_id LIMIT 20"""

DIM_CUSTOMER_SQL = f"WITH {STAR} SELECT customer_key, customer_id, customer_name, age, location, prior_claims_count, risk_tier FROM dim_customer"
DIM_POLICY_SQL = f"WITH {STAR} SELECT * FROM dim_policy"
FACT_CLAIMS_SQL = f"WITH {STAR} SELECT {FACT_COLUMNS} FROM fact_wide"

FACT_CLAIMS_DAILY_SQL = f"""WITH {STAR}
SELECT claim_date_key AS date_key, CAST(count(*) AS INTEGER) AS total_claims,
  CAST(sum(claim_amount) AS DECIMAL(15,2)) AS total_claim_amount,
  CAST(CASE WHEN count(claim_amount) > 0 THEN
    CASE WHEN sum(claim_amount) >= 0
         THEN (2 * CAST(sum(claim_amount) * 100 AS HUGEINT) + count(claim_amount)) // (2 * count(claim_amount))
         ELSE -((-2 * CAST(sum(claim_amount) * 100 AS HUGEINT) + count(claim_amount)) // (2 * count(claim_amount))) END
    END AS DECIMAL(38,0)) / 100 AS average_claim_amount,
  CAST(count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid')) AS INTEGER) AS approved_claims,
  CAST(count(*) FILTER (WHERE claim_status = 'Rejected') AS INTEGER) AS rejected_claims,
  CAST(count(*) FILTER (WHERE fraud_score >= 70) AS INTEGER) AS high_risk_fraud_claims,
  CAST(trunc(avg(processing_days)) AS INTEGER) AS average_processing_days
FROM fact_wide WHERE claim_date_key IS NOT NULL GROUP BY claim_date_key"""

CLAIMS_BY_RISK_CATEGORY_SQL = f"""WITH {STAR}
SELECT f.fraud_risk_category, f.claim_type_key, t.claim_type, count(*) AS claim_count,
  CAST(sum(f.claim_amount) AS DECIMAL(22,2)) AS total_amount, avg(f.fraud_score) AS avg_fraud_score,
  count(*) FILTER (WHERE f.fraud_confirmed) AS confirmed_fraud_count
FROM fact_wide f JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
GROUP BY f.fraud_risk_category, f.claim_type_key, t.claim_type"""

CUSTOMER_CLAIM_HISTORY_SQL = f"""WITH {STAR}
SELECT c.customer_key, c.customer_id, c.customer_name, count(f.claim_key) AS total_claims,
  CAST(sum(f.claim_amount) AS DECIMAL(22,2)) AS total_claim_amount, count(*) FILTER (WHERE f.fraud_confirmed) AS fraud_count,
  avg(f.fraud_score) AS avg_fraud_score
FROM dim_customer c LEFT JOIN fact_wide f ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.customer_id, c.customer_name"""

MONTHLY_CLAIMS_TREND_SQL = f"""WITH {STAR}
SELECT d.year AS year, d.month AS month, count(*) AS claim_count, CAST(sum(f.claim_amount) AS DECIMAL(22,2)) AS total_amount,
  avg(f.fraud_score) AS avg_fraud_score
FROM fact_wide f JOIN dim_date d ON f.claim_date_key = d.date_key GROUP BY d.year, d.month"""

ELEVATED_RISK_SUMMARY_SQL = f"""WITH {STAR}
SELECT fraud_risk_category, count(*) AS claim_count, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount,
  avg(fraud_score) AS avg_score, min(fraud_score) AS min_score, max(fraud_score) AS max_score
FROM fact_wide WHERE fraud_risk_category IN ('HIGH_RISK', 'MEDIUM_RISK') GROUP BY fraud_risk_category"""

INVESTIGATION_QUEUE_SQL = f"""WITH {STAR}
SELECT CAST(row_number() OVER (ORDER BY f.fraud_score DESC, f.claim_amount DESC NULLS LAST, f.claim_id) AS INTEGER) AS position,
  f.claim_id, c.customer_name, p.policy_type, f.claim_amount, f.fraud_score, f.claim_status,
  CAST({AS_OF_DATE} - d.full_date AS INTEGER) AS days_since_claim
FROM fact_wide f JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_policy p ON f.policy_key = p.policy_key
JOIN dim_date d ON f.claim_date_key = d.date_key
WHERE f.fraud_score >= 70 AND f.claim_status IN ('Filed', 'Under Review')
ORDER BY f.fraud_score DESC, f.claim_amount DESC NULLS LAST, f.claim_id LIMIT 100"""

PROCESSING_EFFICIENCY_SQL = f"""WITH {STAR}
SELECT p.policy_type, count(*) AS claim_count, avg(f.processing_days) AS avg_processing_days,
  min(f.processing_days) AS min_processing_days, max(f.processing_days) AS max_processing_days,
  quantile_cont(f.processing_days, 0.5) AS median_processing_days
FROM fact_wide f JOIN dim_policy p ON f.policy_key = p.policy_key GROUP BY p.policy_type"""

CUSTOMER_RISK_SEGMENTS_SQL = f"""WITH {STAR}
SELECT CASE WHEN c.prior_claims_count >= 3 THEN 'High Risk' WHEN c.prior_claims_count >= 1 THEN 'Medium Risk' ELSE 'Low Risk' END AS segment,
  count(DISTINCT c.customer_key) AS customer_count, count(*) AS joined_rows, avg(f.fraud_score) AS avg_fraud_score,
  CAST(sum(f.claim_amount) AS DECIMAL(22,2)) AS total_claim_amount
FROM dim_customer c LEFT JOIN fact_wide f ON c.customer_key = f.customer_key GROUP BY 1"""

CLAIMS_MEASURES_SQL = f"""WITH {STAR}
SELECT year(claim_date) AS claim_year, month(claim_date) AS claim_month,
  count(*) FILTER (WHERE fraud_score >= 70) AS high_risk_claims,
  100.0 * count(*) FILTER (WHERE fraud_confirmed) / count(*) AS fraud_detection_rate,
  avg(processing_days) AS avg_processing_days,
  100.0 * count(*) FILTER (WHERE processing_days <= 14) / count(*) AS claims_on_time_pct
FROM fact_wide GROUP BY 1, 2"""
