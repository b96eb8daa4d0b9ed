"""Reference SQL (DuckDB dialect) for the intake receipts."""

INTAKE_EVENTS_SQL = r"""WITH
p0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vbody FROM intake_requests),
p AS (SELECT request_id, endpoint, received_at, CASE WHEN json_type(vbody) = 'OBJECT' THEN vbody END AS body,
        coalesce(json_type(vbody) = 'OBJECT', false) AS is_obj FROM p0),
s AS (SELECT *,
  CASE
    WHEN endpoint NOT IN ('ingest-policy', 'ingest-claim') THEN 404
    WHEN NOT is_obj THEN 500
    WHEN endpoint = 'ingest-policy' AND (
      json_type(body, '$.event_type') IS NULL OR json_type(body, '$.event_type') = 'NULL'
      OR CAST(json_extract(body, '$.event_type') AS VARCHAR) IN ('""', 'false', '[]', '{}')
      OR (json_type(body, '$.event_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.event_type') AS DOUBLE) = 0)) THEN 400
    WHEN endpoint = 'ingest-claim' AND (json_type(body, '$.claim_id') IS NULL OR json_type(body, '$.policy_id') IS NULL
      OR json_type(body, '$.claim_amount') IS NULL OR json_type(body, '$.claim_date') IS NULL) THEN 400
    ELSE 202 END AS status_code
  FROM p),
h AS (SELECT *, md5(coalesce(json_extract_string(body, '$.policy_id'), 'None') || coalesce(json_extract_string(body, '$.claim_id'), 'None')
                    || coalesce(json_extract_string(body, '$.timestamp'), 'None')) AS hash,
        CASE WHEN endpoint = 'ingest-claim' THEN 'claims' ELSE json_extract_string(body, '$.event_type') END AS rt FROM s)
SELECT request_id, endpoint, CAST(status_code AS INTEGER) AS status_code,
  CASE WHEN status_code = 202 THEN rt END AS route, CASE WHEN status_code = 202 THEN hash END AS event_hash,
  received_at AS ingestion_timestamp,
  CASE WHEN status_code = 202 THEN 'raw/' || rt || '/' || strftime(received_at, '%Y/%m/%d/%H') || '/' || strftime(received_at, '%Y%m%d_%H%M%S')
    || '__' || substr(hash, 1, 8) || '.json' END AS landing_path
FROM h"""
