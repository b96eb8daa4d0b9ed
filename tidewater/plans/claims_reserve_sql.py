"""Reference SQL (DuckDB dialect) for the claims reserve."""

from tidewater.plans.insurance_sql import STAR

CLAIMS_RESERVE_SQL = f"""WITH {STAR},
c AS (SELECT year(f.claim_date) * 12 + month(f.claim_date) - 1 AS i, f.processing_date AS p, coalesce(f.approved_amount, 0) AS a,
        greatest(year(f.processing_date) * 12 + month(f.processing_date) - 1 - i, 0) AS age
      FROM fact_wide f JOIN dim_date d ON d.date_key = f.claim_date_key WHERE f.claim_date <= DATE '2025-12-31'),
last AS (SELECT 2025 * 12 + 11 AS z, min(i) AS first FROM c),
cells AS (SELECT m.i, k.k, (SELECT coalesce(sum(a), 0) FROM c WHERE c.i = m.i AND c.age <= k.k AND c.p <= DATE '2025-12-31') AS total
      FROM last, range(first, z + 1) m(i), range(0, z - m.i + 1) k(k)),
f AS (SELECT a.k, CASE WHEN sum(a.total) = 0 THEN 1 ELSE CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) END AS growth
      FROM cells a JOIN cells b ON a.i = b.i AND b.k = a.k + 1 GROUP BY a.k),
e AS (SELECT i, CAST(total AS DECIMAL(22,2)) AS approved, total * coalesce((SELECT product(growth) FROM f WHERE f.k >= cells.k), 1) AS expected
      FROM cells, last WHERE k = z - i)
SELECT make_date(i // 12, i % 12 + 1, 1) AS claim_month, approved, CAST(expected AS DOUBLE) AS expected, CAST(expected - approved AS DOUBLE) AS reserve FROM e"""
