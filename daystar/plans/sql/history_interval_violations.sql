-- Versions breaking the history laws, by pairwise comparison.
WITH pd_days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), pd_src AS (
  SELECT dd.d, a.pd_cd AS code, a.pd_desc AS descr,
         row_number() OVER (PARTITION BY dd.d, a.pd_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) AS rn
  FROM pd_days dd JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= dd.d
  WHERE a.pd_cd IS NOT NULL 
), pd_state AS (
  SELECT d, code, descr,
         lag(descr) OVER (PARTITION BY code ORDER BY d) AS prev,
         row_number() OVER (PARTITION BY code ORDER BY d) AS n
  FROM pd_src WHERE rn = 1
), pd_starts AS (
  SELECT code, descr, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from
  FROM pd_state WHERE n = 1 OR prev IS DISTINCT FROM descr
), pd_hist AS (
  SELECT code, descr, valid_from,
         lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to
  FROM pd_starts
), pd_dim AS (
  SELECT md5(code || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS sk, code, descr,
         valid_from, valid_to, CAST(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current
  FROM pd_hist
),
ky_days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), ky_src AS (
  SELECT dd.d, a.ky_cd AS code, a.ofns_desc AS descr,
         row_number() OVER (PARTITION BY dd.d, a.ky_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) AS rn
  FROM ky_days dd JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= dd.d
  WHERE a.ky_cd IS NOT NULL 
), ky_state AS (
  SELECT d, code, descr,
         lag(descr) OVER (PARTITION BY code ORDER BY d) AS prev,
         row_number() OVER (PARTITION BY code ORDER BY d) AS n
  FROM ky_src WHERE rn = 1
), ky_starts AS (
  SELECT code, descr, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from
  FROM ky_state WHERE n = 1 OR prev IS DISTINCT FROM descr
), ky_hist AS (
  SELECT code, descr, valid_from,
         lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to
  FROM ky_starts
), ky_dim AS (
  SELECT md5(code || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS sk, code, descr,
         valid_from, valid_to, CAST(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current
  FROM ky_hist
),
h AS (SELECT 'pd' AS dim, code AS id, valid_from, valid_to FROM pd_hist UNION ALL SELECT 'ky', code, valid_from, valid_to FROM ky_hist),
e AS (SELECT *, coalesce(valid_to, TIMESTAMP '9999-12-31') AS end_ts, row_number() OVER () AS rid FROM h)
SELECT dim, id, valid_from, 'empty' AS problem FROM e WHERE end_ts <= valid_from
UNION ALL
SELECT DISTINCT a.dim, a.id, a.valid_from, 'overlap' FROM e a JOIN e b
  ON a.dim = b.dim AND a.id = b.id AND a.rid <> b.rid AND a.end_ts > a.valid_from AND b.end_ts > b.valid_from
 AND a.valid_from < b.end_ts AND b.valid_from < a.end_ts
UNION ALL
SELECT dim, id, valid_from, 'many_open' FROM e
  WHERE valid_to IS NULL AND (dim, id) IN (SELECT dim, id FROM e WHERE valid_to IS NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT dim, id, max(valid_from), 'none_open' FROM e GROUP BY dim, id HAVING count(valid_to) = count(*)
