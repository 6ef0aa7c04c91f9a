-- All 31 declared checks with failure counts and status.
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
ev AS (
  SELECT *, CASE WHEN (regexp_full_match(arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         AND try_cast(substr(arrest_date, 1, 10) AS DATE) IS NOT NULL
         AND (length(arrest_date) = 10 OR try_strptime(substr(arrest_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)) THEN CAST(substr(arrest_date, 1, 10) AS DATE) END AS ev_day FROM arrest_feed
),
fact AS (
  SELECT e.arrest_key, e.arrest_date, p.sk AS pd_sk, k.sk AS ky_sk, e.pd_cd AS pd_id, e.ky_cd AS ky_id,
         e.law_code, e.law_cat_cd, e.arrest_boro, e.arrest_precinct, e.jurisdiction_code, e.age_group, e.perp_sex, e.perp_race, e.x_coord_cd, e.y_coord_cd, e.latitude, e.longitude, e.geocoded_column, e.ev_day AS partition_date
  FROM ev e
  LEFT JOIN pd_dim p ON p.code = e.pd_cd AND p.valid_from <= e.ev_day + INTERVAL 1 DAY AND (p.valid_to IS NULL OR e.ev_day + INTERVAL 1 DAY < p.valid_to)
  LEFT JOIN ky_dim k ON k.code = e.ky_cd AND k.valid_from <= e.ev_day + INTERVAL 1 DAY AND (k.valid_to IS NULL OR e.ev_day + INTERVAL 1 DAY < k.valid_to)
  WHERE e.ev_day IS NOT NULL
),
spd AS (SELECT DISTINCT pd_cd AS v, pd_desc AS d FROM arrest_feed WHERE pd_cd IS NOT NULL),
sky AS (SELECT DISTINCT ky_cd AS v, ofns_desc AS d FROM arrest_feed WHERE ky_cd IS NOT NULL),
r AS (
SELECT 'staged_arrests' AS model, 'arrest_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE arrest_key IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM arrest_feed
UNION ALL SELECT 'staged_arrests' AS model, 'arrest_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE arrest_date IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM arrest_feed
UNION ALL SELECT 'staged_arrests' AS model, 'pd_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE pd_cd IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM arrest_feed
UNION ALL SELECT 'staged_arrests' AS model, 'ky_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ky_cd IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM arrest_feed
UNION ALL SELECT 'staged_pd' AS model, 'pd_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM spd
UNION ALL SELECT 'staged_pd' AS model, 'pd_desc' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM spd
UNION ALL SELECT 'staged_ky' AS model, 'ky_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM sky
UNION ALL SELECT 'staged_ky' AS model, 'ky_desc' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM sky
UNION ALL SELECT 'dim_pd' AS model, 'pd_sk' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE sk IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM pd_dim
UNION ALL SELECT 'dim_pd' AS model, 'pd_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM pd_dim
UNION ALL SELECT 'dim_pd' AS model, 'pd_desc' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE descr IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM pd_dim
UNION ALL SELECT 'dim_ky' AS model, 'ky_sk' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE sk IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM ky_dim
UNION ALL SELECT 'dim_ky' AS model, 'ky_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM ky_dim
UNION ALL SELECT 'dim_ky' AS model, 'ky_desc' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE descr IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM ky_dim
UNION ALL SELECT 'arrest_fact' AS model, 'arrest_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE arrest_key IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM fact
UNION ALL SELECT 'arrest_fact' AS model, 'arrest_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE arrest_date IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM fact
UNION ALL SELECT 'arrest_fact' AS model, 'pd_sk' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE pd_sk IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM fact
UNION ALL SELECT 'arrest_fact' AS model, 'ky_sk' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ky_sk IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM fact
UNION ALL SELECT 'arrest_fact' AS model, 'partition_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE partition_date IS NULL) AS BIGINT) AS failures, 'fail' AS sev FROM fact
UNION ALL SELECT 'arrest_fact' AS model, 'pd_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE pd_id IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM fact
UNION ALL SELECT 'arrest_fact' AS model, 'ky_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ky_id IS NULL) AS BIGINT) AS failures, 'warn' AS sev FROM fact
UNION ALL SELECT 'staged_pd', 'pd_id', 'unique', CAST((SELECT count(*) FROM (SELECT v FROM spd WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1)) AS BIGINT), 'warn'
UNION ALL SELECT 'staged_ky', 'ky_id', 'unique', CAST((SELECT count(*) FROM (SELECT v FROM sky WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1)) AS BIGINT), 'warn'
UNION ALL SELECT 'dim_pd', 'pd_sk', 'unique', CAST((SELECT count(*) FROM (SELECT sk FROM pd_dim WHERE sk IS NOT NULL GROUP BY sk HAVING count(*) > 1)) AS BIGINT), 'fail'
UNION ALL SELECT 'dim_pd', 'pd_id', 'unique', CAST((SELECT count(*) FROM (SELECT code FROM pd_dim WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)) AS BIGINT), 'warn'
UNION ALL SELECT 'dim_ky', 'ky_sk', 'unique', CAST((SELECT count(*) FROM (SELECT sk FROM ky_dim WHERE sk IS NOT NULL GROUP BY sk HAVING count(*) > 1)) AS BIGINT), 'fail'
UNION ALL SELECT 'dim_ky', 'ky_id', 'unique', CAST((SELECT count(*) FROM (SELECT code FROM ky_dim WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)) AS BIGINT), 'warn'
UNION ALL SELECT 'dim_pd_current', 'pd_id', 'unique', CAST((SELECT count(*) FROM (SELECT code FROM (SELECT * FROM pd_dim WHERE is_current = 1) WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)) AS BIGINT), 'fail'
UNION ALL SELECT 'dim_ky_current', 'ky_id', 'unique', CAST((SELECT count(*) FROM (SELECT code FROM (SELECT * FROM ky_dim WHERE is_current = 1) WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)) AS BIGINT), 'fail'
UNION ALL SELECT 'arrest_fact', 'pd_sk', 'relationships', CAST(count(*) AS BIGINT), 'fail' FROM fact WHERE pd_sk IS NOT NULL AND pd_sk NOT IN (SELECT sk FROM pd_dim)
UNION ALL SELECT 'arrest_fact', 'ky_sk', 'relationships', CAST(count(*) AS BIGINT), 'fail' FROM fact WHERE ky_sk IS NOT NULL AND ky_sk NOT IN (SELECT sk FROM ky_dim)
)
SELECT model, column_name, check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE sev END AS status FROM r
