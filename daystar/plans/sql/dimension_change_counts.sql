-- Codes that each daily snapshot opens or rewords, every snapshot worked out in full.
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), pd_source AS (
  SELECT d, a.pd_cd AS code, a.pd_desc AS descr
  FROM days JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= d
  WHERE a.pd_cd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d, a.pd_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) = 1
), pd_steps AS (
  SELECT 'pd' AS dim, d, row_number() OVER w = 1 AS opened,
         row_number() OVER w > 1 AND descr IS DISTINCT FROM lag(descr) OVER w AS changed
  FROM pd_source WINDOW w AS (PARTITION BY code ORDER BY d)
), ky_source AS (
  SELECT d, a.ky_cd AS code, a.ofns_desc AS descr
  FROM days JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= d
  WHERE a.ky_cd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d, a.ky_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) = 1
), ky_steps AS (
  SELECT 'ky' AS dim, d, row_number() OVER w = 1 AS opened,
         row_number() OVER w > 1 AND descr IS DISTINCT FROM lag(descr) OVER w AS changed
  FROM ky_source WINDOW w AS (PARTITION BY code ORDER BY d)
), steps AS (
  SELECT * FROM pd_steps UNION ALL SELECT * FROM ky_steps
)
SELECT dims.dim, days.d AS partition_date, count(*) FILTER (opened) AS opened_codes,
       count(*) FILTER (changed) AS changed_codes
FROM days CROSS JOIN (VALUES ('pd'), ('ky')) dims(dim)
LEFT JOIN steps ON steps.d = days.d AND steps.dim = dims.dim
GROUP BY dims.dim, days.d
