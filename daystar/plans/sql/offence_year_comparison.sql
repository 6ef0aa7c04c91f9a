-- Arrests per category and month beside the same month a year before.
WITH records AS (
  SELECT ky_cd, arrest_date FROM arrest_archive WHERE year(CAST(partition_date AS DATE)) < 2025
  UNION ALL
  SELECT ky_cd, arrest_date FROM (
    SELECT * FROM arrest_feed WHERE year(CAST(partition_date AS DATE)) = 2025
    QUALIFY row_number() OVER (PARTITION BY arrest_key ORDER BY fetched_at DESC) = 1)
), days AS (
  SELECT ky_cd AS ky_id, TRY_CAST(substr(arrest_date, 1, 10) AS DATE) AS d FROM records
), monthly AS (
  SELECT ky_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS arrests
  FROM days WHERE d IS NOT NULL GROUP BY ALL
), names AS (
  SELECT ky_cd, ofns_desc FROM arrest_feed
  WHERE ky_cd IS NOT NULL AND CAST(partition_date AS DATE) <= DATE '2025-07-30'
  QUALIFY row_number() OVER (PARTITION BY ky_cd ORDER BY fetched_at DESC, arrest_key DESC) = 1
)
SELECT m.ky_id, m.month, n.ofns_desc AS ky_desc, m.arrests, coalesce(b.arrests, 0) AS arrests_year_before,
       m.arrests / b.arrests AS ratio
FROM monthly m
LEFT JOIN monthly b ON b.ky_id IS NOT DISTINCT FROM m.ky_id AND b.month = m.month - INTERVAL 1 YEAR
LEFT JOIN names n ON n.ky_cd = m.ky_id
