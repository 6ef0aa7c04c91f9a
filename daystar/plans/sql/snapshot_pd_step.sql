-- One snapshot step at 2025-07-31 over a first snapshot taken at 2025-07-01.
WITH latest_by_june AS (
  SELECT pd_cd AS code, pd_desc AS descr FROM (
    SELECT pd_cd, pd_desc, row_number() OVER (PARTITION BY pd_cd ORDER BY fetched_at DESC, arrest_key DESC) AS rn
    FROM arrest_feed WHERE pd_cd IS NOT NULL AND CAST(partition_date AS DATE) <= DATE '2025-06-30') WHERE rn = 1
), latest_by_july AS (
  SELECT pd_cd AS code, pd_desc AS descr FROM (
    SELECT pd_cd, pd_desc, row_number() OVER (PARTITION BY pd_cd ORDER BY fetched_at DESC, arrest_key DESC) AS rn
    FROM arrest_feed WHERE pd_cd IS NOT NULL AND CAST(partition_date AS DATE) <= DATE '2025-07-30') WHERE rn = 1
)
SELECT o.code AS pd_id, o.descr AS pd_desc, TIMESTAMP '2025-07-01 00:00:00' AS valid_from,
       CASE WHEN s.code IS NOT NULL AND s.descr IS DISTINCT FROM o.descr THEN TIMESTAMP '2025-07-31 00:00:00' END AS valid_to
FROM latest_by_june o LEFT JOIN latest_by_july s ON s.code = o.code
UNION ALL
SELECT s.code, s.descr, TIMESTAMP '2025-07-31 00:00:00', CAST(NULL AS TIMESTAMP)
FROM latest_by_july s LEFT JOIN latest_by_june o ON o.code = s.code
WHERE o.code IS NULL OR s.descr IS DISTINCT FROM o.descr
