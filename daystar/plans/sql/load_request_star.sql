-- Both histories by materialised daily snapshots, then one fact row per request keyed by its newest fetch.
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), codes AS (
  SELECT 'agency' AS dim, agency AS code, agency_name AS label, fetched_at, unique_key, CAST(partition_date AS DATE) AS landed FROM request_feed
  UNION ALL
  SELECT 'place', bbl, incident_address, fetched_at, unique_key, CAST(partition_date AS DATE) FROM request_feed
), source AS (
  SELECT dim, d, code, label FROM days JOIN codes ON landed <= d WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dim, d, code ORDER BY fetched_at DESC, unique_key DESC) = 1
), starts AS (
  SELECT dim, code, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from FROM source
  WINDOW w AS (PARTITION BY dim, code ORDER BY d)
  QUALIFY row_number() OVER w = 1 OR label IS DISTINCT FROM lag(label) OVER w
), versions AS (
  SELECT dim, code, valid_from, lead(valid_from) OVER (PARTITION BY dim, code ORDER BY valid_from) AS valid_to,
         md5(code || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS sk
  FROM starts
), newest AS (
  SELECT *, CAST(partition_date AS DATE) + INTERVAL 1 DAY AS loaded FROM request_feed
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) = 1
)
SELECT unique_key, created_date, closed_date, agency, a.sk AS agency_sk, bbl, p.sk AS place_sk, complaint_type, descriptor,
       status, borough, incident_zip, latitude, longitude, CAST(partition_date AS DATE) AS partition_date
FROM newest n
LEFT JOIN versions a ON a.dim = 'agency' AND a.code = agency AND a.valid_from <= loaded AND (a.valid_to IS NULL OR loaded < a.valid_to)
LEFT JOIN versions p ON p.dim = 'place' AND p.code = bbl AND p.valid_from <= loaded AND (p.valid_to IS NULL OR loaded < p.valid_to)
