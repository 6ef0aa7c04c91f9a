-- Each ky code with the description of its latest landed row.
SELECT ky_id, ky_desc FROM (
  SELECT ky_cd AS ky_id, ofns_desc AS ky_desc,
         row_number() OVER (PARTITION BY ky_cd ORDER BY fetched_at DESC, arrest_key DESC) AS rn
  FROM arrest_feed WHERE ky_cd IS NOT NULL) WHERE rn = 1
