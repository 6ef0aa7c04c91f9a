-- Each pd code with the description of its latest landed row.
SELECT pd_id, pd_desc FROM (
  SELECT pd_cd AS pd_id, pd_desc,
         row_number() OVER (PARTITION BY pd_cd ORDER BY fetched_at DESC, arrest_key DESC) AS rn
  FROM arrest_feed WHERE pd_cd IS NOT NULL) WHERE rn = 1
