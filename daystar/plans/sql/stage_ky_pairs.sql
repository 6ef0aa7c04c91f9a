-- Distinct (ky_cd, ofns_desc) pairs of rows with a code.
SELECT DISTINCT ky_cd AS ky_id, ofns_desc AS ky_desc FROM arrest_feed WHERE ky_cd IS NOT NULL
