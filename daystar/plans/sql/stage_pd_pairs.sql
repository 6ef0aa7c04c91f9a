-- Distinct (pd_cd, pd_desc) pairs of rows with a code.
SELECT DISTINCT pd_cd AS pd_id, pd_desc FROM arrest_feed WHERE pd_cd IS NOT NULL
