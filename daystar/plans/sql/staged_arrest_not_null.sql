-- NULL counts of the required staged arrest columns.
SELECT 'arrest_key' AS column_name, CAST(count(*) FILTER (WHERE arrest_key IS NULL) AS BIGINT) AS failures FROM arrest_feed
UNION ALL SELECT 'arrest_date', count(*) FILTER (WHERE arrest_date IS NULL) FROM arrest_feed
UNION ALL SELECT 'pd_id', count(*) FILTER (WHERE pd_cd IS NULL) FROM arrest_feed
UNION ALL SELECT 'ky_id', count(*) FILTER (WHERE ky_cd IS NULL) FROM arrest_feed
