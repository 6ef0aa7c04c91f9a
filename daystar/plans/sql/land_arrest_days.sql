-- Objects of the counting arrest pages of every day whose pages are all readable.
WITH counting AS (
  SELECT * FROM feed_payloads p WHERE feed = 'arrests' AND http_status = 200 AND payload_id = (
    SELECT arg_max(q.payload_id, (q.requested_at, q.payload_id)) FROM feed_payloads q
    WHERE q.http_status = 200 AND q.feed = p.feed AND q.partition_key = p.partition_key AND q.page_offset = p.page_offset)
), judged AS (
  SELECT *, body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'ARRAY'
       AND json_array_length(body::JSON) = len(list_filter(CAST(json_extract(body::JSON, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) END, false) AS readable
  FROM counting
), good_days AS (
  SELECT partition_key FROM judged GROUP BY partition_key HAVING bool_and(readable)
), objs AS (
  SELECT partition_key, requested_at, unnest(CAST(json_extract(body::JSON, '$[*]') AS JSON[])) AS o
  FROM judged WHERE body IS NOT NULL AND partition_key IN (SELECT partition_key FROM good_days)
), batch AS (
  SELECT o->>'arrest_key' AS arrest_key, o->>'arrest_date' AS arrest_date, o->>'pd_cd' AS pd_cd, o->>'pd_desc' AS pd_desc, o->>'ky_cd' AS ky_cd, o->>'ofns_desc' AS ofns_desc, o->>'law_code' AS law_code, o->>'law_cat_cd' AS law_cat_cd, o->>'arrest_boro' AS arrest_boro, o->>'arrest_precinct' AS arrest_precinct, o->>'jurisdiction_code' AS jurisdiction_code, o->>'age_group' AS age_group, o->>'perp_sex' AS perp_sex, o->>'perp_race' AS perp_race, o->>'x_coord_cd' AS x_coord_cd, o->>'y_coord_cd' AS y_coord_cd, o->>'latitude' AS latitude, o->>'longitude' AS longitude,
         CAST(json_transform(o->'geocoded_column', '{"type": "VARCHAR", "coordinates": ["DOUBLE"]}')
              AS STRUCT(type VARCHAR, coordinates DOUBLE[])) AS geocoded_column,
         CAST(partition_key AS DATE) AS partition_date, requested_at AS fetched_at
  FROM objs
)
SELECT arrest_key, arrest_date, pd_cd, pd_desc, ky_cd, ofns_desc, law_code, law_cat_cd, arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race, x_coord_cd, y_coord_cd, latitude, longitude, geocoded_column, partition_date FROM batch
