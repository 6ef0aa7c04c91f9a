-- Archive rows in the current feed's columns.
SELECT arrest_key, arrest_date, pd_cd, pd_desc, ky_cd, ofns_desc, law_code, law_cat_cd, arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race, x_coord_cd, y_coord_cd, latitude, longitude, CAST(NULL AS STRUCT(type VARCHAR, coordinates DOUBLE[])) AS geocoded_column, partition_date, fetched_at
FROM arrest_archive
