-- Reference result of the build_dim_incident job, in DuckDB SQL over the input tables.
WITH k AS (SELECT (CASE WHEN regexp_full_match(trim(unique_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_key, ' ') AS BIGINT) END) AS incident_id, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude FROM service_requests),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY _closed DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn FROM k WHERE incident_id IS NOT NULL) WHERE rn = 1)
SELECT incident_id, substr(complaint_type, 1, 200) AS complaint_type, substr(descriptor, 1, 200) AS descriptor, substr(resolution_description, 1, 200) AS description, substr(borough, 1, 200) AS borough, substr(city, 1, 200) AS district, substr(incident_zip, 1, 200) AS zip_code, substr(latitude, 1, 200) AS latitude, substr(longitude, 1, 200) AS longitude FROM b
