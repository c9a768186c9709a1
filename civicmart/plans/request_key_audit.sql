-- Reference result of the request_key_audit job, in DuckDB SQL over the input tables.
WITH e AS (SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, count(*) AS n FROM service_requests GROUP BY ALL),
k AS (SELECT unique_key, sum(n) AS rows, count(*) AS versions, count(*) FILTER (WHERE (closed_date IS NULL OR closed_date = '')) AS open_versions FROM e GROUP BY unique_key)
SELECT unique_key, CAST(rows AS BIGINT) AS rows, versions, open_versions, (CASE WHEN regexp_full_match(trim(unique_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_key, ' ') AS BIGINT) END) IS NOT NULL AS reads_as_integer
FROM k WHERE (unique_key IS NULL OR unique_key = '') OR (CASE WHEN regexp_full_match(trim(unique_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_key, ' ') AS BIGINT) END) IS NULL OR rows > 1
