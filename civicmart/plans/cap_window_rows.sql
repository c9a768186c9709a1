-- Reference result of the cap_window_rows job, in DuckDB SQL over the input tables.
SELECT CAST(rank AS INTEGER) AS rank, unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM (
  SELECT *, row_number() OVER (ORDER BY (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) NULLS FIRST, unique_key NULLS FIRST, created_date NULLS FIRST, closed_date NULLS FIRST, agency NULLS FIRST, agency_name NULLS FIRST, complaint_type NULLS FIRST, descriptor NULLS FIRST, resolution_description NULLS FIRST, borough NULLS FIRST, city NULLS FIRST, incident_zip NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, incident_address NULLS FIRST, location_type NULLS FIRST, status NULLS FIRST, resolution_action_updated_date NULLS FIRST, community_board NULLS FIRST, bbl NULLS FIRST, open_data_channel_type NULLS FIRST) AS rank
  FROM service_requests
  WHERE (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) >= TIMESTAMP '2021-01-01 00:00:00' AND (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) <= TIMESTAMP '2021-12-31 23:59:59'
) WHERE rank <= 10000
