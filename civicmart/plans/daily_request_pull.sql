-- Reference result of the daily_request_pull job, in DuckDB SQL over the input tables.
WITH runs AS (SELECT unnest(generate_series(TIMESTAMP '2020-01-03', TIMESTAMP '2022-10-02', INTERVAL 1 DAY)) AS run_at)
SELECT run_at, run_at - INTERVAL 48 HOUR AS window_start, run_at - INTERVAL 24 HOUR AS window_end, unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type
FROM runs JOIN service_requests ON (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) BETWEEN run_at - INTERVAL 48 HOUR AND run_at - INTERVAL 24 HOUR
