-- Reference result of the export_history_csv job, in DuckDB SQL over the input tables.
SELECT NULLIF(unique_key, '') AS unique_key, NULLIF(created_date, '') AS created_date, NULLIF(closed_date, '') AS closed_date, NULLIF(agency, '') AS agency, NULLIF(agency_name, '') AS agency_name, NULLIF(complaint_type, '') AS complaint_type, NULLIF(descriptor, '') AS descriptor, NULLIF(resolution_description, '') AS resolution_description, NULLIF(borough, '') AS borough, NULLIF(city, '') AS city, NULLIF(incident_zip, '') AS incident_zip, NULLIF(latitude, '') AS latitude, NULLIF(longitude, '') AS longitude, NULLIF(incident_address, '') AS incident_address, NULLIF(location_type, '') AS location_type, NULLIF(status, '') AS status, NULLIF(resolution_action_updated_date, '') AS resolution_action_updated_date, NULLIF(community_board, '') AS community_board, NULLIF(bbl, '') AS bbl, NULLIF(open_data_channel_type, '') AS open_data_channel_type FROM service_requests
