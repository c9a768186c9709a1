-- Reference result of the validate_requests job, in DuckDB SQL over the input tables.
WITH r AS (SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS _cr, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _cl FROM service_requests)
SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, reason FROM (
  SELECT *, CASE
    WHEN coalesce(unique_key = 'unique_key' AND created_date = 'created_date' AND closed_date = 'closed_date' AND agency = 'agency' AND agency_name = 'agency_name' AND complaint_type = 'complaint_type' AND descriptor = 'descriptor' AND resolution_description = 'resolution_description' AND borough = 'borough' AND city = 'city' AND incident_zip = 'incident_zip' AND latitude = 'latitude' AND longitude = 'longitude' AND incident_address = 'incident_address' AND location_type = 'location_type' AND status = 'status' AND resolution_action_updated_date = 'resolution_action_updated_date' AND community_board = 'community_board' AND bbl = 'bbl' AND open_data_channel_type = 'open_data_channel_type', false) THEN 'header_row'
    WHEN (unique_key IS NULL OR unique_key = '') THEN 'blank_key'
    WHEN (CASE WHEN regexp_full_match(trim(unique_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_key, ' ') AS BIGINT) END) IS NULL THEN 'bad_key'
    WHEN _cr IS NULL THEN 'bad_created'
    WHEN NOT (closed_date IS NULL OR closed_date = '') AND _cl IS NULL THEN 'bad_closed'
    WHEN _cl IS NOT NULL AND _cl < _cr THEN 'closed_before_created'
    WHEN NOT ((incident_zip IS NULL OR incident_zip = '') OR regexp_full_match(incident_zip, '[0-9]{5}')) THEN 'bad_zip'
  END AS reason FROM r
) WHERE reason IS NOT NULL
