-- Reference result of the history_with_batches job, in DuckDB SQL over the input tables.
WITH pages AS (SELECT *, from_json(body, '["json"]') AS arr FROM request_batches WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
elems AS (SELECT batch_id, feed_id, window_start, window_end, fetched_at, page_no, e, CAST(i AS INTEGER) AS element_index
          FROM (SELECT *, unnest(arr) AS e, unnest(range(len(arr))) AS i FROM pages)),
objs AS (SELECT * FROM elems WHERE json_type(e) = 'OBJECT'),
recs AS (SELECT batch_id, feed_id, window_start, window_end, fetched_at, element_index, json_extract_string(e, '$."unique_key"') AS unique_key, json_extract_string(e, '$."created_date"') AS created_date, json_extract_string(e, '$."closed_date"') AS closed_date, json_extract_string(e, '$."agency"') AS agency, json_extract_string(e, '$."agency_name"') AS agency_name, json_extract_string(e, '$."complaint_type"') AS complaint_type, json_extract_string(e, '$."descriptor"') AS descriptor, json_extract_string(e, '$."resolution_description"') AS resolution_description, json_extract_string(e, '$."borough"') AS borough, json_extract_string(e, '$."city"') AS city, json_extract_string(e, '$."incident_zip"') AS incident_zip, json_extract_string(e, '$."latitude"') AS latitude, json_extract_string(e, '$."longitude"') AS longitude, json_extract_string(e, '$."incident_address"') AS incident_address, json_extract_string(e, '$."location_type"') AS location_type, json_extract_string(e, '$."status"') AS status, json_extract_string(e, '$."resolution_action_updated_date"') AS resolution_action_updated_date, json_extract_string(e, '$."community_board"') AS community_board, json_extract_string(e, '$."bbl"') AS bbl, json_extract_string(e, '$."open_data_channel_type"') AS open_data_channel_type,
         map_from_entries(list_transform(list_filter(json_keys(e), lambda k: NOT list_contains(['unique_key', 'created_date', 'closed_date', 'agency', 'agency_name', 'complaint_type', 'descriptor', 'resolution_description', 'borough', 'city', 'incident_zip', 'latitude', 'longitude', 'incident_address', 'location_type', 'status', 'resolution_action_updated_date', 'community_board', 'bbl', 'open_data_channel_type'], k)),
         lambda k: struct_pack(key := k, value := CAST(json_extract(e, '$."' || k || '"') AS VARCHAR)))) AS extra FROM objs),
latest AS (SELECT feed_id, window_start, max(fetched_at) AS fetched_at FROM request_batches GROUP BY 1, 2)
SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, 'history' AS source, CAST(NULL AS BIGINT) AS batch_id FROM service_requests
UNION ALL
SELECT r.unique_key, r.created_date, r.closed_date, r.agency, r.agency_name, r.complaint_type, r.descriptor, r.resolution_description, r.borough, r.city, r.incident_zip, r.latitude, r.longitude, r.incident_address, r.location_type, r.status, r.resolution_action_updated_date, r.community_board, r.bbl, r.open_data_channel_type, 'batch', r.batch_id
FROM recs r JOIN latest l ON r.feed_id = l.feed_id AND r.window_start = l.window_start AND r.fetched_at = l.fetched_at
