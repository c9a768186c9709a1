-- Reference result of the schema_drift_report job, in DuckDB SQL over the input tables.
WITH pages AS (SELECT *, from_json(body, '["json"]') AS arr FROM request_batches WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
elems AS (SELECT batch_id, feed_id, window_start, window_end, fetched_at, page_no, e, CAST(i AS INTEGER) AS element_index
          FROM (SELECT *, unnest(arr) AS e, unnest(range(len(arr))) AS i FROM pages)),
objs AS (SELECT * FROM elems WHERE json_type(e) = 'OBJECT'),
f AS (SELECT batch_id, fetched_at, k AS field, json_type(json_extract(e, '$."' || k || '"')) AS t
      FROM (SELECT *, unnest(json_keys(e)) AS k FROM objs) WHERE NOT list_contains(['unique_key', 'created_date', 'closed_date', 'agency', 'agency_name', 'complaint_type', 'descriptor', 'resolution_description', 'borough', 'city', 'incident_zip', 'latitude', 'longitude', 'incident_address', 'location_type', 'status', 'resolution_action_updated_date', 'community_board', 'bbl', 'open_data_channel_type'], k))
SELECT field, count(*) AS records, count(DISTINCT batch_id) AS batches, min(fetched_at) AS first_fetched_at,
  list_sort(list(DISTINCT CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN 'null'
                              WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array' ELSE 'number' END)) AS kinds
FROM f GROUP BY field
