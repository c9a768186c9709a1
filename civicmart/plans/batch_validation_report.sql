-- Reference result of the batch_validation_report job, in DuckDB SQL over the input tables.
WITH p AS (
  SELECT *, CASE WHEN NOT json_valid(body) THEN 'invalid_json' WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                 WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'ok' END AS status
  FROM request_batches
), q AS (SELECT *, CASE WHEN status = 'ok' THEN from_json(body, '["json"]') END AS arr FROM p)
SELECT batch_id, feed_id, window_start, fetched_at, status,
  CAST(coalesce(len(arr), 0) AS INTEGER) AS records,
  CAST(coalesce(len(list_filter(arr, lambda x: json_type(x) <> 'OBJECT')), 0) AS INTEGER) AS non_objects,
  CAST(coalesce(len(list_filter(arr, lambda x: json_type(x) = 'OBJECT' AND coalesce(json_extract_string(x, '$."unique_key"'), '') = '')), 0) AS INTEGER) AS missing_key,
  fetched_at < max(fetched_at) OVER (PARTITION BY feed_id, window_start) AS superseded
FROM q
