-- Reference result of the fetch_window_audit job, in DuckDB SQL over the input tables.
WITH pages AS (SELECT *, from_json(body, '["json"]') AS arr FROM request_batches WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
elems AS (SELECT batch_id, feed_id, window_start, window_end, fetched_at, page_no, e, CAST(i AS INTEGER) AS element_index
          FROM (SELECT *, unnest(arr) AS e, unnest(range(len(arr))) AS i FROM pages)),
objs AS (SELECT * FROM elems WHERE json_type(e) = 'OBJECT'),
c AS (SELECT feed_id, window_start, fetched_at, window_end, (CASE WHEN regexp_full_match(json_extract_string(e, '$."created_date"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(json_extract_string(e, '$."created_date"'), 'T', ' ') AS TIMESTAMP) END) AS created FROM objs),
agg AS (SELECT feed_id, window_start, fetched_at,
  count(*) FILTER (WHERE created >= window_start AND created <= window_end) AS in_window,
  count(*) FILTER (WHERE created < window_start) AS early,
  count(*) FILTER (WHERE created > window_end) AS late_created,
  count(*) FILTER (WHERE created IS NULL) AS unparsed
  FROM c GROUP BY 1, 2, 3),
fetches AS (SELECT DISTINCT feed_id, window_start, fetched_at FROM request_batches)
SELECT f.feed_id, f.window_start, f.fetched_at,
  date_trunc('second', f.fetched_at) - INTERVAL 48 HOUR AS expected_start,
  date_trunc('second', f.fetched_at) - INTERVAL 24 HOUR AS expected_end,
  CAST(epoch(f.window_start) - epoch(date_trunc('second', f.fetched_at) - INTERVAL 48 HOUR) AS BIGINT) AS start_offset_s,
  coalesce(a.in_window, 0) AS in_window, coalesce(a.early, 0) AS early, coalesce(a.late_created, 0) AS late_created, coalesce(a.unparsed, 0) AS unparsed
FROM fetches f LEFT JOIN agg a USING (feed_id, window_start, fetched_at)
