-- Reference result of the window_coverage_report job, in DuckDB SQL over the input tables.
WITH pc AS (
  SELECT feed_id, window_start, fetched_at,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN len(list_filter(from_json(body, '["json"]'), lambda x: json_type(x) = 'OBJECT')) ELSE 0 END AS objects
  FROM request_batches
), pf AS (SELECT feed_id, window_start, fetched_at, count(*) AS pages, sum(objects) AS records FROM pc GROUP BY 1, 2, 3),
w AS (SELECT feed_id, window_start, count(*) AS fetches, max(fetched_at) AS latest FROM pf GROUP BY 1, 2),
lw AS (SELECT w.feed_id, w.window_start, w.fetches, pf.pages, pf.records, w.latest FROM w JOIN pf ON pf.feed_id = w.feed_id AND pf.window_start = w.window_start AND pf.fetched_at = w.latest),
days AS (SELECT feed_id, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 DAY)) AS window_start FROM request_batches GROUP BY feed_id)
SELECT d.feed_id, d.window_start, CAST(coalesce(lw.fetches, 0) AS INTEGER) AS fetches, CAST(coalesce(lw.pages, 0) AS INTEGER) AS pages,
  CAST(coalesce(lw.records, 0) AS BIGINT) AS records, lw.latest AS latest_fetched_at
FROM days d LEFT JOIN lw ON lw.feed_id = d.feed_id AND lw.window_start = d.window_start
