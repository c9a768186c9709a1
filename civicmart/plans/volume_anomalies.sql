-- Reference result of the volume_anomalies job, in DuckDB SQL over the input tables.
WITH cur AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY _closed DESC NULLS LAST, unique_key DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, incident_address DESC NULLS LAST, location_type DESC NULLS LAST, status DESC NULLS LAST, resolution_action_updated_date DESC NULLS LAST, community_board DESC NULLS LAST, bbl DESC NULLS LAST, open_data_channel_type DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY unique_key) AS versions
    FROM (SELECT *, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed FROM (SELECT DISTINCT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM service_requests WHERE NOT (unique_key IS NULL OR unique_key = '')))
  ) WHERE _rn = 1
),
daily AS (SELECT complaint_type, CAST((CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS DATE) AS day, count(*) AS requests FROM cur
          WHERE (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT complaint_type, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
series AS (SELECT complaint_type, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
full_s AS (SELECT s.complaint_type, s.day, coalesce(d.requests, 0) AS requests FROM series s LEFT JOIN daily d USING (complaint_type, day)),
st AS (SELECT *, count(*) OVER w AS n, avg(requests) OVER w AS trailing_mean, stddev_pop(requests) OVER w AS trailing_std
       FROM full_s WINDOW w AS (PARTITION BY complaint_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT complaint_type, day, requests, trailing_mean, trailing_std, (requests - trailing_mean) / trailing_std AS z
FROM st WHERE n = 28 AND trailing_std > 0 AND (requests - trailing_mean) / trailing_std >= 3
