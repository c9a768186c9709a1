-- Reference result of the monthly_resolution_by_agency job, in DuckDB SQL over the input tables.
WITH cur AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY _closed DESC NULLS LAST, unique_key DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, incident_address DESC NULLS LAST, location_type DESC NULLS LAST, status DESC NULLS LAST, resolution_action_updated_date DESC NULLS LAST, community_board DESC NULLS LAST, bbl DESC NULLS LAST, open_data_channel_type DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY unique_key) AS versions
    FROM (SELECT *, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed FROM (SELECT DISTINCT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM service_requests WHERE NOT (unique_key IS NULL OR unique_key = '')))
  ) WHERE _rn = 1
),
dur AS (
  SELECT unique_key, agency, complaint_type, created, closed, m AS minutes,
         CASE WHEN (closed_date IS NULL OR closed_date = '') THEN 'open' WHEN m IS NULL THEN 'unparsed' WHEN m < 0 THEN 'negative' ELSE 'closed' END AS state
  FROM (SELECT *, (sign((CASE WHEN epoch_us(closed) >= epoch_us(created) THEN (epoch_us(closed) - epoch_us(created)) // 1000000 ELSE -((epoch_us(created) - epoch_us(closed)) // 1000000) END)) * ((abs((CASE WHEN epoch_us(closed) >= epoch_us(created) THEN (epoch_us(closed) - epoch_us(created)) // 1000000 ELSE -((epoch_us(created) - epoch_us(closed)) // 1000000) END)) + 30) // 60)) AS m FROM (SELECT *, (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS created, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS closed FROM cur))
),
r AS (SELECT agency, CAST(date_trunc('month', created) AS DATE) AS month, minutes,
             row_number() OVER (PARTITION BY agency, CAST(date_trunc('month', created) AS DATE) ORDER BY minutes) AS rn,
             count(*) OVER (PARTITION BY agency, CAST(date_trunc('month', created) AS DATE)) AS n
      FROM dur WHERE state = 'closed')
SELECT agency, month, max(n) AS closed,
       min(minutes) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       min(minutes) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       avg(minutes) AS mean_minutes
FROM r GROUP BY agency, month
