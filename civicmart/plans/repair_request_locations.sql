-- Reference result of the repair_request_locations job, in DuckDB SQL over the input tables.
WITH cur AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY _closed DESC NULLS LAST, unique_key DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, incident_address DESC NULLS LAST, location_type DESC NULLS LAST, status DESC NULLS LAST, resolution_action_updated_date DESC NULLS LAST, community_board DESC NULLS LAST, bbl DESC NULLS LAST, open_data_channel_type DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY unique_key) AS versions
    FROM (SELECT *, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed FROM (SELECT DISTINCT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM service_requests WHERE NOT (unique_key IS NULL OR unique_key = '')))
  ) WHERE _rn = 1
),
rows AS (SELECT unique_key,
  CASE WHEN regexp_full_match(trim(incident_zip, ' '), '[0-9]{5}([.]0|-[0-9]{4})?') THEN left(trim(incident_zip, ' '), 5) END AS zip_code,
  CASE WHEN upper(trim(borough, ' ')) NOT IN ('', 'UNSPECIFIED') THEN upper(trim(borough, ' ')) END AS borough, CASE WHEN upper(trim(city, ' ')) NOT IN ('') THEN upper(trim(city, ' ')) END AS city, CASE WHEN upper(trim(community_board, ' ')) NOT IN ('', '0 UNSPECIFIED') THEN upper(trim(community_board, ' ')) END AS board FROM cur),
boroughs AS (SELECT * FROM (SELECT zip_code, borough, row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, borough) AS n
             FROM rows WHERE zip_code IS NOT NULL AND borough IS NOT NULL GROUP BY zip_code, borough) WHERE n = 1),
cities AS (SELECT * FROM (SELECT board, city, row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, city) AS n
           FROM rows WHERE board IS NOT NULL AND city IS NOT NULL GROUP BY board, city) WHERE n = 1)
SELECT r.unique_key, r.zip_code, coalesce(r.borough, b.borough) AS borough,
  CASE WHEN r.borough IS NOT NULL THEN 'own' WHEN b.borough IS NOT NULL THEN 'filled' ELSE 'none' END AS borough_source,
  coalesce(r.city, c.city) AS city, CASE WHEN r.city IS NOT NULL THEN 'own' WHEN c.city IS NOT NULL THEN 'filled' ELSE 'none' END AS city_source
FROM rows r LEFT JOIN boroughs b USING (zip_code) LEFT JOIN cities c USING (board)
