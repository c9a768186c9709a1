-- Reference result of the stale_open_requests_by_district job, in DuckDB SQL over the input tables.
WITH rep AS (
  SELECT CASE WHEN contains(source_file, 'boroughs') THEN 'borough' WHEN contains(source_file, 'districts') THEN 'district'
              WHEN contains(source_file, 'zipcodes') THEN 'zipcode' END AS level,
         col0 AS location, col1 AS all_households, col2 AS families, col3 AS families_with_children, col4 AS families_without_children
  FROM income_staging
),
repaired AS (
  SELECT * FROM rep WHERE level IS NOT NULL AND NOT coalesce(location = 'location' AND all_households = 'all_households' AND families = 'families' AND families_with_children = 'families_with_children' AND families_without_children = 'families_without_children', false)
),
district_m AS (SELECT min(location) AS location, min(all_households) AS all_households FROM repaired WHERE level = 'district'
      GROUP BY upper(strip_accents(location)), upper(strip_accents(all_households))),
district_c AS (SELECT substr(location, 1, 20) AS district_name, substr(all_households, 1, 200) AS median_income FROM district_m),
dim_income_district AS (SELECT row_number() OVER (ORDER BY upper(district_name) NULLS FIRST, district_name NULLS FIRST, median_income NULLS FIRST) AS district_id, district_name, median_income FROM district_c),
cur AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY _closed DESC NULLS LAST, unique_key DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, incident_address DESC NULLS LAST, location_type DESC NULLS LAST, status DESC NULLS LAST, resolution_action_updated_date DESC NULLS LAST, community_board DESC NULLS LAST, bbl DESC NULLS LAST, open_data_channel_type DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY unique_key) AS versions
    FROM (SELECT *, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed FROM (SELECT DISTINCT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM service_requests WHERE NOT (unique_key IS NULL OR unique_key = '')))
  ) WHERE _rn = 1
),
r AS (SELECT city, (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS created, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS closed, (closed_date IS NULL OR closed_date = '') AS blank_closed FROM cur),
o AS (
  SELECT CASE WHEN city IS NULL OR city = '' THEN -1 ELSE di.district_id END AS k, TIMESTAMP '2022-09-30 00:00:00' - created > INTERVAL 720 HOURS AS stale
  FROM r LEFT JOIN dim_income_district di ON city <> '' AND upper(strip_accents(city)) = upper(strip_accents(di.district_name))
  WHERE created IS NOT NULL AND created <= TIMESTAMP '2022-09-30 00:00:00' AND (blank_closed OR (closed IS NOT NULL AND closed > TIMESTAMP '2022-09-30 00:00:00'))
),
areas AS (SELECT district_id AS k, district_name, median_income FROM dim_income_district UNION ALL SELECT -1, NULL, NULL UNION ALL SELECT NULL, NULL, NULL)
SELECT a.k AS district_key, a.district_name, a.median_income, (CASE WHEN regexp_full_match(regexp_replace(a.median_income, '[$,]', '', 'g'), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(a.median_income, '[$,]', '', 'g') AS DECIMAL(12,2)) END) AS income_value,
       (SELECT count(*) FROM o WHERE o.k IS NOT DISTINCT FROM a.k) AS open_requests,
       (SELECT count(*) FROM o WHERE o.k IS NOT DISTINCT FROM a.k AND o.stale) AS stale_requests
FROM areas a
