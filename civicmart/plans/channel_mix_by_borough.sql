-- Reference result of the channel_mix_by_borough job, in DuckDB SQL over the input tables.
WITH cur AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY _closed DESC NULLS LAST, unique_key DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, incident_address DESC NULLS LAST, location_type DESC NULLS LAST, status DESC NULLS LAST, resolution_action_updated_date DESC NULLS LAST, community_board DESC NULLS LAST, bbl DESC NULLS LAST, open_data_channel_type DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY unique_key) AS versions
    FROM (SELECT *, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed FROM (SELECT DISTINCT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM service_requests WHERE NOT (unique_key IS NULL OR unique_key = '')))
  ) WHERE _rn = 1
),
c AS (SELECT (CASE WHEN borough IS NULL OR upper(trim(borough, ' ')) = '' THEN NULL ELSE upper(trim(borough, ' ')) END) AS borough_norm, open_data_channel_type AS channel, count(*) AS requests FROM cur GROUP BY 1, 2)
SELECT borough_norm, channel, requests, requests / sum(requests) OVER (PARTITION BY borough_norm) AS share FROM c
