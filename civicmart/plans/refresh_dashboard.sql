-- Reference result of the refresh_dashboard job, in DuckDB SQL over the input tables.
WITH requests AS (SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM (WITH pages AS (SELECT *, from_json(body, '["json"]') AS arr FROM request_batches WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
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
FROM recs r JOIN latest l ON r.feed_id = l.feed_id AND r.window_start = l.window_start AND r.fetched_at = l.fetched_at)),
pg AS (SELECT DISTINCT * FROM income_pages),
tb AS (SELECT page_id, regexp_extract_all(html, '(?is)<table\b.*?</table>')[1] AS t FROM pg),
tr AS (SELECT page_id, unnest(regexp_extract_all(t, '(?is)<tr\b.*?</tr>')) AS r, unnest(range(len(regexp_extract_all(t, '(?is)<tr\b.*?</tr>')))) AS row_idx FROM tb WHERE t IS NOT NULL),
rows AS (SELECT page_id, CAST(row_idx AS INTEGER) AS row_idx, list_transform(regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1), lambda c: trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&hellip;', chr(8230)), '&amp;', '&'), '[\s' || chr(160) || ']+', ' ', 'g'))) AS cells FROM tr),
sec AS (
  SELECT page_id,
    CASE WHEN row_idx >= 4 AND row_idx < 9 THEN 'borough' WHEN row_idx >= 10 AND row_idx < 69 THEN 'district' WHEN row_idx >= 70 THEN 'zipcode' END AS geo_level,
    CAST(row_idx - CASE WHEN row_idx >= 4 AND row_idx < 9 THEN 4 WHEN row_idx >= 10 AND row_idx < 69 THEN 10 ELSE 70 END AS INTEGER) AS row_idx,
    cells[1] AS location, cells[2] AS all_households, cells[3] AS families, cells[4] AS families_with_children, cells[5] AS families_without_children
  FROM rows
),
stacked AS (
  SELECT page_id, geo_level, row_idx,
    CASE WHEN geo_level = 'zipcode' THEN CASE WHEN length(location) <= 5 THEN location ELSE right(location, 5) END
         WHEN geo_level = 'district' THEN left(location, greatest(length(location) - 6, 0)) ELSE location END AS location,
    all_households, families, families_with_children, families_without_children
  FROM sec WHERE geo_level IS NOT NULL
),
cleaned AS (SELECT page_id, geo_level, row_idx, CASE WHEN geo_level = 'district' THEN CASE upper(location) WHEN 'ELMHURST/CORONA' THEN 'ELMHURST' WHEN 'JAMAICA/ST. ALBANS' THEN 'JAMAICA'
      WHEN 'REGO PARK/FOREST HILLS' THEN 'REGO PARK' WHEN 'FRESH MEADOWS/BRIARWOOD' THEN 'FRESH MEADOWS'
      WHEN 'RIDGEWOOD/GLENDALE' THEN 'RIDGEWOOD' WHEN 'SUNNYSIDE/WOODSIDE' THEN 'Sunnyside' ELSE upper(location) END ELSE location END AS location,
            all_households, families, families_with_children, families_without_children FROM stacked),
scraped AS (
  SELECT * FROM cleaned
  UNION ALL
  SELECT page_id, geo_level, row_idx, CASE location WHEN 'ELMHURST' THEN 'CORONA' WHEN 'REGO PARK' THEN 'FOREST HILLS' ELSE 'WOODSIDE' END,
         all_households, families, families_with_children, families_without_children
  FROM cleaned WHERE geo_level = 'district' AND location IN ('ELMHURST', 'REGO PARK', 'Sunnyside')
),
newest AS (SELECT page_id FROM income_pages WHERE page_id IN (SELECT page_id FROM scraped) ORDER BY fetched_at DESC, page_id DESC, html DESC LIMIT 1),
repaired AS (SELECT geo_level AS level, location, all_households FROM scraped WHERE page_id IN (SELECT page_id FROM newest)),
d AS (SELECT DISTINCT CAST((CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS DATE) AS d FROM requests),
dim_date AS (
  SELECT row_number() OVER (ORDER BY d NULLS FIRST) AS date_id, strftime(d, '%Y-%m-%d') AS date_string,
         CAST(year(d) AS INTEGER) AS date_year, CAST(month(d) AS INTEGER) AS date_month, CAST(day(d) AS INTEGER) AS date_day,
         CAST(quarter(d) AS INTEGER) AS date_quarter, CAST(isodow(d) - 1 AS INTEGER) AS date_weekday,
         CAST(strftime(d, '%U') AS INTEGER) AS date_week, d AS _d
  FROM d
),
am AS (SELECT min(agency) AS agency, min(agency_name) AS agency_name FROM (SELECT DISTINCT agency, agency_name FROM requests)
       GROUP BY upper(strip_accents(agency)), upper(strip_accents(agency_name))),
ac AS (SELECT substr(agency, 1, 5) AS agency_code, substr(agency_name, 1, 200) AS agency_name FROM am),
dim_agency AS (SELECT row_number() OVER (ORDER BY upper(agency_code) NULLS FIRST, agency_code NULLS FIRST, agency_name NULLS FIRST) AS agency_id, agency_code, agency_name FROM ac),
borough_m AS (SELECT min(location) AS location, min(all_households) AS all_households FROM repaired WHERE level = 'borough'
      GROUP BY upper(strip_accents(location)), upper(strip_accents(all_households))),
borough_c AS (SELECT substr(location, 1, 20) AS borough_name, substr(all_households, 1, 200) AS median_income FROM borough_m),
dim_income_borough AS (SELECT row_number() OVER (ORDER BY upper(borough_name) NULLS FIRST, borough_name NULLS FIRST, median_income NULLS FIRST) AS borough_id, borough_name, median_income FROM borough_c),
district_m AS (SELECT min(location) AS location, min(all_households) AS all_households FROM repaired WHERE level = 'district'
      GROUP BY upper(strip_accents(location)), upper(strip_accents(all_households))),
district_c AS (SELECT substr(location, 1, 20) AS district_name, substr(all_households, 1, 200) AS median_income FROM district_m),
dim_income_district AS (SELECT row_number() OVER (ORDER BY upper(district_name) NULLS FIRST, district_name NULLS FIRST, median_income NULLS FIRST) AS district_id, district_name, median_income FROM district_c),
zipcode_m AS (SELECT min(location) AS location, min(all_households) AS all_households FROM repaired WHERE level = 'zipcode'
      GROUP BY upper(strip_accents(location)), upper(strip_accents(all_households))),
zipcode_c AS (SELECT substr(location, 1, 20) AS zipcode, substr(all_households, 1, 200) AS median_income FROM zipcode_m),
dim_income_zipcode AS (SELECT row_number() OVER (ORDER BY upper(zipcode) NULLS FIRST, zipcode NULLS FIRST, median_income NULLS FIRST) AS zipcode_id, zipcode, median_income FROM zipcode_c),
base AS (
  SELECT row_number() OVER () AS _row, unique_key, agency, borough, city, incident_zip,
         (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS _created, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed, closed_date
  FROM requests
),
keyed AS (
  SELECT b._row,
    CASE WHEN (b.unique_key IS NULL OR b.unique_key = '') THEN -1 ELSE (CASE WHEN regexp_full_match(trim(b.unique_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.unique_key, ' ') AS BIGINT) END) END AS incident_key,
    CASE WHEN (b.agency IS NULL OR b.agency = '') THEN -1 ELSE a.agency_id END AS agency_key,
    CASE WHEN (b.borough IS NULL OR b.borough = '') THEN -1 ELSE bo.borough_id END AS borough_key,
    CASE WHEN (b.city IS NULL OR b.city = '') THEN -1 ELSE di.district_id END AS district_key,
    CASE WHEN (b.incident_zip IS NULL OR b.incident_zip = '') THEN -1 ELSE zi.zipcode_id END AS zipcode_key,
    CASE WHEN b._created IS NULL THEN -1 ELSE dd.date_id END AS date_key,
    b._closed,
    CASE WHEN (b.closed_date IS NULL OR b.closed_date = '') THEN -1 ELSE (sign((CASE WHEN epoch_us(b._closed) >= epoch_us(b._created) THEN (epoch_us(b._closed) - epoch_us(b._created)) // 1000000 ELSE -((epoch_us(b._created) - epoch_us(b._closed)) // 1000000) END)) * ((abs((CASE WHEN epoch_us(b._closed) >= epoch_us(b._created) THEN (epoch_us(b._closed) - epoch_us(b._created)) // 1000000 ELSE -((epoch_us(b._created) - epoch_us(b._closed)) // 1000000) END)) + 30) // 60)) END AS _minutes
  FROM base b
  LEFT JOIN dim_agency a ON NOT (b.agency IS NULL OR b.agency = '') AND upper(strip_accents(b.agency)) = upper(strip_accents(a.agency_code))
  LEFT JOIN dim_income_borough bo ON NOT (b.borough IS NULL OR b.borough = '') AND upper(strip_accents(b.borough)) = upper(strip_accents(bo.borough_name))
  LEFT JOIN dim_income_district di ON NOT (b.city IS NULL OR b.city = '') AND upper(strip_accents(b.city)) = upper(strip_accents(di.district_name))
  LEFT JOIN dim_income_zipcode zi ON NOT (b.incident_zip IS NULL OR b.incident_zip = '') AND upper(strip_accents(b.incident_zip)) = upper(strip_accents(zi.zipcode))
  LEFT JOIN dim_date dd ON dd._d = CAST(b._created AS DATE)
),
grouped AS (
  SELECT incident_key, agency_key, borough_key, district_key, zipcode_key, date_key,
         CAST(arg_max(_minutes, (_closed IS NOT NULL, _closed, _minutes IS NOT NULL, _minutes)) AS INTEGER) AS time_to_close_min
  FROM keyed GROUP BY ALL
),
fact_table AS (
  SELECT row_number() OVER (ORDER BY incident_key NULLS FIRST, agency_key NULLS FIRST, borough_key NULLS FIRST, district_key NULLS FIRST, zipcode_key NULLS FIRST, date_key NULLS FIRST) AS case_key, *
  FROM grouped
),
dim_incident AS (WITH k AS (SELECT (CASE WHEN regexp_full_match(trim(unique_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_key, ' ') AS BIGINT) END) AS incident_id, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude FROM requests),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY _closed DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn FROM k WHERE incident_id IS NOT NULL) WHERE rn = 1)
SELECT incident_id, substr(complaint_type, 1, 200) AS complaint_type, substr(descriptor, 1, 200) AS descriptor, substr(resolution_description, 1, 200) AS description, substr(borough, 1, 200) AS borough, substr(city, 1, 200) AS district, substr(incident_zip, 1, 200) AS zip_code, substr(latitude, 1, 200) AS latitude, substr(longitude, 1, 200) AS longitude FROM b)
SELECT f.case_key, f.incident_key, dd._d AS created_day, i.complaint_type, i.descriptor, i.latitude, i.longitude, a.agency_code, a.agency_name,
  b.borough_name, (CASE WHEN regexp_full_match(regexp_replace(b.median_income, '[$,]', '', 'g'), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(b.median_income, '[$,]', '', 'g') AS DECIMAL(12,2)) END) AS borough_income, di.district_name, (CASE WHEN regexp_full_match(regexp_replace(di.median_income, '[$,]', '', 'g'), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(di.median_income, '[$,]', '', 'g') AS DECIMAL(12,2)) END) AS district_income,
  z.zipcode, (CASE WHEN regexp_full_match(regexp_replace(z.median_income, '[$,]', '', 'g'), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(z.median_income, '[$,]', '', 'g') AS DECIMAL(12,2)) END) AS zipcode_income, f.time_to_close_min
FROM fact_table f LEFT JOIN dim_date dd ON f.date_key = dd.date_id LEFT JOIN dim_incident i ON f.incident_key <> -1 AND f.incident_key = i.incident_id
LEFT JOIN dim_agency a ON f.agency_key = a.agency_id LEFT JOIN dim_income_borough b ON f.borough_key = b.borough_id
LEFT JOIN dim_income_district di ON f.district_key = di.district_id LEFT JOIN dim_income_zipcode z ON f.zipcode_key = z.zipcode_id
