-- Reference result of the income_at_creation job, in DuckDB SQL over the input tables.
WITH cur AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY _closed DESC NULLS LAST, unique_key DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, resolution_description DESC NULLS LAST, borough DESC NULLS LAST, city DESC NULLS LAST, incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, incident_address DESC NULLS LAST, location_type DESC NULLS LAST, status DESC NULLS LAST, resolution_action_updated_date DESC NULLS LAST, community_board DESC NULLS LAST, bbl DESC NULLS LAST, open_data_channel_type DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY unique_key) AS versions
    FROM (SELECT *, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS _closed FROM (SELECT DISTINCT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, resolution_description, borough, city, incident_zip, latitude, longitude, incident_address, location_type, status, resolution_action_updated_date, community_board, bbl, open_data_channel_type FROM service_requests WHERE NOT (unique_key IS NULL OR unique_key = '')))
  ) WHERE _rn = 1
),
dur AS (
  SELECT unique_key, agency, complaint_type, incident_zip, latitude, longitude, created, closed, m AS minutes,
         CASE WHEN (closed_date IS NULL OR closed_date = '') THEN 'open' WHEN m IS NULL THEN 'unparsed' WHEN m < 0 THEN 'negative' ELSE 'closed' END AS state
  FROM (SELECT *, (sign((CASE WHEN epoch_us(closed) >= epoch_us(created) THEN (epoch_us(closed) - epoch_us(created)) // 1000000 ELSE -((epoch_us(created) - epoch_us(closed)) // 1000000) END)) * ((abs((CASE WHEN epoch_us(closed) >= epoch_us(created) THEN (epoch_us(closed) - epoch_us(created)) // 1000000 ELSE -((epoch_us(created) - epoch_us(closed)) // 1000000) END)) + 30) // 60)) AS m FROM (SELECT *, (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS created, (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END) AS closed FROM cur))
),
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
listed AS (SELECT s.location, p.fetched_at, p.page_id, (CASE WHEN regexp_full_match(regexp_replace(s.all_households, '[$,]', '', 'g'), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(s.all_households, '[$,]', '', 'g') AS DECIMAL(12,2)) END) AS income_value
           FROM scraped s JOIN (SELECT DISTINCT page_id, fetched_at FROM income_pages) p USING (page_id) WHERE s.geo_level = 'zipcode'),
ranked AS (SELECT d.unique_key, l.page_id, l.fetched_at, l.income_value,
             row_number() OVER (PARTITION BY d.unique_key ORDER BY l.fetched_at DESC, l.page_id DESC, l.income_value DESC) AS n
           FROM dur d JOIN listed l ON l.location = d.incident_zip AND l.fetched_at <= d.created WHERE l.income_value IS NOT NULL)
SELECT d.unique_key, d.incident_zip, d.created, d.minutes, d.state, r.page_id, r.fetched_at, r.income_value
FROM dur d LEFT JOIN ranked r ON r.unique_key = d.unique_key AND r.n = 1
