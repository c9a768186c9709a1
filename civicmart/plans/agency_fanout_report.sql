-- Reference result of the agency_fanout_report job, in DuckDB SQL over the input tables.
WITH rep AS (
  SELECT CASE WHEN contains(source_file, 'boroughs') THEN 'borough' WHEN contains(source_file, 'districts') THEN 'district'
              WHEN contains(source_file, 'zipcodes') THEN 'zipcode' END AS level,
         col0 AS location, col1 AS all_households, col2 AS families, col3 AS families_with_children, col4 AS families_without_children
  FROM income_staging
),
repaired AS (
  SELECT * FROM rep WHERE level IS NOT NULL AND NOT coalesce(location = 'location' AND all_households = 'all_households' AND families = 'families' AND families_with_children = 'families_with_children' AND families_without_children = 'families_without_children', false)
),
d AS (SELECT DISTINCT CAST((CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS DATE) AS d FROM service_requests),
dim_date AS (
  SELECT row_number() OVER (ORDER BY d NULLS FIRST) AS date_id, strftime(d, '%Y-%m-%d') AS date_string,
         CAST(year(d) AS INTEGER) AS date_year, CAST(month(d) AS INTEGER) AS date_month, CAST(day(d) AS INTEGER) AS date_day,
         CAST(quarter(d) AS INTEGER) AS date_quarter, CAST(isodow(d) - 1 AS INTEGER) AS date_weekday,
         CAST(strftime(d, '%U') AS INTEGER) AS date_week, d AS _d
  FROM d
),
am AS (SELECT min(agency) AS agency, min(agency_name) AS agency_name FROM (SELECT DISTINCT agency, agency_name FROM service_requests)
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
  FROM service_requests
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
multi AS (SELECT agency_code, count(*) AS dim_rows, list_sort(list(agency_name) FILTER (WHERE agency_name IS NOT NULL)) AS names FROM dim_agency GROUP BY agency_code HAVING count(*) > 1),
t AS (SELECT a.agency_code, count(*) AS fact_rows, count(DISTINCT f.incident_key) FILTER (WHERE f.incident_key >= 0) AS requests
      FROM fact_table f JOIN dim_agency a ON f.agency_key = a.agency_id GROUP BY a.agency_code)
SELECT m.agency_code, m.dim_rows, m.names, coalesce(t.fact_rows, 0) AS fact_rows, coalesce(t.requests, 0) AS requests
FROM multi m LEFT JOIN t ON t.agency_code IS NOT DISTINCT FROM m.agency_code
