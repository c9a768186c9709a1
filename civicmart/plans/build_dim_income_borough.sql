-- Reference result of the build_dim_income_borough job, in DuckDB SQL over the input tables.
WITH rep AS (
  SELECT CASE WHEN contains(source_file, 'boroughs') THEN 'borough' WHEN contains(source_file, 'districts') THEN 'district'
              WHEN contains(source_file, 'zipcodes') THEN 'zipcode' END AS level,
         col0 AS location, col1 AS all_households, col2 AS families, col3 AS families_with_children, col4 AS families_without_children
  FROM income_staging
),
repaired AS (
  SELECT * FROM rep WHERE level IS NOT NULL AND NOT coalesce(location = 'location' AND all_households = 'all_households' AND families = 'families' AND families_with_children = 'families_with_children' AND families_without_children = 'families_without_children', false)
),
m AS (SELECT min(location) AS location, min(all_households) AS all_households FROM repaired WHERE level = 'borough'
      GROUP BY upper(strip_accents(location)), upper(strip_accents(all_households))),
c AS (SELECT substr(location, 1, 20) AS borough_name, substr(all_households, 1, 200) AS median_income FROM m)
SELECT row_number() OVER (ORDER BY upper(borough_name) NULLS FIRST, borough_name NULLS FIRST, median_income NULLS FIRST) AS borough_id, borough_name, median_income FROM c
