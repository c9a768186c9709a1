-- Reference result of the parse_median_income job, in DuckDB SQL over the input tables.
WITH rep AS (
  SELECT CASE WHEN contains(source_file, 'boroughs') THEN 'borough' WHEN contains(source_file, 'districts') THEN 'district'
              WHEN contains(source_file, 'zipcodes') THEN 'zipcode' END AS level,
         col0 AS location, col1 AS all_households, col2 AS families, col3 AS families_with_children, col4 AS families_without_children
  FROM income_staging
),
repaired AS (
  SELECT * FROM rep WHERE level IS NOT NULL AND NOT coalesce(location = 'location' AND all_households = 'all_households' AND families = 'families' AND families_with_children = 'families_with_children' AND families_without_children = 'families_without_children', false)
)
SELECT level, location, all_households, (CASE WHEN regexp_full_match(regexp_replace(all_households, '[$,]', '', 'g'), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(all_households, '[$,]', '', 'g') AS DECIMAL(12,2)) END) AS median_income FROM repaired
