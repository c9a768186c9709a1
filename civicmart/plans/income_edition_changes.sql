-- Reference result of the income_edition_changes job, in DuckDB SQL over the input tables.
WITH pg AS (SELECT DISTINCT * FROM income_pages),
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
ed AS (SELECT DISTINCT page_id, fetched_at FROM income_pages),
one AS (SELECT geo_level, location, page_id, max((CASE WHEN regexp_full_match(regexp_replace(all_households, '[$,]', '', 'g'), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(all_households, '[$,]', '', 'g') AS DECIMAL(12,2)) END)) AS median_income FROM scraped GROUP BY 1, 2, 3 HAVING count(*) = 1),
d AS (SELECT one.*, ed.fetched_at FROM one JOIN ed USING (page_id)),
l AS (SELECT *, lag(median_income) OVER (PARTITION BY geo_level, location ORDER BY fetched_at, page_id) AS previous_income FROM d)
SELECT geo_level, location, page_id, fetched_at, median_income, previous_income,
  CASE WHEN median_income IS NOT NULL AND previous_income IS NOT NULL AND previous_income <> 0
       THEN 100.0 * (CAST(median_income AS DOUBLE) - CAST(previous_income AS DOUBLE)) / CAST(previous_income AS DOUBLE) END AS change_pct
FROM l
