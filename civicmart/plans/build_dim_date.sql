-- Reference result of the build_dim_date job, in DuckDB SQL over the input tables.
WITH d AS (SELECT DISTINCT CAST((CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END) AS DATE) AS d FROM service_requests),
dim_date AS (
  SELECT row_number() OVER (ORDER BY d NULLS FIRST) AS date_id, strftime(d, '%Y-%m-%d') AS date_string,
         CAST(year(d) AS INTEGER) AS date_year, CAST(month(d) AS INTEGER) AS date_month, CAST(day(d) AS INTEGER) AS date_day,
         CAST(quarter(d) AS INTEGER) AS date_quarter, CAST(isodow(d) - 1 AS INTEGER) AS date_weekday,
         CAST(strftime(d, '%U') AS INTEGER) AS date_week, d AS _d
  FROM d
)
SELECT * EXCLUDE (_d) FROM dim_date
