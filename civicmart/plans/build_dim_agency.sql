-- Reference result of the build_dim_agency job, in DuckDB SQL over the input tables.
WITH am AS (SELECT min(agency) AS agency, min(agency_name) AS agency_name FROM (SELECT DISTINCT agency, agency_name FROM service_requests)
       GROUP BY upper(strip_accents(agency)), upper(strip_accents(agency_name))),
ac AS (SELECT substr(agency, 1, 5) AS agency_code, substr(agency_name, 1, 200) AS agency_name FROM am),
dim_agency AS (SELECT row_number() OVER (ORDER BY upper(agency_code) NULLS FIRST, agency_code NULLS FIRST, agency_name NULLS FIRST) AS agency_id, agency_code, agency_name FROM ac)
SELECT * FROM dim_agency
