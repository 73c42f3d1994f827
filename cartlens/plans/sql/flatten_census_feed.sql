-- Census rows per ZCTA and year from landed arrays of string arrays, cells found by header name.
WITH f AS (
    SELECT CAST(regexp_extract(file_name, '(\d{4})', 1) AS SMALLINT) AS year,
           CAST(body AS JSON) AS j FROM feed_payloads WHERE feed = 'census_acs'
), h AS (
    SELECT year, j, CAST(j -> 0 AS VARCHAR[]) AS header, CAST(json_array_length(j) AS INTEGER) AS n FROM f
), r AS (
    SELECT year, header, CAST(j -> CAST(i AS INTEGER) AS VARCHAR[]) AS row FROM h, range(1, 100000) AS t(i) WHERE i < n
), cells AS (
    SELECT year,
           row[list_position(header, 'ZCTA')] AS zip5,
           TRY_CAST(row[list_position(header, 'POP_TOTAL')] AS INTEGER) AS pop,
           TRY_CAST(row[list_position(header, 'INCOME_MEDIAN')] AS INTEGER) AS income,
           TRY_CAST(row[list_position(header, 'RACE_WHITE')] AS INTEGER) AS white,
           TRY_CAST(row[list_position(header, 'RACE_BLACK')] AS INTEGER) AS black,
           TRY_CAST(row[list_position(header, 'ETH_HISPANIC')] AS INTEGER) AS hispanic
    FROM r
), typed AS (
    SELECT zip5, year, CASE WHEN pop >= 0 THEN pop END AS total_pop,
           CASE WHEN income >= 0 THEN income END AS median_hh_income, white, black, hispanic FROM cells
)
SELECT zip5, year, total_pop, median_hh_income,
       CASE WHEN total_pop > 0 THEN TRY_CAST(round(100.0 * white / total_pop, 2) AS DECIMAL(5,2)) END AS pct_white,
       CASE WHEN total_pop > 0 THEN TRY_CAST(round(100.0 * black / total_pop, 2) AS DECIMAL(5,2)) END AS pct_black,
       CASE WHEN total_pop > 0 THEN TRY_CAST(round(100.0 * hispanic / total_pop, 2) AS DECIMAL(5,2)) END AS pct_hispanic
FROM typed
