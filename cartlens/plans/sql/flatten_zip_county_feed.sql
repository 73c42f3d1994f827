-- One row per element of data.results across the landed ZIP-to-county responses.
WITH f AS (SELECT file_name, CAST(body AS JSON) AS j FROM feed_payloads WHERE feed = 'zip_county'),
e AS (SELECT file_name, unnest(CAST(j -> '$.data.results' AS JSON[])) AS r FROM f WHERE (j -> '$.data.results') IS NOT NULL)
SELECT file_name, r ->> 'zip' AS zip, r ->> 'geoid' AS geoid, TRY_CAST(r ->> 'res_ratio' AS DOUBLE) AS res_ratio,
       TRY_CAST(r ->> 'bus_ratio' AS DOUBLE) AS bus_ratio, TRY_CAST(r ->> 'tot_ratio' AS DOUBLE) AS tot_ratio,
       r ->> 'city' AS city, r ->> 'state' AS state
FROM e
