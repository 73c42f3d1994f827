-- One row per search hit with a _source object across the landed complaint pages.
WITH f AS (SELECT file_name, CAST(body AS JSON) AS j FROM feed_payloads WHERE feed = 'complaints'),
h AS (SELECT file_name, unnest(CAST(j -> '$.hits.hits' AS JSON[])) AS hit FROM f WHERE (j -> '$.hits.hits') IS NOT NULL),
s AS (SELECT file_name, hit -> '$._source' AS src FROM h WHERE (hit -> '$._source') IS NOT NULL
      AND json_type(hit -> '$._source') = 'OBJECT')
SELECT file_name, src ->> 'complaint_id' AS complaint_id, TRY_CAST(src ->> 'date_received' AS DATE) AS date_received,
       src ->> 'product' AS product, src ->> 'issue' AS issue, src ->> 'state' AS state, src ->> 'zip_code' AS zip_code,
       src ->> 'company_response' AS company_response, src ->> 'narrative' AS narrative
FROM s
