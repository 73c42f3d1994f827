-- The landed overlay with ZIP kept as text, every row kept.
SELECT user_id, CAST(zip AS VARCHAR) AS zip, CAST(pct_minority AS DOUBLE) AS pct_minority,
       CAST(median_income AS INTEGER) AS median_income
FROM user_location
