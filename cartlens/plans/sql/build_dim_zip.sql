-- Five-digit ZIP dimension: reference ZIPs of 1-5 digits left-padded, rows without a city left out.
SELECT lpad(trim(zip), 5, '0') AS zip5, city, state_code
FROM zip_reference
WHERE regexp_full_match(trim(zip), '[0-9]{1,5}') AND city IS NOT NULL
