-- Feature snapshots without the blocked geographic names (exact, case-sensitive).
SELECT * FROM feature_snapshots
WHERE NOT COALESCE(feature_name IN ('zip', 'zip5', 'zip_code', 'city', 'state', 'lat', 'lng', 'longitude',
                                    'latitude', 'region_id', 'neighborhood'), false)
