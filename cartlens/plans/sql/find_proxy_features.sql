-- Bias-corrected Cramer's V of every feature's values against the user's side of the minority split.
WITH used AS (
    SELECT DISTINCT r.model_version_id, s.feature_name, r.user_id, s.feature_value
    FROM feature_snapshots s JOIN recommendations r ON r.rec_id = s.rec_id
    WHERE s.feature_value IS NOT NULL
), joined AS (
    SELECT u.*, COALESCE(l.pct_minority > 0.5, false) AS high FROM used u JOIN user_location l ON l.user_id = u.user_id
), totals AS (
    SELECT model_version_id, feature_name, count(*) AS n, count(DISTINCT feature_value) AS k, count(DISTINCT high) AS groups
    FROM joined GROUP BY ALL
), sides AS (
    SELECT model_version_id, feature_name, high, count(*) AS side_rows FROM joined GROUP BY ALL
), of_value AS (
    SELECT model_version_id, feature_name, feature_value, count(*) AS value_rows FROM joined GROUP BY ALL
), cells AS (
    SELECT model_version_id, feature_name, feature_value, high, count(*) AS cell_rows FROM joined GROUP BY ALL
), chi AS (
    SELECT model_version_id, feature_name, sum(cell_rows * cell_rows / (value_rows * side_rows)) - 1 AS phi2
    FROM cells JOIN sides USING (model_version_id, feature_name, high)
    JOIN of_value USING (model_version_id, feature_name, feature_value)
    GROUP BY ALL
)
SELECT model_version_id, feature_name, n AS n_rows, k AS n_values,
       CASE WHEN k = 1 OR k = n OR groups = 1 THEN 0.0
            ELSE round(sqrt(greatest(0, phi2 - (k - 1) / (n - 1)) / least(k - 1 - (k - 1) * (k - 1) / (n - 1), 1 - 1 / (n - 1))), 4)
       END AS strength
FROM totals JOIN chi USING (model_version_id, feature_name)
