WITH used AS (
    SELECT *, 100 * abs(p - a) / nullif(abs(a), 0) AS ape_pct
    FROM {{export_rows}}
    WHERE state_code IS NOT NULL AND ape_pct IS NOT NULL
),
places AS (
    SELECT state_code, avg(ape_pct) AS state_mape_pct,
           row_number() OVER (ORDER BY avg(ape_pct) DESC, state_code)::INTEGER AS place
    FROM used
    GROUP BY state_code
)
SELECT place, state_code, state_mape_pct, timestamp_utc, gross_load_mw, predicted_load_mw, ape_pct
FROM used JOIN places USING (state_code)
WHERE place <= 7
