WITH used AS (FROM {{export_rows}} WHERE state_code IS NOT NULL AND a + p IS NOT NULL),
errors AS (
    SELECT state_code, 'abs_error_mw' AS metric, abs(p - a) AS v FROM used
    UNION ALL
    SELECT state_code, 'ape_pct', abs(p - a) / nullif(a, 0) * 100 AS v FROM used
    WHERE v BETWEEN 0 AND 200
),
boxes AS (
    SELECT state_code, metric, count(*) AS n, quantile_cont(v, 0.25) AS q1,
           quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM errors
    GROUP BY ALL
)
SELECT state_code, metric, n,
       least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1))) AS whisker_low, q1, q2, q3,
       greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM errors JOIN boxes USING (state_code, metric)
GROUP BY state_code, metric, n, q1, q2, q3
