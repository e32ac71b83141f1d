WITH figures AS (
    SELECT if(grouping(state_code) = 1, 'all', 'state') AS scope, state_code, count(*) AS n,
           avg(abs(p - a)) AS mae_mw, avg(100 * abs(p - a) / nullif(abs(a), 0)) AS mape_pct,
           sqrt(avg((p - a) ** 2)) AS rmse_mw
    FROM {{export_rows}}
    WHERE a + p IS NOT NULL
    GROUP BY ROLLUP (state_code)
)
SELECT *, if(scope = 'all', NULL, row_number() OVER (
           PARTITION BY scope ORDER BY mape_pct NULLS LAST, state_code)) AS mape_place
FROM figures
WHERE scope = 'all' OR state_code IS NOT NULL
