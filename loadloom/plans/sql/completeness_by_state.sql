WITH counted AS (
    SELECT if(grouping(state_code) = 1, 'all', 'state') AS scope, state_code, count(*) AS row_count,
           count(a + p + avg_temp_c + avg_humidity_pct) AS complete_rows
    FROM {{export_rows}}
    GROUP BY ROLLUP (state_code)
)
SELECT *, round(100 * complete_rows / nullif(row_count, 0), 2) AS complete_pct,
       if(scope = 'all', NULL, row_number() OVER (
           PARTITION BY scope ORDER BY complete_rows / nullif(row_count, 0) DESC, state_code
       )) AS place
FROM counted
WHERE scope = 'all' OR state_code IS NOT NULL
