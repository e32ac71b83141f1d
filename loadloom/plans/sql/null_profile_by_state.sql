WITH present AS (
    SELECT state_code, count(*) AS row_count, count(COLUMNS('_mw$|^avg_'))
    FROM {{export_rows}}
    WHERE state_code IS NOT NULL
    GROUP BY state_code
)
SELECT state_code, column_name, row_count, row_count - n AS missing_count,
       round(100 * missing_count / row_count, 2) AS missing_pct
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (state_code, row_count)) INTO NAME column_name VALUE n)
