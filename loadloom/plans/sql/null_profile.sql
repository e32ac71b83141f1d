WITH present AS (
    SELECT count(*) AS row_count, count(event_time) AS timestamp_utc,
           count(COLUMNS(* EXCLUDE (timestamp_utc, event_time, a, p)))
    FROM {{export_rows}}
)
SELECT column_name, row_count, row_count - n AS missing_count,
       round(100 * missing_count / nullif(row_count, 0), 2) AS missing_pct
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE n)
