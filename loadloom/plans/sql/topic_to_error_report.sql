WITH scored AS (
    SELECT 'batch' AS scorer, state_code, date, hour, gross_load_mw AS a, predicted_load_mw AS p
    FROM {{batch_score_to_table}}
    UNION ALL
    SELECT 'online', state_code, timestamp_utc[:10], timestamp_utc[12:13], gross_load_mw,
           predicted_load_mw
    FROM {{stream_score_to_log}}
)
SELECT scorer, if(date IS NULL, 'state', 'hour') AS scope, state_code, date, hour, count(*) AS n,
       avg(a) AS avg_actual_load, avg(p) AS avg_predicted_load, avg(abs(a - p)) AS mae,
       avg(abs(a - p) / abs(nullif(a, 0))) AS mape
FROM scored
GROUP BY GROUPING SETS ((scorer, state_code, date, hour), (scorer, state_code))
