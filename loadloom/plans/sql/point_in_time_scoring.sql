WITH requests AS (
    WITH readings AS {{csv_ingest_by_header}}
    FROM {{timed_readings}} WHERE state_code IS NOT NULL AND event_time IS NOT NULL
),
histories AS (
    SELECT state_code, event_time, row_number() OVER w AS earlier,
           list_reverse(list(gross_load_mw) OVER (w ROWS 167 PRECEDING)) AS loads
    FROM {{keyed_archive_rows}}
    WINDOW w AS (PARTITION BY state_code ORDER BY event_time, seq_no)
    QUALIFY event_time IS DISTINCT FROM lead(event_time) OVER w
),
inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, requests.*, coalesce(earlier, 0) AS history_rows,
           loads[1] AS load_lag_1h, loads[2] AS load_lag_2h, loads[3] AS load_lag_3h,
           loads[24] AS load_lag_24h, coalesce(loads[168], loads[24]) AS load_lag_168h,
           list_avg(loads[:3]) AS load_roll_mean_3h, list_avg(loads[:24]) AS load_roll_mean_24h,
           list_avg(loads) AS load_roll_mean_168h
    FROM requests ASOF LEFT JOIN histories
      ON requests.state_code = histories.state_code AND requests.event_time > histories.event_time
)
SELECT file_id, row_no, state_code, event_time, gross_load_mw, history_rows,
       COLUMNS('^load_(lag|roll)_'),
       if(load_lag_1h + load_lag_2h + load_lag_3h + load_lag_24h IS NULL, NULL, predicted_load_mw)
           AS predicted_load_mw
FROM {{model_outputs}}
