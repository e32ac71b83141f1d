SELECT seq_no, state_code, event_time, strftime(event_time, '%Y-%m-%d') AS date,
       strftime(event_time, '%H') AS hour, gross_load_mw, avg_temp_c, avg_humidity_pct
FROM {{keyed_archive_rows}}
WHERE event_time >= '2020-02-24 06:00:00' AND event_time < '2020-03-02 06:00:00'
