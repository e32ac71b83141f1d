SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n,
       count(DISTINCT state_code) AS states, count(*) - count(gross_load_mw) AS null_loads,
       avg(gross_load_mw_clipped) AS mean_load_mw, max(gross_load_mw_clipped) AS max_load_mw,
       sum(load_anomaly_flag)::BIGINT AS load_anomalies,
       sum(weather_anomaly_flag)::BIGINT AS weather_anomalies
FROM {{stream_clean_to_table}}
GROUP BY ALL
