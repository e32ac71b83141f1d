WITH hourly AS {{hourly_loads}},
changes AS (
    SELECT now.state_code, now.hour, now.gross_load_mw AS load, now.avg_temp_c AS t,
           now.gross_load_mw - earlier.gross_load_mw AS change
    FROM hourly AS now
    LEFT JOIN hourly AS earlier
           ON earlier.state_code = now.state_code AND earlier.hour = now.hour - INTERVAL 1 HOUR
)
SELECT state_code, strftime(hour, '%Y-%m-%d') AS date, count(*)::INTEGER AS hour_count,
       avg(load) AS mean_load_mw, max(load) AS peak_load_mw,
       hour(first(hour ORDER BY load DESC, hour))::INTEGER AS peak_hour,
       max(change) AS max_change_mw, min(change) AS min_change_mw,
       if(count(DISTINCT t) > 1 AND count(DISTINCT load) FILTER (t IS NOT NULL) > 1,
          corr(load, t), NULL) AS temp_correlation
FROM changes
GROUP BY state_code, date
