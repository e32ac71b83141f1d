SELECT coalesce(region_name, 'Other') AS region, strftime(event_time, '%Y-%m-%d') AS date,
       if(hour_of_day BETWEEN 7 AND 9 OR hour_of_day BETWEEN 18 AND 21, 1, 0) AS is_peak_hour,
       count(*) AS n, count(DISTINCT state_code) AS states, avg(a) AS mean_actual_mw,
       avg(p) AS mean_predicted_mw, max(a) AS max_actual_mw, avg(abs(a - p)) AS mae_mw
FROM {{log_rows}} LEFT JOIN {{first_regions}} USING (state_code)
WHERE state_code IS NOT NULL AND event_time IS NOT NULL AND a + p IS NOT NULL
GROUP BY ALL
