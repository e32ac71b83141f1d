WITH names AS (
    SELECT ['gross_load_mw', 'hour_of_day', 'day_of_week', 'avg_temp_c', 'temp_change_6h',
            'avg_humidity_pct'] AS names
),
cells AS (
    SELECT unnest((FROM names)) AS column_name,
           unnest([gross_load_mw, hour_of_day, day_of_week, avg_temp_c, temp_change_6h,
                   avg_humidity_pct]) AS v
    FROM {{archive_rows}}
    UNION ALL
    SELECT unnest(names), NULL FROM names
)
SELECT column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
       quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM cells
GROUP BY column_name
