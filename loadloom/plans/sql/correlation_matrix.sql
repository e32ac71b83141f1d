WITH cells AS (
    SELECT seq_no,
           unnest(['gross_load_mw', 'hour_of_day', 'day_of_week', 'is_weekend', 'is_holiday_state',
                   'avg_temp_c', 'temp_change_6h', 'avg_humidity_pct']) AS name,
           unnest([gross_load_mw, hour_of_day, day_of_week, is_weekend, is_holiday_state,
                   avg_temp_c, temp_change_6h, avg_humidity_pct]) AS v
    -- The added row of nulls gives every pair a row, even for an empty archive.
    FROM (FROM {{archive_rows}} UNION ALL BY NAME SELECT NULL AS seq_no)
)
SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n,
       if(min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v),
          corr(a.v, b.v), NULL) AS pearson_r
FROM cells AS a JOIN cells AS b ON a.seq_no IS NOT DISTINCT FROM b.seq_no
GROUP BY a.name, b.name
