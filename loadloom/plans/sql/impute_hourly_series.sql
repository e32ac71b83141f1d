WITH hourly AS MATERIALIZED (
    SELECT *, date_trunc('hour', event_time) AS hour_start FROM {{keyed_archive_rows}}
),
grid AS (
    SELECT state_code,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly GROUP BY state_code
),
limits(measure, low, high) AS (
    VALUES ('gross_load_mw', 0, 1000000), ('avg_temp_c', -30, 55), ('avg_humidity_pct', 0, 100)
),
known AS MATERIALIZED (
    SELECT state_code, hour_start, measure,
           arg_max(least(greatest(cell, low), high), (event_time, seq_no)) AS cell
    FROM (UNPIVOT hourly ON gross_load_mw, avg_temp_c, avg_humidity_pct
          INTO NAME measure VALUE cell)
    JOIN limits USING (measure)
    GROUP BY ALL
),
filled AS (
    SELECT g.state_code, g.hour_start, g.measure,
           coalesce(b.cell + (a.cell - b.cell) * epoch(g.hour_start - b.hour_start)
                                 / epoch(a.hour_start - b.hour_start), b.cell, a.cell) AS imputed,
           imputed IS NOT NULL AND b.hour_start IS DISTINCT FROM g.hour_start AS is_filled
    FROM (FROM grid, limits) g
    ASOF LEFT JOIN known b
        ON g.state_code = b.state_code AND g.measure = b.measure AND g.hour_start >= b.hour_start
    ASOF LEFT JOIN known a
        ON g.state_code = a.state_code AND g.measure = a.measure AND g.hour_start < a.hour_start
),
sizes AS (SELECT state_code, hour_start, count(*) AS n FROM hourly GROUP BY ALL)
SELECT state_code, hour_start, coalesce(n, 0) AS source_rows,
       max(imputed) FILTER (measure = 'gross_load_mw') AS gross_load_mw_imputed,
       max(imputed) FILTER (measure = 'avg_temp_c') AS avg_temp_c_imputed,
       max(imputed) FILTER (measure = 'avg_humidity_pct') AS avg_humidity_pct_imputed,
       max(is_filled) FILTER (measure = 'gross_load_mw') AS load_filled,
       max(is_filled) FILTER (measure = 'avg_temp_c') AS temp_filled,
       max(is_filled) FILTER (measure = 'avg_humidity_pct') AS humidity_filled
FROM filled LEFT JOIN sizes USING (state_code, hour_start)
GROUP BY ALL
