WITH recent AS (
    SELECT *, count(*) OVER (PARTITION BY state_code) AS seed_rows
    FROM {{warmup_rows}}
    QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY event_time DESC, seq_no DESC) <= 220
)
SELECT state_code, seed_rows, count(*)::INTEGER AS kept_rows, min(event_time) AS first_time,
       max(event_time) AS last_time, list(gross_load_mw ORDER BY event_time, seq_no) AS loads
FROM recent
GROUP BY state_code, seed_rows
