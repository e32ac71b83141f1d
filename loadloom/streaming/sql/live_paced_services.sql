WITH raw AS (FROM warmup_history),
readings AS {{finite_measures}},
sent AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY event_time) AS batch_no,
           row_number() OVER (ORDER BY event_time, seq_no) AS msg_offset,
           coalesce(state_code IS NOT NULL AND hour_of_day BETWEEN 0 AND 23
                    AND day_of_week BETWEEN 1 AND 7, false) AS is_clean
    FROM {{timed_readings}}
    WHERE event_time IS NOT NULL
),
seed AS {{keyed_archive_rows}},
arrivals AS (SELECT *, gross_load_mw AS remembered FROM sent WHERE state_code IS NOT NULL),
inputs AS MATERIALIZED (SELECT msg_offset AS row_id, * FROM {{arrival_features}}),
delivered AS (
    SELECT msg_offset, predicted_load_mw, coalesce(state_name, state_code) AS state_name,
           coalesce(region_name, 'Other') AS region,
           coalesce(gross_load_mw - predicted_load_mw, 0) AS prediction_error_mw
    FROM {{model_outputs}}
    LEFT JOIN state_names USING (state_code)
    LEFT JOIN {{first_regions}} USING (state_code)
)
SELECT seq_no, batch_no, state_code, event_time, is_clean,
       if(is_clean AND gross_load_mw IS NOT NULL, least(greatest(gross_load_mw, 0), 1000000), NULL)
           AS gross_load_mw_clipped,
       predicted_load_mw, state_name, region, prediction_error_mw
FROM sent LEFT JOIN delivered USING (msg_offset)
