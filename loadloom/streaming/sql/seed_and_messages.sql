-- Warm-up rows and messages together, with their `place` in the state's time order.
SELECT state_code, event_time, msg_offset, gross_load_mw AS load,
       row_number() OVER (PARTITION BY state_code
                          ORDER BY event_time, msg_offset NULLS FIRST, seq_no) AS place
FROM (FROM {{warmup_rows}} UNION ALL BY NAME FROM {{placed_messages}})
