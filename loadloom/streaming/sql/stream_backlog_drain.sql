WITH polled AS (
    SELECT msg_offset,
           (row_number() OVER (ORDER BY msg_offset) - 1)
               // greatest(36, (count(*) OVER () + 9) // 10) + 1 AS poll_no
    FROM load_messages
)
SELECT msg_offset, poll_no, state_code IS NOT NULL AS is_kept, state_code, load_lag_1h,
       load_roll_mean_168h, predicted_load_mw
FROM polled LEFT JOIN {{stream_score_to_log}} USING (msg_offset)
