SELECT state_code, event_time, msg_offset, min(msg_offset) OVER same_key AS first_offset,
       count(*) OVER same_key AS message_count, COLUMNS('_clipped$')
FROM {{stream_clean_to_table}}
WINDOW same_key AS (PARTITION BY state_code, event_time)
QUALIFY msg_offset = max(msg_offset) OVER same_key
