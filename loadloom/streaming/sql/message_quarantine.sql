SELECT msg_offset, broker_time AT TIME ZONE 'UTC' AS broker_time,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN state_code IS NULL THEN 'no_state'
            WHEN timestamp_utc IS NULL THEN 'no_timestamp'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN (hour_of_day BETWEEN 0 AND 23) IS NOT TRUE THEN 'bad_hour'
            WHEN (day_of_week BETWEEN 1 AND 7) IS NOT TRUE THEN 'bad_day' END AS reason,
       payload
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
