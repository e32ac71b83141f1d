SELECT seq_no, state_code, event_time,
       date_diff('second', min(event_time) OVER (PARTITION BY state_code), event_time) / 3600
           AS hours_since_start,
       gross_load_mw
FROM {{keyed_archive_rows}}
QUALIFY hours_since_start < 168
