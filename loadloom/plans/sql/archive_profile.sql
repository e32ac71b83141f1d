SELECT count(*) AS row_count,
       count(*) - count(state_code) AS null_state_rows,
       count(*) - count(event_time) AS invalid_time_rows,
       count(DISTINCT state_code) AS states,
       count(DISTINCT event_time) AS timestamps,
       count(DISTINCT (state_code, event_time))
           FILTER (state_code IS NOT NULL AND event_time IS NOT NULL) AS state_times,
       min(event_time) AS first_time,
       max(event_time) AS last_time,
       coalesce(row_count // nullif(states, 0), 0) AS rows_per_state
FROM {{archive_rows}}
