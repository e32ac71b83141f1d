WITH entries AS MATERIALIZED {{seed_and_messages}},
histories AS (
    SELECT own.msg_offset, own.state_code, own.event_time, own.load AS gross_load_mw,
           past.event_time AS past_time, past.load, past.place
    FROM entries AS own
    LEFT JOIN entries AS past ON past.state_code = own.state_code
                             AND (past.msg_offset IS NULL OR past.msg_offset < own.msg_offset)
    WHERE own.msg_offset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY own.msg_offset ORDER BY past.place DESC) <= 220
),
predecessors AS (
    SELECT msg_offset, state_code, event_time, gross_load_mw,
           count(*) FILTER (past_time > event_time) > 0 AS is_late,
           (count(*) FILTER (past_time <= event_time))::INTEGER AS predecessor_count,
           list(load ORDER BY place DESC) FILTER (past_time <= event_time) AS back
    FROM histories
    GROUP BY ALL
)
SELECT * EXCLUDE (back), back[1] AS load_lag_1h, back[2] AS load_lag_2h, back[3] AS load_lag_3h,
       back[24] AS load_lag_24h, back[168] AS load_lag_168h,
       list_avg(back[:3]) AS load_roll_mean_3h, list_avg(back[:24]) AS load_roll_mean_24h,
       list_avg(back[:168]) AS load_roll_mean_168h
FROM predecessors
