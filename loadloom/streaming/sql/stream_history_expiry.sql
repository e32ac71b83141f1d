WITH clocks AS (
    SELECT msg_offset, max(broker_time) OVER (ORDER BY msg_offset) AS clock FROM load_messages
),
entries AS (
    SELECT state_code, NULL::BIGINT AS msg_offset, (SELECT min(clock) FROM clocks) AS clock, loads
    FROM {{seed_history_state}}
    UNION ALL
    SELECT state_code, msg_offset, clock, [remembered]
    FROM {{placed_messages}} JOIN clocks USING (msg_offset)
),
gaps AS (
    SELECT *, coalesce(clock > lag(clock) OVER w + INTERVAL 24 HOURS, true) AS starts_anew
    FROM entries
    WINDOW w AS (PARTITION BY state_code ORDER BY msg_offset NULLS FIRST)
),
numbered AS (
    SELECT *, (count(*) FILTER (starts_anew) OVER w)::INTEGER AS history_no
    FROM gaps
    WINDOW w AS (PARTITION BY state_code ORDER BY msg_offset NULLS FIRST)
)
SELECT state_code, history_no, count(msg_offset) AS messages, max(clock) AS last_heard,
       coalesce(max(clock) + INTERVAL 24 HOURS < (SELECT max(clock) FROM clocks), false)
           AS is_expired,
       list_reverse(list_reverse(flatten(list(loads ORDER BY msg_offset NULLS FIRST)))[:220])
           AS loads
FROM numbered
GROUP BY state_code, history_no
