WITH polls AS (
    SELECT msg_offset,
           (row_number() OVER (ORDER BY msg_offset) - 1) // ((count(*) OVER () + 9) // 10) + 1
               AS poll_no
    FROM load_messages
),
taken AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start
    FROM {{stream_clean_to_table}} JOIN polls USING (msg_offset)
),
closings AS (
    SELECT hour_start, min(poll_no)::INTEGER AS closed_poll
    FROM (SELECT DISTINCT hour_start FROM taken)
    JOIN (SELECT poll_no, max(event_time) AS latest FROM taken GROUP BY poll_no)
      ON hour_start + INTERVAL 3 HOURS <= latest
    GROUP BY hour_start
)
SELECT state_code, hour_start, closed_poll,
       count(*) FILTER (poll_no <= closed_poll) AS timely_rows,
       count(*) FILTER (poll_no > closed_poll) AS late_rows,
       avg(gross_load_mw_clipped) FILTER (poll_no <= closed_poll) AS mean_load_mw
FROM taken JOIN closings USING (hour_start)
GROUP BY state_code, hour_start, closed_poll
