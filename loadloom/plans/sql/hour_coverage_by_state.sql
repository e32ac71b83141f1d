WITH seen AS (SELECT state_code, event_time FROM {{keyed_archive_rows}}),
spans AS (
    SELECT state_code, min(event_time) AS first_time, max(event_time) AS last_time,
           generate_series(first_time, last_time, INTERVAL 1 HOUR) AS grid
    FROM seen
    GROUP BY state_code
),
lost AS (
    SELECT *, epoch(hour) - 3600 * row_number() OVER (PARTITION BY state_code ORDER BY hour) AS run
    FROM (SELECT state_code, unnest(grid) AS hour FROM spans EXCEPT FROM seen)
),
runs AS (
    SELECT state_code, count(*) AS hours, min(hour) AS start FROM lost GROUP BY state_code, run
),
outages AS (
    SELECT state_code, sum(hours)::BIGINT AS total, max(hours) AS longest,
           first(start ORDER BY hours DESC, start) AS longest_gap_start
    FROM runs
    GROUP BY state_code
)
SELECT state_code, first_time, last_time, len(grid) AS expected_hours,
       len(grid) - coalesce(total, 0) AS present_hours, coalesce(total, 0) AS missing_hours,
       coalesce(longest, 0) AS longest_gap_hours, longest_gap_start
FROM spans LEFT JOIN outages USING (state_code)
