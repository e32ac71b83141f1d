WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY seq_no) - 1) // 1000 + 1 AS request_no
    FROM {{log_rows}}
    WHERE state_code IS NOT NULL AND event_time IS NOT NULL
)
SELECT request_no, count(*)::INTEGER AS row_count, count(DISTINCT state_code)::INTEGER AS states,
       min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no
FROM numbered
GROUP BY request_no
