WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY seq_no) - 1) // 36 + 1 AS batch_no FROM {{log_rows}}
)
SELECT batch_no, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no,
       count(DISTINCT state_code)::INTEGER AS states, avg(p) AS mean_prediction_mw
FROM numbered
GROUP BY batch_no
HAVING count(*) = 36
