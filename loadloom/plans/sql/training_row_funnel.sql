WITH fates AS (
    SELECT state_code,
           CASE WHEN event_time IS NULL THEN 'invalid_time'
                WHEN gross_load_mw IS NULL THEN 'no_target'
                WHEN row_number() OVER (PARTITION BY state_code, gross_load_mw IS NULL
                                        ORDER BY event_time NULLS LAST, seq_no) <= 168
                    THEN 'short_history'
                ELSE coalesce(split_name, 'no_input') END AS fate
    FROM {{archive_rows}}
    LEFT JOIN (SELECT seq_no, split_name FROM {{training_feature_table}}) USING (seq_no)
    WHERE state_code IS NOT NULL
)
SELECT state_code, count(*) AS input_rows,
       count(*) FILTER (fate = 'invalid_time') AS invalid_time,
       count(*) FILTER (fate = 'no_target') AS no_target,
       count(*) FILTER (fate = 'short_history') AS short_history,
       count(*) FILTER (fate = 'no_input') AS no_input,
       count(*) FILTER (fate = 'train') AS train_rows,
       count(*) FILTER (fate = 'validation') AS validation_rows,
       count(*) FILTER (fate = 'test') AS test_rows,
       CASE WHEN train_rows < 300 THEN 'too_few_train'
            WHEN test_rows = 0 THEN 'no_test' ELSE 'eligible' END AS residual_status
FROM fates
GROUP BY state_code
