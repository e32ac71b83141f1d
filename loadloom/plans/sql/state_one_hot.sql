WITH training AS MATERIALIZED {{training_feature_table}},
vocabulary AS (
    SELECT state_code, (row_number() OVER (ORDER BY state_code) - 1)::INTEGER AS hot_index
    FROM (SELECT DISTINCT state_code FROM training WHERE split_name = 'train')
)
SELECT seq_no, split_name, state_code,
       (SELECT count(*) FROM vocabulary)::INTEGER AS vector_size, hot_index
FROM training LEFT JOIN vocabulary USING (state_code)
