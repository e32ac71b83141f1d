SELECT floor(a / 100)::BIGINT * 100 AS from_actual_mw,
       floor(g / 100)::BIGINT * 100 AS from_predicted_mw, count(*) AS n
FROM {{scored_training_rows}}
WHERE split_name = 'test'
GROUP BY ALL
