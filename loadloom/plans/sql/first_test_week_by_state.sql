SELECT seq_no, state_code, event_time, a AS actual_mw, global_pred, c AS corrected_pred
FROM {{scored_training_rows}}
WHERE split_name = 'test'
QUALIFY event_time < min(event_time) OVER (PARTITION BY state_code) + INTERVAL 7 DAY
