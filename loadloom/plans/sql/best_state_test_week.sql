SELECT seq_no, state_code, event_time, a AS actual_mw, global_pred, c AS corrected_pred
FROM {{scored_training_rows}}
WHERE split_name = 'test' AND state_code = (
    SELECT state_code FROM {{evaluate_stored_models}}
    WHERE rmse_improvement_pct IS NOT NULL
    ORDER BY rmse_improvement_pct DESC, state_code
    LIMIT 1
)
QUALIFY event_time < min(event_time) OVER () + INTERVAL 7 DAY
