SELECT seq_no, split_name, state_code, event_time, gross_load_mw, global_pred, a - g AS residual
FROM {{scored_training_rows}}
