-- The training table, with `a` for the actual, `g` for the global prediction and `c` for the
-- corrected one, which is null for a state without a model.
WITH inputs AS MATERIALIZED (SELECT seq_no AS row_id, * FROM {{training_feature_table}})
SELECT *, gross_load_mw AS a, global_pred AS g, global_pred + residual_pred AS c
FROM {{model_outputs}}
