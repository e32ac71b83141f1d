SELECT file_name[7:-22] AS state_code, file_name, trees
FROM state_models
WHERE starts_with(file_name, 'state_') AND ends_with(file_name, '_residual_model.trees')
  AND length(file_name) > 27
