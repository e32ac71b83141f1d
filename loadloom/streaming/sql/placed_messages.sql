SELECT *, if(json_exists(document, 'Gross_Load_MW'), gross_load_mw, 0) AS remembered
FROM {{decoded_messages}}
WHERE state_code IS NOT NULL AND event_time IS NOT NULL
