FROM {{archive_rows}} WHERE state_code IS NOT NULL AND event_time IS NOT NULL
