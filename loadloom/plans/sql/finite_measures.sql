-- The rows of `raw` with NaN and infinite measures as null.
SELECT * REPLACE (if(isfinite(gross_load_mw), gross_load_mw, NULL) AS gross_load_mw,
                  if(isfinite(avg_temp_c), avg_temp_c, NULL) AS avg_temp_c,
                  if(isfinite(temp_change_6h), temp_change_6h, NULL) AS temp_change_6h,
                  if(isfinite(avg_humidity_pct), avg_humidity_pct, NULL) AS avg_humidity_pct)
FROM raw
