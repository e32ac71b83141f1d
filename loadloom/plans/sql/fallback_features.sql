SELECT * REPLACE (coalesce(load_lag_168h, load_lag_24h) AS load_lag_168h),
       featured.load_lag_168h IS NULL AS used_fallback
FROM {{lag_rolling_features}} AS featured
WHERE load_lag_1h + load_lag_2h + load_lag_3h + load_lag_24h IS NOT NULL
