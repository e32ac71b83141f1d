-- The rows of `arrivals` with the features of the `seed` rows and of the arrivals before them.
WITH joined AS (
    SELECT state_code, gross_load_mw AS load, event_time AS seed_time, seq_no AS turn FROM seed
    UNION ALL BY NAME
    SELECT *, remembered AS load, msg_offset AS turn FROM arrivals
),
series AS (
    SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY seed_time NULLS LAST, turn) - 1
                  AS earlier,
           earlier AS place
    FROM joined
)
SELECT * REPLACE (if(earlier < 1, 0, load_lag_1h) AS load_lag_1h,
                  if(earlier < 2, 0, load_lag_2h) AS load_lag_2h,
                  if(earlier < 3, 0, load_lag_3h) AS load_lag_3h,
                  if(earlier < 24, 0, load_lag_24h) AS load_lag_24h,
                  if(earlier < 168, 0, load_lag_168h) AS load_lag_168h,
                  if(earlier = 0, 0, load_roll_mean_3h) AS load_roll_mean_3h,
                  if(earlier = 0, 0, load_roll_mean_24h) AS load_roll_mean_24h,
                  if(earlier = 0, 0, load_roll_mean_168h) AS load_roll_mean_168h)
FROM {{series_features}}
WHERE msg_offset IS NOT NULL
