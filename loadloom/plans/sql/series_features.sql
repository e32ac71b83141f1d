-- The rows of `series` with the eight features of `load`, in each state's order of `place`.
SELECT * EXCLUDE (place, load),
       lag(load, 1) OVER w AS load_lag_1h,
       lag(load, 2) OVER w AS load_lag_2h,
       lag(load, 3) OVER w AS load_lag_3h,
       lag(load, 24) OVER w AS load_lag_24h,
       lag(load, 168) OVER w AS load_lag_168h,
       avg(load) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS load_roll_mean_3h,
       avg(load) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS load_roll_mean_24h,
       avg(load) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS load_roll_mean_168h
FROM series
WINDOW w AS (PARTITION BY state_code ORDER BY place)
