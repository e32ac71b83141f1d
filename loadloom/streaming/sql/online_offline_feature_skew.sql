WITH offline AS (WITH series AS {{seed_and_messages}} FROM {{series_features}}),
names AS (
    SELECT ['load_lag_1h', 'load_lag_2h', 'load_lag_3h', 'load_lag_24h', 'load_lag_168h',
            'load_roll_mean_3h', 'load_roll_mean_24h', 'load_roll_mean_168h'] AS names
),
pairs AS (
    SELECT msg_offset, unnest((FROM names)) AS feature_name, unnest(xs) AS x, unnest(ys) AS y
    FROM (SELECT msg_offset, list_value(*COLUMNS('^load_(lag|roll)_')) AS xs
          FROM {{online_features}})
    JOIN (SELECT msg_offset, list_value(*COLUMNS('^load_(lag|roll)_')) AS ys FROM offline)
    USING (msg_offset)
)
SELECT feature_name,
       count(msg_offset) FILTER (coalesce(x, y) IS NULL OR abs(x - y) <= 0.0001) AS n_same,
       count(msg_offset) FILTER ((x IS NULL) <> (y IS NULL)) AS n_one_null,
       count(msg_offset) FILTER (abs(x - y) > 0.0001) AS n_different,
       max(abs(x - y)) FILTER (abs(x - y) > 0.0001) AS max_abs_diff
FROM (SELECT unnest(names) AS feature_name FROM names) LEFT JOIN pairs USING (feature_name)
GROUP BY feature_name
