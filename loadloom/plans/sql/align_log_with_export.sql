WITH online AS (
    SELECT state_code, event_time, count(*) AS n, avg(a) AS a, avg(p) AS p
    FROM {{log_rows}} GROUP BY state_code, event_time
),
batch AS (
    SELECT state_code, event_time, count(*) AS n, avg(a) AS a, avg(p) AS p
    FROM {{export_rows}} GROUP BY state_code, event_time
)
SELECT state_code, event_time,
       CASE WHEN batch.n IS NULL THEN 'log_only'
            WHEN online.n IS NULL THEN 'export_only' ELSE 'both' END AS side,
       coalesce(online.n, 0) AS log_rows, coalesce(batch.n, 0) AS export_rows,
       coalesce(online.a, batch.a) AS actual_mw,
       online.p AS online_pred_mw, batch.p AS batch_pred_mw
FROM online FULL JOIN batch USING (state_code, event_time)
WHERE state_code IS NOT NULL AND event_time IS NOT NULL
