WITH used AS (FROM {{log_rows}} WHERE state_code IS NOT NULL AND a + p IS NOT NULL),
medians AS (
    SELECT state_code, list(a ORDER BY a) AS sorted,
           (sorted[(count(*) + 1) // 2] + sorted[count(*) // 2 + 1]) / 2 AS threshold_mw
    FROM used
    GROUP BY state_code
)
SELECT state_code, threshold_mw,
       count(*) FILTER (a >= threshold_mw AND p >= threshold_mw) AS tp,
       count(*) FILTER (a < threshold_mw AND p >= threshold_mw) AS fp,
       count(*) FILTER (a >= threshold_mw AND p < threshold_mw) AS fn,
       count(*) FILTER (a < threshold_mw AND p < threshold_mw) AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM used JOIN medians USING (state_code)
GROUP BY state_code, threshold_mw
