WITH seeds AS (
    SELECT state_code, count(*) AS n FROM warmup_history WHERE state_code IS NOT NULL GROUP BY ALL
)
SELECT state_code, file_name, len(trees)::INTEGER AS tree_count, coalesce(n, 0) AS seed_rows,
       CASE WHEN file_name IS NULL THEN 'global_only'
            WHEN trees IS NULL THEN 'unreadable'
            WHEN n IS NULL THEN 'unused' ELSE 'corrected' END AS status
FROM {{named_models}} FULL JOIN seeds USING (state_code)
