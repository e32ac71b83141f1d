WITH loads AS (SELECT gross_load_mw AS v FROM load_history WHERE isfinite(gross_load_mw)),
span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi,
           unnest(range(50))::INTEGER AS bin_no
    FROM loads
    HAVING count(*) > 0
),
bins AS (
    SELECT bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low,
           if(bin_no = 49, hi, lo + (bin_no + 1) * (hi - lo) / 50) AS bin_high
    FROM span
)
SELECT bin_no, bin_low, bin_high, count(v) AS n
FROM bins LEFT JOIN loads ON v >= bin_low AND (v < bin_high OR bin_no = 49)
GROUP BY ALL
