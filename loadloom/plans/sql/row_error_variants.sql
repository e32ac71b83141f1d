SELECT seq_no, p - a AS error_mw, abs(p - a) AS abs_error_mw,
       abs(p - a) / nullif(abs(a), 0) AS ape_fraction,
       100 * abs(p - a) / nullif(a, 0) AS ape_pct,
       100 * abs((a - p) / nullif(a + 1e-6, 0)) AS ape_eps_pct,
       coalesce(round(ape_pct, 2), 0) AS ape_dashboard_pct
FROM {{log_rows}}
