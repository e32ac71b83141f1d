SELECT state_code, arg_min(region_name, entry_no) AS region_name FROM state_regions GROUP BY ALL
