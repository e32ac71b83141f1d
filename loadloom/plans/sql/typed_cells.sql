-- The rows of `texts` with the base columns read from `cells`, a list of the ten wire fields.
WITH converted AS (
    SELECT *,
           list_transform(cells, lambda t: if(
               regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)) AS numbers,
           list_transform(cells, lambda t: if(
               regexp_full_match(t, ' *[+-]?\d+ *'), try_cast(t AS INTEGER), NULL)) AS integers
    FROM texts
)
SELECT *, cells[1] AS state_code, cells[2] AS timestamp_utc, numbers[3] AS gross_load_mw,
       integers[4] AS hour_of_day, integers[5] AS day_of_week, integers[6] AS is_weekend,
       integers[7] AS is_holiday_state, numbers[8] AS avg_temp_c, numbers[9] AS temp_change_6h,
       numbers[10] AS avg_humidity_pct
FROM converted
