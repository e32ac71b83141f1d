WITH times AS (
    SELECT event_time, count(*) AS row_count, count(DISTINCT state_code) AS states
    FROM {{archive_rows}}
    WHERE event_time IS NOT NULL
    GROUP BY event_time
),
marked AS (
    SELECT *, (SELECT row_count FROM times GROUP BY row_count
               ORDER BY count(*) DESC, row_count DESC LIMIT 1) AS usual_count
    FROM times
)
SELECT *, row_count = usual_count AS is_usual FROM marked
