WITH weeks AS (
    SELECT sheet_id, date_trunc('week', date)::DATE AS week, count(*) AS n
    FROM class_attendance GROUP BY ALL
),
gaps AS (
    SELECT *, (week - lag(week) OVER (PARTITION BY sheet_id ORDER BY week)) // 7 - 1 AS idle
    FROM weeks
),
runs AS (
    SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY sheet_id ORDER BY week) AS run FROM gaps
)
SELECT sheet_id, min(week) AS first_week, max(week) AS last_week, count(*)::INT AS num_weeks,
    sum(n)::BIGINT AS num_classes, nullif(max(idle), 0)::INT AS idle_weeks_before,
    count(*) = max(count(*)) OVER (PARTITION BY sheet_id) AS is_longest
FROM runs GROUP BY sheet_id, run
