-- Each sheet's classes in every month from its first to its last.
WITH active AS (
    SELECT sheet_id, date_trunc('month', date) AS first_day, count(*) AS n
    FROM class_attendance GROUP BY ALL
),
calendar AS (
    SELECT sheet_id,
        unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM active GROUP BY sheet_id
)
SELECT sheet_id, strftime(first_day, '%Y-%m') AS month, coalesce(n, 0) AS num_classes
FROM calendar LEFT JOIN active USING (sheet_id, first_day)
