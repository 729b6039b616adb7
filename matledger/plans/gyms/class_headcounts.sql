SELECT c.id AS class_id, c.name AS class, count(n) AS num_sessions,
    coalesce(sum(n), 0)::BIGINT AS total_attendance, median(n) AS median_headcount,
    max(n) AS peak_headcount, first(date ORDER BY n DESC, date) AS peak_date
FROM class_catalog c
LEFT JOIN (SELECT class_id AS id, date, count(*) AS n FROM class_attendance GROUP BY ALL) USING (id)
GROUP BY c.id, c.name
