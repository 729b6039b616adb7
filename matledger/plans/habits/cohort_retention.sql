WITH cohorts AS (
    SELECT sheet_id, date_trunc('month', min(date)) AS began FROM class_attendance GROUP BY ALL
),
active AS (
    SELECT began, date_diff('month', began, date) AS months_since, count(DISTINCT sheet_id) AS n
    FROM class_attendance JOIN cohorts USING (sheet_id) GROUP BY ALL
),
calendar AS (
    SELECT began, count(*) AS cohort_size,
        unnest(
            generate_series(0, date_diff('month', began, (SELECT max(date) FROM class_attendance)))
        ) AS months_since
    FROM cohorts GROUP BY began
)
SELECT strftime(began, '%Y-%m') AS cohort, months_since::INT AS months_since, cohort_size,
    coalesce(n, 0) AS active_sheets, active_sheets / cohort_size AS retention
FROM calendar LEFT JOIN active USING (began, months_since)
