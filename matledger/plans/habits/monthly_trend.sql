-- uses: monthly_series
SELECT *,
    (sum(num_classes) OVER months)::BIGINT AS running_classes,
    avg(num_classes) OVER (months ROWS 2 PRECEDING) AS avg_3_months,
    num_classes - lag(num_classes, 12) OVER months AS change_from_last_year
FROM monthly_series
WINDOW months AS (PARTITION BY sheet_id ORDER BY month)
