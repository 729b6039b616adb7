-- uses: daily_totals
WITH running AS (
    SELECT sheet_id, date, sum(minutes) OVER days AS total,
        (sum(classes) OVER days)::BIGINT AS num_classes,
        (date - min(date) OVER days)::INT AS days_taken
    FROM daily_totals
    WINDOW days AS (PARTITION BY sheet_id ORDER BY date)
)
SELECT sheet_id, hours, date AS reached_on, num_classes, days_taken
FROM (SELECT *, unnest([10, 50, 100, 250, 500, 1000]) AS hours FROM running)
WHERE total >= hours * 60
QUALIFY row_number() OVER (PARTITION BY sheet_id, hours ORDER BY date) = 1
