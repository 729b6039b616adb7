-- uses: parsed_log
WITH timed AS (
    SELECT sheet_id, day,
        entered_at > timezone('America/New_York', day + (7 - dayofweek(day))::INT + TIME '12:00')
            AS is_late,
        timezone('UTC', entered_at)::DATE - day AS delay
    FROM parsed_log WHERE day IS NOT NULL AND entered_at IS NOT NULL
)
SELECT strftime(day, '%Y-%m') AS month, count(*) AS num_rows,
    count(*) FILTER (is_late) AS num_late,
    count(DISTINCT sheet_id) FILTER (is_late) AS num_late_sheets,
    max(delay)::INT AS max_delay_days
FROM timed GROUP BY ALL
