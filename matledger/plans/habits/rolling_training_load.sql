-- uses: daily_totals
SELECT d.sheet_id, d.date, d.minutes AS minutes_day,
    (sum(e.minutes) FILTER (d.date - e.date < 7))::BIGINT AS minutes_7_days,
    sum(e.minutes)::BIGINT AS minutes_28_days,
    4 * minutes_7_days / nullif(minutes_28_days, 0) AS load_ratio
FROM daily_totals d
JOIN daily_totals e ON e.sheet_id = d.sheet_id AND d.date - e.date BETWEEN 0 AND 27
GROUP BY d.sheet_id, d.date, d.minutes
