SELECT time_bucket(INTERVAL 6 HOURS, edited_at, 'UTC') - to_hours(back) AS period_start,
    count(*) AS num_edits, count(*) FILTER (delay > 3600e6) AS num_late,
    max(delay) AS max_delay_micros
FROM (
    SELECT edited_at, epoch_us(received_at) - epoch_us(edited_at) AS delay,
        unnest([0, 6, 12, 18]) AS back
    FROM (SELECT DISTINCT * FROM log_edits)
)
GROUP BY ALL
