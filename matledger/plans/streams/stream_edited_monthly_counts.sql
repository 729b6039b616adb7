-- uses: merge_log_edits AS attendance_log, parsed_log
SELECT sheet_id, strftime(day, '%Y-%m') AS month, count(*) AS num_classes
FROM parsed_log WHERE day IS NOT NULL GROUP BY ALL
