-- uses: normalize_log
SELECT sheet_id, date, class_id, count(*) AS num_rows, list(row_no ORDER BY row_no) AS row_nos
FROM normalize_log
WHERE date IS NOT NULL AND class_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
