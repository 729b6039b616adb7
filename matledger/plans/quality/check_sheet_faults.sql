-- uses: parsed_log, unmatched_cells
SELECT sheet_id, 'bad_date' AS reason, date AS value, count(*) AS occurrences
FROM parsed_log WHERE day IS NULL GROUP BY ALL
UNION ALL
SELECT sheet_id, 'unknown_' || catalog, name, count(*) FROM unmatched_cells GROUP BY ALL
UNION ALL
SELECT sheet_id, 'repeated', day || ' ' || class, count(*)
FROM parsed_log WHERE day IS NOT NULL AND class <> '' GROUP BY ALL HAVING count(*) > 1
