-- uses: parsed_log, unmatched_cells
SELECT sheet_id
FROM parsed_log ANTI JOIN unmatched_cells USING (sheet_id)
GROUP BY sheet_id
HAVING count(day) = count(*) AND count(DISTINCT (day, class)) = count(*)
