-- uses: normalize_log, log_cells, catalog_entries
SELECT catalog, row_no, sheet_id, date, class_id, slot, id AS skill_id
FROM normalize_log
JOIN log_cells USING (row_no, sheet_id)
LEFT JOIN catalog_entries USING (catalog, name)
WHERE catalog <> 'class'
