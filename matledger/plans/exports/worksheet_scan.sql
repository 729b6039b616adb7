-- uses: export_lines, check_export_headers
SELECT export_id, record_no, sheet_id,
    nullif(cells[list_position(cleaned, 'date')], '') AS date,
    nullif(cells[list_position(cleaned, 'class')], '') AS class,
    nullif(cells[list_position(cleaned, 'notes')], '') AS notes,
    nullif(cells[list_position(cleaned, 'position1')], '') AS position1,
    nullif(cells[list_position(cleaned, 'position2')], '') AS position2,
    nullif(cells[list_position(cleaned, 'position3')], '') AS position3,
    nullif(cells[list_position(cleaned, 'move1')], '') AS move1,
    nullif(cells[list_position(cleaned, 'move2')], '') AS move2,
    nullif(cells[list_position(cleaned, 'move3')], '') AS move3,
    nullif(cells[list_position(cleaned, 'move4')], '') AS move4
FROM export_lines JOIN check_export_headers USING (export_id, sheet_id)
WHERE accepted AND record_no > 0
