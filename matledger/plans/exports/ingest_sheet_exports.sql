-- uses: exported_facts
SELECT sheet_id, date, class_id, export_id, max(notes) AS notes,
    count(*) FILTER (catalog = 'position') AS num_positions,
    count(*) FILTER (catalog = 'move') AS num_moves
FROM exported_facts GROUP BY ALL
