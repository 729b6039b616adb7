-- uses: parsed_log, unmatched_cells
-- Each row with the faults of its own cells.
SELECT l.*,
    list_filter(
        [
            if(day IS NULL, 'bad_date', NULL),
            if('class' IN kinds, 'unknown_class', NULL),
            if('position' IN kinds, 'unknown_position', NULL),
            if('move' IN kinds, 'unknown_move', NULL)
        ],
        lambda reason: reason IS NOT NULL
    ) AS reasons
FROM parsed_log l
LEFT JOIN (SELECT row_no, list(catalog) AS kinds FROM unmatched_cells GROUP BY ALL) USING (row_no)
