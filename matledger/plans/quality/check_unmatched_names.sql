-- uses: unmatched_cells
SELECT catalog, name, count(*) AS num_cells, count(DISTINCT sheet_id) AS num_sheets,
    min(row_no) AS first_row_no
FROM unmatched_cells GROUP BY ALL
