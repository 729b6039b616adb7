-- uses: catalog_entries, log_cells
SELECT catalog, name, ids, count(row_no) AS num_cells, count(DISTINCT sheet_id) AS num_sheets,
    num_cells * (len(ids) - 1) AS surplus_rows
FROM (SELECT catalog, name, list(id ORDER BY id) AS ids FROM catalog_entries GROUP BY ALL)
LEFT JOIN log_cells USING (catalog, name)
WHERE len(ids) > 1
GROUP BY catalog, name, ids
