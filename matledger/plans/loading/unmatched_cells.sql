-- uses: log_cells, catalog_entries
SELECT * FROM log_cells ANTI JOIN catalog_entries USING (catalog, name)
