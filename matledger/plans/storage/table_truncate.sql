-- uses: create_tables
SELECT * REPLACE (if(table_name LIKE '%catalog', num_rows, 0) AS num_rows) FROM create_tables
