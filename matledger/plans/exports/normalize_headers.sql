-- uses: export_lines
SELECT header, regexp_replace(lower(header), '[^\pL\pN_]', '', 'g') AS cleaned,
    count(*) AS num_columns
FROM (SELECT unnest(cells) AS header FROM export_lines WHERE record_no = 0)
GROUP BY header
