-- uses: parsed_log
SELECT row_no, date, day FROM parsed_log
