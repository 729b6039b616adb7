-- uses: stored_facts
SELECT * FROM stored_facts WHERE date < DATE '2024-10-16'
