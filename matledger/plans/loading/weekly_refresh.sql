-- uses: refreshed_facts AS facts, marts_of_facts
SELECT * FROM marts_of_facts
