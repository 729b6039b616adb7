-- uses: logged_visits AS facts, marts_of_facts
SELECT * EXCLUDE (mart, skill) FROM marts_of_facts
