-- uses: migrate_and_seed
SELECT catalog, name, id FROM migrate_and_seed
