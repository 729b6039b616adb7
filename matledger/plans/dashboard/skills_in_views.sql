-- uses: skills_joined
-- Every known skill practiced, twice: in the overall view and in its year's.
SELECT *, unnest(['Overall', year]) AS dashboard_view FROM skills_joined WHERE skill IS NOT NULL
