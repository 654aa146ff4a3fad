-- uses: tract_issues
SELECT DISTINCT geoid, fips, state FROM tract_issues
