-- uses: surveyed_bin_counts, county_bin_counts
WITH sides AS (
    SELECT year, fips, weight, n_households,
           CASE WHEN state IS NULL THEN 'survey' WHEN weight IS NULL THEN 'published' ELSE 'both' END AS found,
           sum(weight) OVER county AS survey_total,
           if(count(n_households) OVER county = 16, sum(n_households) OVER county, NULL) AS published_total
    FROM surveyed_bin_counts FULL JOIN county_bin_counts USING (year, fips, bin_id)
    WINDOW county AS (PARTITION BY year, fips)
)
SELECT year, fips, found, survey_total, published_total,
       sum(abs(weight / survey_total - n_households / published_total))
           FILTER (survey_total > 0 AND published_total > 0) / 2 AS distance
FROM sides GROUP BY ALL
