-- Surveyed households and their weight per county, year and bin, empty bins included.
-- uses: weighted_households
SELECT year, fips, bins.bin_id, count(*) FILTER (own.bin_id = bins.bin_id) AS n,
       sum(if(own.bin_id = bins.bin_id, hhwt, 0)) AS weight
FROM weighted_households own, range(1, 17) AS bins(bin_id) WHERE fips IS NOT NULL GROUP BY ALL
