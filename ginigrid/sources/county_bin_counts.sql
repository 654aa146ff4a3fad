-- Published counts of bins 1 to 16, with repeated county-years pooled.
-- uses: income_bins_long
SELECT year, fips, state, bin_id,
       if(count(n_households) = count(*), sum(n_households), NULL) AS n_households
FROM income_bins_long WHERE bin_id > 0 GROUP BY ALL
