-- The households with a known income and a positive weight.
-- uses: binned_households
SELECT * FROM binned_households WHERE hhwt > 0
