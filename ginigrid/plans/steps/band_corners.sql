-- uses: percentile_bands
SELECT 2006 AS year, hhincome, percentile FROM percentile_bands
