-- uses: edge_percentiles
WITH rounded AS (
    SELECT *, round_even(round(percentile * 1000, 10), 0) / 1000 AS lbound
    FROM (SELECT * FROM edge_percentiles UNION ALL SELECT 0, 0)
)
SELECT (row_number() OVER (ORDER BY hhincome))::INT AS band_no, hhincome, percentile, lbound,
       coalesce(lead(lbound) OVER (ORDER BY hhincome), 1) AS ubound
FROM rounded
