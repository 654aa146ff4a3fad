-- uses: percentile_bands, fixed_bands, ranked_households, county_bin_counts
WITH verdict AS (
    SELECT count(DISTINCT ubound) = 16 AS calibrated FROM percentile_bands
), bands AS (
    SELECT band_no AS bin_id, if(band_no = 1, -1, lbound) AS low, ubound AS high
    FROM percentile_bands, verdict WHERE calibrated
    UNION ALL
    SELECT bin_id, low, high FROM fixed_bands, verdict WHERE NOT calibrated
), placed AS (
    SELECT *, sum(w) OVER (band ORDER BY hhincome, w ROWS UNBOUNDED PRECEDING)
              - w / 2 - sum(w) OVER band / 2 AS place
    FROM (SELECT year, bands.bin_id, hhincome, if(hhwt > 0, hhwt, NULL) AS w
          FROM ranked_households JOIN bands ON pctile > low AND pctile <= high WHERE year <> 2006)
    WINDOW band AS (PARTITION BY year, bin_id)
), around AS (
    SELECT year, bin_id, median(hhincome) AS u,
           max(hhincome) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(hhincome) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
), points AS (
    SELECT around.year, fips, n_households AS w, u, coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0) AS x
    FROM county_bin_counts base JOIN around USING (bin_id) WHERE base.year = 2006
)
SELECT year, fips,
       if(count(a.w * a.u) = count(*),
          sum(a.w * b.w * abs(a.u - b.u)) / nullif(2 * sum(a.w * b.w * a.u), 0), NULL) AS iv_gini_uw,
       if(count(a.w * a.x) = count(*),
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS iv_gini_w,
       calibrated
FROM points a JOIN points b USING (year, fips), verdict GROUP BY ALL
