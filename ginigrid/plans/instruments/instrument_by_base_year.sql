-- uses: ranked_households, yearly_band_breaks, county_bin_counts
WITH usable AS (
    SELECT year, hhincome, hhwt, pctile FROM ranked_households WHERE pctile IS NOT NULL
), breaks AS (
    SELECT base_year, list(ubound) AS limits FROM yearly_band_breaks GROUP BY ALL
), placed AS (
    SELECT *, sum(w) OVER (band ORDER BY hhincome, w ROWS UNBOUNDED PRECEDING)
              - w / 2 - sum(w) OVER band / 2 AS place
    FROM (SELECT base_year, year, hhincome, if(hhwt > 0, hhwt, NULL) AS w,
                 1 + len([cut FOR cut IN limits IF cut < pctile]) AS bin_id
          FROM usable JOIN breaks ON year > base_year)
    WINDOW band AS (PARTITION BY base_year, year, bin_id)
), around AS (
    SELECT base_year, year, bin_id,
           max(hhincome) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(hhincome) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
), points AS (
    SELECT base_year, around.year, fips, n_households AS w,
           coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0) AS x
    FROM county_bin_counts base JOIN around ON base.year = base_year AND base.bin_id = around.bin_id
)
SELECT base_year, year, fips,
       if(count(a.w * a.x) = count(*),
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS iv_gini_w
FROM points a JOIN points b USING (base_year, year, fips) GROUP BY ALL
