-- uses: ranked_households
WITH placed AS (
    SELECT *, sum(w) OVER (band ORDER BY hhincome, w ROWS UNBOUNDED PRECEDING)
              - w / 2 - sum(w) OVER band / 2 AS place
    FROM (SELECT *, if(hhwt > 0, hhwt, NULL) AS w FROM ranked_households WHERE bin_id IS NOT NULL)
    WINDOW band AS (PARTITION BY year, bin_id)
), around AS (
    SELECT year, bin_id, inc_group, median(hhincome) AS median_income,
           max(hhincome) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(hhincome) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE (x0, p0, x1, p1), coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0) AS w_median_inc,
       (row_number() OVER (ORDER BY bin_id, year))::INT AS sort_pos
FROM around
