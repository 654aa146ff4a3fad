-- uses: weighted_households, county_bin_counts, observed_gini
WITH placed AS (
    SELECT *, sum(hhwt) OVER (area ORDER BY hhincome, hhwt ROWS UNBOUNDED PRECEDING)
              - hhwt / 2 - sum(hhwt) OVER area / 2 AS place
    FROM weighted_households JOIN range(20) AS parts(left_out) ON (serial % 20 + 20) % 20 <> left_out
    WINDOW area AS (PARTITION BY year, state, bin_id, left_out)
), around AS (
    SELECT year, state, bin_id, left_out,
           max(hhincome) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(hhincome) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
), points AS (
    SELECT year, fips, left_out, n_households AS w, coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0) AS x
    FROM county_bin_counts JOIN around USING (year, state, bin_id)
), replicates AS (
    SELECT year, fips, left_out,
           if(count(a.w * a.x) = 16 * 16,
              sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS gini
    FROM points a JOIN points b USING (year, fips, left_out) GROUP BY ALL
)
SELECT year, fips, gini_w, count(gini)::INT AS n_replicates,
       if(count(gini) = 20, sqrt(19 / 20 * sum((gini - gini_w) ^ 2)), NULL) AS std_error
FROM observed_gini LEFT JOIN replicates USING (year, fips) GROUP BY year, fips, gini_w
