-- uses: county_panel, county_gini, county_rent, county_real_gdp
WITH links AS (
    SELECT printf('%05s', trim(area_fips)).replace(' ', '0') AS area,
           printf('%05s', trim(fips)).replace(' ', '0') AS county, trim(change) AS change,
           coalesce(last_year, 9999) AS last_year, population
    FROM county_crosswalk
    WHERE regexp_full_match(area_fips, ' *\d+ *') AND regexp_full_match(fips, ' *\d+ *')
    QUALIFY row_number() OVER (PARTITION BY area, county ORDER BY row_no) = 1
), shares AS (
    SELECT year, area, county,
           CASE WHEN count(*) OVER members = 1 THEN if(change = 'dissolved', 1, NULL)
                WHEN count(population) OVER members = count(*) OVER members
                     AND sum(population) OVER members > 0
                THEN population / sum(population) OVER members END AS share
    FROM links JOIN (SELECT DISTINCT year FROM county_gini) ON year <= last_year
    WINDOW members AS (PARTITION BY year, area)
), rents AS (
    SELECT r.year, coalesce(county, r.fips) AS fips, count(area) AS n_linked,
           if(count(med_rent_2br) = count(*), max(med_rent_2br), NULL) AS rent
    FROM county_rent r LEFT JOIN shares s ON s.year = r.year AND s.area = r.fips GROUP BY 1, 2
), outputs AS (
    SELECT year, fips, min(area) AS area, if(count(part) = count(*), sum(part), NULL) AS total
    FROM (SELECT g.year, coalesce(county, g.fips) AS fips, area, real_gdp * if(area IS NULL, 1, share) AS part
          FROM county_real_gdp g LEFT JOIN shares s ON s.year = g.year AND s.area = g.fips)
    GROUP BY ALL
), unmatched AS (
    SELECT s.year, area, count(*) AS n
    FROM shares s ANTI JOIN county_gini p ON p.year = s.year AND p.fips = s.county GROUP BY ALL
)
SELECT p.* REPLACE (r.rent AS med_rent_2br, o.total AS real_gdp),
       CASE WHEN r.n_linked > 0 THEN 'crosswalk' WHEN r.n_linked = 0 THEN 'own' ELSE 'none' END AS rent_basis,
       CASE WHEN o.area IS NOT NULL THEN 'crosswalk' WHEN o.fips IS NOT NULL THEN 'own' ELSE 'none' END AS gdp_basis,
       o.area AS gdp_area, coalesce(u.n, 0)::INT AS n_unmatched_members
FROM county_panel p
LEFT JOIN rents r ON r.year = p.year AND r.fips = p.fips
LEFT JOIN outputs o ON o.year = p.year AND o.fips = p.fips
LEFT JOIN unmatched u ON u.year = p.year AND u.area = o.area
