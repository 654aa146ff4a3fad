-- uses: tract_issues
WITH released AS (
    SELECT * FROM tract_issues
    QUALIFY row_number() OVER (PARTITION BY year, geoid, issued_at ORDER BY row_no DESC) = 1
), versions AS (
    SELECT *, lag(cells) OVER (PARTITION BY year, geoid ORDER BY issued_at) AS earlier
    FROM released QUALIFY cells IS DISTINCT FROM earlier
)
SELECT year, geoid, (row_number() OVER history)::INT AS version, issued_at AS valid_from,
       lead(issued_at) OVER history AS valid_to,
       if(earlier IS NULL, NULL,
          len([i FOR i IN range(1, 18) IF cells[i] IS DISTINCT FROM earlier[i]]))::INT AS n_changed,
       cells[1] AS n_households
FROM versions WINDOW history AS (PARTITION BY year, geoid ORDER BY issued_at)
