-- repeated_stints: DuckDB statement of the result, over the input tables registered as views.
SELECT 'batting' AS source, playerID, yearID, stint, count(*) AS rows, count(DISTINCT b) = 1 AS identical
FROM batting b GROUP BY playerID, yearID, stint HAVING count(*) >= 2
UNION ALL
SELECT 'pitching', playerID, yearID, stint, count(*), count(DISTINCT p) = 1
FROM pitching p GROUP BY playerID, yearID, stint HAVING count(*) >= 2
