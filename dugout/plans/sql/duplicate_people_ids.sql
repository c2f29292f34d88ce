-- duplicate_people_ids: DuckDB statement of the result, over the input tables registered as views.
SELECT playerID, count(*) AS rows, min(line_no) AS kept_line_no,
       count(DISTINCT (birthYear, birthCountry, birthState, birthCity, nameFirst, nameLast, bats, throws)) > 1 AS differing
FROM people GROUP BY playerID HAVING count(*) > 1
