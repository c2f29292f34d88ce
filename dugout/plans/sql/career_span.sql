-- career_span: DuckDB statement of the result, over the input tables registered as views.
SELECT playerID, min(yearID) AS firstYear, max(yearID) AS lastYear
FROM (SELECT playerID, yearID FROM batting UNION ALL SELECT playerID, yearID FROM pitching) GROUP BY playerID
