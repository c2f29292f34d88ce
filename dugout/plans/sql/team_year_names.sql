-- team_year_names: DuckDB statement of the result, over the input tables registered as views.
WITH keys AS (
    SELECT DISTINCT teamID, yearID FROM (SELECT teamID, yearID FROM batting UNION ALL SELECT teamID, yearID FROM pitching)
    WHERE teamID IS NOT NULL AND yearID IS NOT NULL
),
team_names AS (SELECT teamID, yearID, arg_max_null(name, line_no) AS name FROM teams GROUP BY ALL)
SELECT k.teamID, k.yearID, n.teamID IS NOT NULL AS matched, CASE WHEN n.teamID IS NOT NULL THEN n.name ELSE k.teamID END AS name
FROM keys k LEFT JOIN team_names n USING (teamID, yearID)
