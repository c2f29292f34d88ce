-- primary_team: DuckDB statement of the result, over the input tables registered as views.
WITH tenure AS (
    SELECT 'batting' AS source, playerID, teamID, coalesce(sum(G), 0) AS G, max(yearID) AS lastYear
    FROM batting WHERE teamID IS NOT NULL AND yearID IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'pitching', playerID, teamID, coalesce(sum(G), 0), max(yearID)
    FROM pitching WHERE teamID IS NOT NULL AND yearID IS NOT NULL GROUP BY ALL
),
team_names AS (
    SELECT teamID, yearID, arg_max_null(name, line_no) AS name FROM teams GROUP BY ALL
),
main_team AS (
    SELECT * FROM tenure t
    WHERE source = 'batting' OR NOT EXISTS (SELECT 1 FROM tenure b WHERE b.source = 'batting' AND b.playerID = t.playerID)
    QUALIFY row_number() OVER (PARTITION BY playerID ORDER BY G DESC, teamID) = 1
),
primary_team AS (
    SELECT m.playerID, m.teamID, m.lastYear, n.teamID IS NOT NULL AS matched,
           CASE WHEN n.teamID IS NOT NULL THEN n.name ELSE m.teamID END AS primaryTeam
    FROM main_team m LEFT JOIN team_names n ON n.teamID = m.teamID AND n.yearID = m.lastYear
)
SELECT playerID, teamID, primaryTeam FROM primary_team
