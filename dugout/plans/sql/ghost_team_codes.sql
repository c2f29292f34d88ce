-- ghost_team_codes: DuckDB statement of the result, over the input tables registered as views.
WITH facts AS (
    SELECT 'batting' AS source, teamID FROM batting UNION ALL SELECT 'pitching', teamID FROM pitching
    UNION ALL SELECT 'fielding', teamID FROM fielding
)
SELECT source, teamID, count(*) AS rows FROM facts f
WHERE teamID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.teamID = f.teamID) GROUP BY ALL
