-- flagged_league_players: DuckDB statement of the result, over the input tables registered as views.
SELECT r.playerID, bool_or(f.teamID IS NOT NULL) AS flagged
FROM (SELECT playerID, teamID FROM batting UNION ALL SELECT playerID, teamID FROM pitching) r
LEFT JOIN flagged_teams f ON f.teamID = r.teamID GROUP BY r.playerID
