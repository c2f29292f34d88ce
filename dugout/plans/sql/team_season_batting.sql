-- team_season_batting: DuckDB statement of the result, over the input tables registered as views.
SELECT teamID, yearID, count(DISTINCT playerID) AS players, coalesce(sum(AB), 0)::BIGINT AS AB,
       coalesce(sum(R), 0)::BIGINT AS R, coalesce(sum(H), 0)::BIGINT AS H, coalesce(sum(HR), 0)::BIGINT AS HR
FROM batting WHERE teamID IS NOT NULL AND yearID IS NOT NULL GROUP BY teamID, yearID
